"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from transit_lakehouse.llm.common import connected_components, least_linked
from transit_lakehouse.llm.vectors import matrix, usable_vectors
from transit_lakehouse.session import checkpointed, ship_package

#: Leading principal dimensions that order the vectors and bound blocks.
LEADING = 6


def _units(column: pd.Series) -> np.ndarray:
    vectors = matrix(column)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _principal(rows: DataFrame) -> np.ndarray:
    """The principal directions of all unit vectors, leading ones first; sums are combined by Spark."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                units = _units(batch["vector"])
                total = total + units.T @ units
        if not np.isscalar(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "x": total.ravel()})

    sums = rows.select("vector").mapInPandas(moments, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros((sums["i"].max() + 1,) * 2)
    out[sums["i"], sums["j"]] = sums["x"]
    return np.linalg.eigh(out)[1][:, ::-1]


def _grid_ordered(rows: DataFrame, directions: np.ndarray, epsilon: float, block_rows: int) -> DataFrame:
    """Rows with their block: a run of ``block_rows`` in the order of their grid cells."""
    cells = [f"c{k}" for k in range(min(LEADING, directions.shape[1]))]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leading = _units(batch["vector"]) @ directions[:, : len(cells)]
                yield pd.concat([batch, pd.DataFrame(np.floor(leading / epsilon).astype(np.int32), columns=cells, index=batch.index)], axis=1)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for batch in batches:
            yield batch.assign(part=TaskContext.get().partitionId(), place=np.arange(seen, seen + len(batch)))
            seen += len(batch)

    columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    ordered = (rows.mapInPandas(place, columns + "".join(f", {c} int" for c in cells)).repartitionByRange(*cells, "id").sortWithinPartitions(*cells, "id")
               .select(*rows.columns))
    ordered = checkpointed(ordered.mapInPandas(number, columns + ", part int, place long"))
    lifts = (ordered.groupBy("part").agg(F.count("*").alias("n"))
             .withColumn("lift", F.sum("n").over(Window.orderBy("part")) - F.col("n")).select("part", "lift"))
    return (ordered.join(lifts, "part").withColumn("place", F.col("place") + F.col("lift"))
            .withColumn("block", F.floor(F.col("place") / block_rows)).drop("part", "lift"))


def _near_blocks(rows: DataFrame, directions: np.ndarray, epsilon: float) -> DataFrame:
    """Pairs of blocks ``(a, b)``, a <= b, whose bounding boxes are at most ``epsilon`` apart."""
    leading = directions[:, :LEADING]

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, part in batch.groupby("block"):
                at = _units(part["vector"]) @ leading
                yield pd.DataFrame({"block": block, "k": range(at.shape[1]), "low": at.min(0), "high": at.max(0)})

    sides = rows.select("block", "vector").mapInPandas(bound, "block long, k int, low double, high double").groupBy("block", "k").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    boxes = checkpointed(sides.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("k", "low", "high"))).alias("box")))
    # Boxes within epsilon share a cell of the first dimension once each is stretched by one cell;
    # the pair is kept in the first cell they share.
    first = F.floor(F.col("box")[0]["low"] / epsilon)
    cells = boxes.withColumn("first", first).withColumn(
        "cell", F.explode(F.sequence("first", F.floor(F.col("box")[0]["high"] / epsilon) + 1)))
    ours, theirs = (cells.select("cell", *(F.col(c).alias(c + side) for c in ("block", "box", "first"))) for side in "ab")
    gaps = F.zip_with("boxa", "boxb", lambda x, y: F.greatest(x["low"] - y["high"], y["low"] - x["high"], F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return (ours.join(theirs, "cell").where((F.col("blocka") <= F.col("blockb")) & (F.col("cell") == F.greatest("firsta", "firstb")))
            .where(apart <= epsilon**2 * 1.000001).select(F.col("blocka").alias("a"), F.col("blockb").alias("b")))


class _Join:
    """Links between two runs of vectors in grid order, found by halving the runs."""

    LEAF = 512

    def __init__(self, units: np.ndarray, turned: np.ndarray, weights: np.ndarray, threshold: float):
        self.units, self.turned, self.weights, self.threshold = units, turned, weights, threshold
        self.reach = 2 - 2 * threshold + 1e-9
        self.links, self.edges = np.zeros(len(units), dtype=np.int64), []

    def run(self, a: slice, b: slice) -> None:
        ours, theirs = self.turned[a], self.turned[b]
        gap = np.maximum(np.maximum(ours.min(0) - theirs.max(0), theirs.min(0) - ours.max(0)), 0)
        if gap @ gap > self.reach:
            return
        if max(len(ours), len(theirs)) <= self.LEAF:
            return self._compare(a, b)
        halves = lambda s: [slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)]
        if a == b:
            one, two = halves(a)
            pairs = [(one, one), (one, two), (two, two)]
        else:
            pairs = [(x, b) for x in halves(a)] if len(ours) >= len(theirs) else [(a, y) for y in halves(b)]
        for x, y in pairs:
            self.run(x, y)

    def _compare(self, a: slice, b: slice) -> None:
        linked = self.units[a] @ self.units[b].T >= self.threshold
        if a == b:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.links[a] += linked @ self.weights[b]
        if a != b:
            self.links[b] += self.weights[a] @ linked
        # Spread the least place over linked ones until nothing changes: a star per component.
        ours, theirs = np.arange(a.start, a.stop), np.arange(b.start, b.stop)
        while True:
            new = np.minimum(theirs, np.where(linked, ours[:, None], len(self.units)).min(0))
            newer = np.minimum(ours, np.where(linked, new, len(self.units)).min(1))
            if (new == theirs).all() and (newer == ours).all():
                break
            ours, theirs = newer, new
        for places, least in ((a, ours), (b, theirs)):
            own = np.arange(places.start, places.stop)
            self.edges.append(np.stack([own, least])[:, own != least])

    def components(self) -> np.ndarray:
        """The least place linked to each place."""
        x, y = np.concatenate(self.edges, axis=1) if self.edges else np.empty((2, 0), dtype=np.int64)
        return least_linked(len(self.units), x, y)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding", block_rows: int = 8192) -> DataFrame:
    """``id_col, n_links, component_id, kept``: vectors linked by a cosine of at least ``threshold``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the vector that has it. Equal vectors are compared
    once and counted by their number. The rest is sorted by grid cells on its leading principal
    dimensions and cut into blocks; pairs of blocks that may hold links are joined in a task
    each, which halves them and skips parts that are provably too far apart. Tasks return
    counts and one link per vector, never lists of pairs.

    Vectors that can't be compared (see :func:`usable_vectors`) have no links. Rows that repeat
    id and vector count once. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    epsilon = float(np.sqrt(2 - 2 * threshold))
    usable = usable_vectors(vectors, id_col, vector_col)
    keyed = usable.select("id", "vector", F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2"))
    classes = checkpointed(keyed.groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")))
    everyone = vectors.select(F.col(id_col).cast("long").alias("id")).distinct()
    if classes.isEmpty():
        return everyone.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                               F.lit(True).alias("kept"))
    directions = _principal(classes)
    rows = checkpointed(_grid_ordered(classes.select("id", "n", "vector"), directions, epsilon, block_rows))
    pairs = checkpointed(_near_blocks(rows, directions, epsilon))
    wanted = pairs.withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        units = _units(group["vector"])
        task = _Join(units, units @ directions, group["n"].to_numpy(), threshold)
        cut = int((group["block"] == group["a"]).sum())
        both = slice(0, len(group))
        task.run(*((both, both) if cut == len(group) else (slice(0, cut), slice(cut, len(group)))))
        ids, linked = group["id"].to_numpy(), task.links > 0
        return pd.DataFrame({"id": ids[linked], "links": task.links[linked], "other": ids[task.components()][linked]})

    found = checkpointed(rows.join(wanted, "block").groupBy("a", "b").applyInPandas(join, "id long, links long, other long"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = (classes.drop("vector").join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    members = keyed.drop("vector").join(placed, ["k1", "k2"]).drop("k1", "k2")
    return (everyone.join(members, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))

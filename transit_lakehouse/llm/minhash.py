"""Near-duplicate documents: one-pass MinHash sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.llm.common import connected_components, least_linked
from transit_lakehouse.session import checkpointed, ship_package

#: Sketch coordinates: 40 bands of 6 miss a pair at similarity 0.8 once in 200,000.
BANDS, ROWS = 40, 6
#: Members of a group that one task compares with as many others.
BLOCK = 128

_P, _A, _B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z as a-z
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTES = 1_000_000  # text worked on at a time; hashing takes about 40 times as much memory


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    x = (x ^ (x >> np.uint64(29))) * _A
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``words`` words, sorted, and the number of each text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased; a text with
    fewer words is one run, and one without words has none.
    """
    data = np.frombuffer(b"".join(t.encode() + b" " for t in texts), dtype=np.uint8)
    ends_of_texts = np.cumsum([len(t.encode()) + 1 for t in texts])
    white = _WHITE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], white, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a difference of prefix sums, with the place of its start divided out.
    powers, inverse = np.ones((2, len(data) + 1), dtype=np.uint64)
    powers[1:], inverse[1:] = _P, pow(int(_P), -1, 2**64)
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * powers[:-1], dtype=np.uint64)])
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    owner = np.searchsorted(ends_of_texts, starts, side="right")
    n_words = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    runs = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), runs)
    start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + first[owner]
    shingles = np.zeros(len(start), dtype=np.uint64)
    last = first[owner] + n_words[owner]
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    for k in range(words):
        shingles = shingles * _A + np.where(start + k < last, padded[start + k], np.uint64(0)) + np.uint64(1)
    shingles = _mixed(shingles)
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(texts))


def sketches(shingles: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """One sketch of ``size`` coordinates per set, all of them filled.

    Each round throws every element into one hashed bin with a hashed value, earlier rounds
    winning. A set leaves once its bins are full, so large sets need a round or two. The last
    ``size`` rounds send all elements to one bin each, which fills whatever is still empty. Two
    sets agree on a coordinate with a probability equal to their similarity, with concentration
    as for independent hashes.
    """
    out = np.zeros((len(counts), size), dtype=np.uint64)
    open_sets = np.flatnonzero(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    filled = np.zeros((len(counts), size), dtype=bool)
    for turn in range(2 * size):
        if not len(open_sets):
            break
        value = _mixed(shingles + np.uint64((turn + 1) * int(_P) % 2**64))
        bins = (value % np.uint64(size)).astype(np.int64) if turn < size else np.full(len(value), turn - size)
        value = _mixed(value)
        place = owner * size + bins
        free = ~filled.ravel()[place]
        place, value = place[free], value[free]
        order = np.argsort(value)
        out.ravel()[place[order[::-1]]] = value[order[::-1]]  # the last one written is the least
        filled.ravel()[place] = True
        still = ~filled.all(1)
        keep = still[owner]
        shingles, owner, open_sets = shingles[keep], owner[keep], open_sets[still[open_sets]]
    return out


def _set_keys(shingles: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """16 bytes per set, from two sums over its elements; None for an empty set."""
    ends = np.cumsum(counts)
    sums = []
    for values in (shingles, _mixed(shingles ^ _P)):
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
        sums.append(total[ends] - total[ends - counts])
    keys = np.column_stack(sums).astype(">u8").tobytes()
    return [keys[16 * k: 16 * k + 16] if n else None for k, n in enumerate(counts)]


def _parts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``_BYTES`` each."""
    start = size = 0
    for k, text in enumerate(texts):
        if k > start and size + len(text) > _BYTES:
            yield start, k
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """``id, row_key, n_shingles, set_key, bands`` per row; equal sets have equal keys."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in _parts(texts):
                shingles, counts = shingle_sets(texts[a:b], words)
                coords = sketches(shingles, counts, BANDS * ROWS).reshape(b - a, BANDS, ROWS)
                bands = np.zeros((b - a, BANDS), dtype=np.uint64)
                for k in range(ROWS):
                    bands = _mixed(bands * _A + coords[:, :, k] + np.arange(BANDS, dtype=np.uint64))
                yield pd.DataFrame({"id": batch["id"].iloc[a:b], "row_key": batch["row_key"].iloc[a:b], "n_shingles": counts, "set_key": _set_keys(shingles, counts),
                                    "bands": list(bands.view(np.int64))})

    return docs.mapInPandas(sketch, "id long, row_key long, n_shingles long, set_key binary, bands array<long>")


def _shingled(docs: DataFrame, words: int) -> DataFrame:
    """``set_key, shingles`` of each document."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in _parts(texts):
                shingles, counts = shingle_sets(texts[a:b], words)
                yield pd.DataFrame({"set_key": _set_keys(shingles, counts),
                                    "shingles": np.split(shingles.view(np.int64), np.cumsum(counts)[:-1])})

    return docs.select("text").mapInPandas(cut, "set_key binary, shingles array<long>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept``: groups of documents linked by near-equal texts.

    Documents whose sets of ``words``-word shingles share ``percent`` of their union are linked;
    ``component_id`` is the smallest id reachable by links and ``kept`` marks that document.
    Equal sets are one class first, so copies cost one row each. Classes that share a band of
    their sketches are candidates, and a link counts only if the full sets confirm it.

    No list of all pairs is made within a bucket. Its most central member is the pivot that all
    others are compared with, and those linked to it are one component. The few that are not are
    compared with the pivot's whole group, block by block inside tasks that return links only.

    A null text, and one without words, has no shingles and no links. Rows that repeat an id are
    documents of their own; each row is returned. A document without id is linked like any other,
    but its ``kept`` is null; a group without any id has a null ``component_id``. An empty table
    gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("row_key", F.coalesce("id", F.xxhash64("text")))  # finds texts again, also those without id
    sketched = checkpointed(_sketched(rows, words))
    classes = sketched.where("set_key IS NOT NULL").select("set_key", "bands").dropDuplicates(["set_key"])
    buckets = classes.select(F.col("set_key").alias("node"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = checkpointed(buckets.join(shared, "bucket"))
    candidates = (sketched.join(members.select(F.col("node").alias("set_key")).distinct(), "set_key", "left_semi")
                  .groupBy("set_key").agg(F.min("row_key").alias("row_key")).select("row_key").distinct())
    sets = checkpointed(_shingled(rows.join(candidates, "row_key", "left_semi"), words).dropDuplicates(["set_key"]))
    components = _components(members, sets, percent)
    placed = checkpointed(sketched.drop("bands", "row_key").join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
                          .withColumn("component", F.coalesce("component", "set_key")))
    least = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return (placed.join(least, "component", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def _components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` by confirmed links between members ``(bucket, node, size)`` of one bucket."""
    central = members.groupBy("node").agg(F.sum("size").alias("score"))
    pivots = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("score", "node"))["node"].alias("pivot"))
    stars = checkpointed(members.join(pivots, "bucket").select("pivot", "node").distinct())
    linked = checkpointed(_confirmed(stars.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")), sets, percent))
    both = linked.unionByName(linked.select(F.col("b").alias("a"), F.col("a").alias("b")))
    groups = stars.where("node <> pivot").join(
        both.select(F.col("a").alias("pivot"), F.col("b").alias("node"), F.lit(True).alias("linked")), ["pivot", "node"], "left")
    return connected_components(linked.unionByName(_links_of_others(groups, sets, percent)))


def _links_of_others(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between members of a pivot's group of which one isn't linked to the pivot."""
    sizes = groups.groupBy("pivot").agg(F.count("*").alias("n"), F.count_if(F.col("linked").isNull()).alias("others"))
    dealt = groups.join(sizes.where("n > 1 AND others > 0"), "pivot")

    def blocks(n: str) -> F.Column:
        return F.ceil(F.col(n) / BLOCK)

    def every(n: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))

    own = F.xxhash64("node")
    asking = dealt.where("linked IS NULL").select("pivot", "node", F.pmod(own, blocks("others")).alias("x"), every("n").alias("y"), F.lit(True).alias("asks"))
    asked = dealt.select("pivot", "node", every("others").alias("x"), F.pmod(own, blocks("n")).alias("y"), F.lit(False).alias("asks"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ours, theirs = block[block["asks"]], block[~block["asks"]]
        links = [np.empty((2, 0), dtype=np.int64)]
        if len(ours) and len(theirs):
            sizes = theirs["shingles"].map(len).to_numpy()
            owner, shingles = np.repeat(np.arange(len(theirs)), sizes), np.concatenate(theirs["shingles"].to_list())
            order = np.argsort(shingles)
            owner, shingles = owner[order], shingles[order]
            for at, own in enumerate(ours["shingles"]):
                first, last = (np.searchsorted(shingles, own, side=side) for side in ("left", "right"))
                times = last - first
                found = owner[np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)]
                common = np.bincount(found, minlength=len(theirs))
                alike = np.flatnonzero(common * 100 >= (sizes + len(own) - common) * percent)
                links.append(np.stack([np.full(len(alike), len(theirs) + at), alike]))
        # One link per node keeps the components, so a tight group gives no list of pairs.
        nodes = np.array([*theirs["node"], *ours["node"]], dtype=object)
        least = least_linked(len(nodes), *np.concatenate(links, axis=1))
        moved = least != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[moved], "b": nodes[least[moved]]})

    rows = asking.unionByName(asked).join(sets.withColumnRenamed("set_key", "node"), "node")
    return rows.groupBy("pivot", "x", "y").applyInPandas(compare, "a binary, b binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs whose full sets are similar enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    x, y, shared = F.size("x"), F.size("y"), F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b")
            .where((F.least(x, y) * 100 >= F.greatest(x, y) * percent) & (shared * 100 >= (x + y - shared) * percent))
            .select("a", "b"))

"""Steps that several operators share: ranks in groups of any size, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from transit_lakehouse.session import checkpointed, ship_package

_INPUT = "_input_of_new_columns"


def with_text_columns(df: DataFrame, text: str, start: Callable[[], Callable[[list], tuple]], fields: str,
                      keep: list[str] | None = None, rows: int = 1000) -> DataFrame:
    """The columns ``keep`` (default: all) and new ones that Python makes from the column ``text``.

    ``start`` is called once per task and returns the function that turns a list of texts, null
    ones being None, into one list per field. Arrow hands the other columns through untouched.
    Columns named like a new field are replaced.
    """
    import pyarrow as pa

    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                made = make(batch.column(batch.num_columns - 1).to_pylist())
                arrays = [*batch.columns[:-1], *(pa.array(v, type=t) for v, t in zip(made, types))]
                yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names[:-1], *new.names])

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in new.fields]
    ship_package(df.sparkSession)
    return (df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias(_INPUT))
            .mapInArrow(run, StructType([*(df.schema[c] for c in kept), *new.fields])))


def ranked(df: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's gapless rank from 0 within its group, whatever the group's size.

    ``bucket`` splits a group into slices that follow the wanted order of rows and are small
    enough to sort in one task; within a slice ``order`` decides. Ranks within slices are lifted
    by the sizes of earlier slices, so no task sees a whole group. Group columns must not be
    null. ``df`` is read twice, so pass stored or cheap rows.
    """
    sliced = df.withColumn("_slice", bucket)
    keys = [*group, "_slice"]
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    lifts = (sliced.groupBy(*keys).agg(F.count("*").alias("_size"))
             .withColumn("_lift", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return sliced.join(lifts, keys).withColumn(name, F.col("_lift") + place).drop("_slice", "_lift")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``edges (a, b)``; the component is its smallest node.

    Alternates two steps until the edges no longer change: every node's larger neighbours are
    linked to the smallest neighbour, then its smaller neighbours are. Each keeps components
    whole and turns them into stars in a logarithmic number of rounds. A hub's edges are
    combined by partial minima and a join that adaptive execution can split.
    """
    edges = checkpointed(_oriented(edges.select("a", "b")))
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _oriented(_linked_to_least(both, both.where("b > a")))
        edges = checkpointed(_oriented(_linked_to_least(edges, edges)))
        last, state = state, _state(edges)
        if state == last:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
                    .distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _linked_to_least(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """For each edge ``a - b`` of ``moved``: ``b`` and ``a`` linked to the least of ``a`` and its neighbours."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    to_least = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return to_least.unionByName(least.select("a", F.col("least").alias("b")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def least_linked(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of the places 0 to n - 1 the least place that links ``x - y`` lead to."""
    least, last = np.arange(n), None
    while last is None or (last != least).any():
        last = least.copy()
        low = np.minimum(least[x], least[y])
        np.minimum.at(least, x, low)
        np.minimum.at(least, y, low)
        least = least[least]
    return least

"""As-of join: for each left row, the latest right row at or before its time, within a key.

Spark has no native as-of join. Instead of joining every left row to every
right row of its key and filtering (which grows with the product of both
sides), the two sides are unioned, sorted once per key, and each left row takes
the last right row seen so far with ``last(..., ignorenulls=True)``. Work is a
single shuffle and sort of both inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              right_cols: Sequence[str], right_first_on_ties: bool = True) -> DataFrame:
    """Left rows with ``right_cols`` of the latest right row whose time is not after the left time.

    Left rows without such a right row get NULLs. When several right rows share
    the winning time, the greatest (by ``right_cols``) is taken.
    """
    by = list(by)
    lcols = [c for c in left.columns if c not in by]
    payload = F.struct(*[F.col(c) for c in right_cols])
    l_payload = F.struct(*[F.col(c) for c in lcols])
    r_type = right.select(payload.alias("p")).schema[0].dataType
    l_type = left.select(l_payload.alias("p")).schema[0].dataType
    r_first, l_first = (0, 1) if right_first_on_ties else (1, 0)
    l_side = left.select(*by, F.col(left_time).alias("_t"), F.lit(l_first).alias("_side"),
                         l_payload.alias("_l"), F.lit(None).cast(r_type).alias("_r"))
    r_side = right.select(*by, F.col(right_time).alias("_t"), F.lit(r_first).alias("_side"),
                          F.lit(None).cast(l_type).alias("_l"), payload.alias("_r"))
    w = (Window.partitionBy(*by).orderBy("_t", "_side", "_r")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = l_side.unionByName(r_side).withColumn("_match", F.last("_r", ignorenulls=True).over(w))
    return both.where(F.col("_l").isNotNull()).select(
        *by, *[F.col(f"_l.{c}").alias(c) for c in lcols], *[F.col(f"_match.{c}").alias(c) for c in right_cols])

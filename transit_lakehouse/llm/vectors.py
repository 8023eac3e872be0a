"""What the vector operators share: which vectors count, and matrices from array columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` once per distinct row whose vector can be compared.

    Null and zero vectors and those with null, NaN or infinite components are left out, as are
    vectors of another length than most have.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0)).dropDuplicates()


def matrix(column: pd.Series) -> np.ndarray:
    """An array column as a matrix in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, 0))


def hash_sample(rows: DataFrame, size: int) -> pd.DataFrame:
    """About ``size`` rows (all, if fewer), picked by a hash of their id."""
    share = size / max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < F.lit(share * (1 << 30))).toPandas()

"""Session-level helpers: where jobs write, and shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Applications whose executors have this package. Streams run batches in sessions of their own, so no session can tell.
_shipped: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is only read here,
    and a cluster session without it is refused. In a local session (as in tests)
    a fresh folder is created and set when it is missing.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="transit-lakehouse-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def session_setting(spark: SparkSession, key: str, value) -> Iterator[None]:
    """``key`` set to ``value`` within the block, and as it was before afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, lineage cut.

    Reliable checkpoints survive lost executors; use for small or reused
    intermediate results and to keep iterative plans flat.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str, location: str | None = None) -> str:
    """A fresh folder for one run of a job, below ``location`` or else below the checkpoint root."""
    parent = location.rstrip("/") if location else f"{checkpoint_root(spark)}/transit_lakehouse"
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    The package is zipped into a temporary folder of the driver and handed to
    ``addPyFile``, which Spark itself serves to every executor.
    """
    if spark.sparkContext.applicationId in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zpath = os.path.join(tempfile.mkdtemp(prefix="transit-lakehouse-pyfiles-"), "transit_lakehouse.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(pkg_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for fn in filenames:
                if fn.endswith(".py") or fn.endswith(".sql"):
                    full = os.path.join(dirpath, fn)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zpath)
    _shipped.add(spark.sparkContext.applicationId)

"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without one (a
    test) gets a fresh private folder; on a cluster that folder would be on another
    disk for every executor, so a missing setting is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="stationlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


#: Paths of the tables written by :func:`stored` since :func:`passing_tables` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes in this block when the block ends.

    For work that goes on for ever, such as a micro-batch: its result must be written inside the block.
    """
    paths: list[str] = []
    token = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in paths:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, written once to shared storage and read back.

    This ends its lineage and fixes what would differ if it were computed again, such
    as the partition of a row.
    """
    path = new_path(frame.sparkSession, name)
    if (paths := _passing.get()) is not None:
        paths.append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

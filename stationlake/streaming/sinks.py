"""Idempotent micro-batch sinks.

Each micro-batch is written into its own ``batch`` partition with dynamic partition
overwrite, so a batch that Spark replays after a failure replaces its earlier,
possibly partial, output instead of adding to it. The tag combines a stream name
(stable for one checkpoint) with the batch id, so two streams into the same table
never overwrite each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"


def stream_name(checkpoint: str) -> str:
    """A short, stable name for the stream that owns ``checkpoint``."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def batch_tag(name: str, batch_id: int) -> str:
    return f"{name}-{batch_id:012d}"


def write_batch(df: DataFrame, path: str, tag: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch into ``path``, replacing that batch's earlier output."""
    (df.withColumn(BATCH_COLUMN, F.lit(tag))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COLUMN)
     .format(fmt)
     .save(path))

"""Publish archive files as they land, each file once.

The source is a stream of archive lines (``file_name``, ``line_no``, ``line``) in
which every file arrives whole within one micro-batch, as Spark's file source
guarantees for the files it picks up. Each batch is parsed exactly like the batch
archive jobs, its messages are written in observation-hour then station order, and
its rejected lines go to quarantine. The checkpoint records which files were
consumed, so a restart neither skips nor republishes a file, and batch-partitioned
overwrites make a replayed batch replace its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stationlake.sources import archive
from stationlake.streaming.sinks import batch_tag, stream_name, write_batch

ARCHIVE_LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])


def archive_lines_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive lines landed as Parquet files, each holding whole archive files."""
    from stationlake.streaming.sources import _file_stream
    return _file_stream(spark, path, ARCHIVE_LINES_SCHEMA, max_files_per_trigger)


def publish_batch(lines: DataFrame, out: str, rejects: str, tag: str) -> None:
    lines = lines.persist()
    try:
        write_batch(archive.archive_messages(lines), out, tag)
        write_batch(archive.archive_rejects(lines), rejects, tag)
    finally:
        lines.unpersist()


def stream_publish(lines: DataFrame, out: str, rejects: str, checkpoint: str,
                   available_now: bool = False,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start publishing each newly landed archive file's messages into ``out``."""
    name = stream_name(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, out, rejects, batch_tag(name, batch_id))

    writer = (lines.writeStream.queryName(f"publish-{name}")
              .option("checkpointLocation", checkpoint).foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

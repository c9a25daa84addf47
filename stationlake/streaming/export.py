"""Continuous export of stored observations as time-series database lines.

Lines follow :mod:`stationlake.sinks.line_protocol`. A line's time is the arrival time
plus the row's rank among all rows of the same station and arrival time, so a row that
comes in later may move the others. Exported rows are therefore kept, partitioned by the
UTC hour of their arrival, and each batch writes the lines of the hours it touches anew.
Rows are batch-partitioned and hours are replaced as a whole, so a replayed batch leaves
one copy, and neither batching nor the order of rows changes the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.values import format_time
from stationlake.schema import OBSERVATION_COLUMNS
from stationlake.session import passing_tables
from stationlake.sinks.line_protocol import ranked_lines
from stationlake.streaming.sinks import BATCH_COLUMN, batch_tag, stream_name, write_batch

HOUR_PARTITION = "arrival_hour"


def _arrival_hour() -> Column:
    return F.translate(F.substring(format_time("ingest_time"), 1, 13), " ", "T")


def export_batch(batch: DataFrame, lines_path: str, rows_path: str, tag: str) -> None:
    """Keep one micro-batch's rows and write the lines of all hours that it touches."""
    spark = batch.sparkSession
    rows = batch.select(*OBSERVATION_COLUMNS).withColumn(HOUR_PARTITION, _arrival_hour())
    touched = Observation()
    rows = rows.observe(touched, F.collect_set(HOUR_PARTITION).alias("hours"))
    write_batch(rows, rows_path, tag, partition_by=(HOUR_PARTITION,))
    kept = spark.read.schema(f"{rows.schema.simpleString()[7:-1].replace(':', ' ')}, {BATCH_COLUMN} string").parquet(rows_path)
    lines = ranked_lines(kept.where(F.col(HOUR_PARTITION).isin(touched.get["hours"])), HOUR_PARTITION)
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(HOUR_PARTITION).text(lines_path))


def stream_point_export(obs_stream: DataFrame, lines_path: str, rows_path: str,
                        checkpoint: str, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start exporting a stream of stored observations as line files."""
    name = stream_name(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(batch.sparkSession):
            export_batch(batch, lines_path, rows_path, batch_tag(name, batch_id))

    writer = (obs_stream.writeStream.queryName(f"export-{name}")
              .option("checkpointLocation", checkpoint).foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

"""Continuous ingestion of the message topic into the stored observations table.

Source → decode → split → two idempotent sinks: storable records are appended to the
observations table, partitioned by the UTC date of arrival; the rest go, with their
raw text and reason, to a quarantine table. The arrival time is Spark's micro-batch
timestamp, which is recorded in the checkpoint's offset log, so a replayed batch
gets the same time, the same date partition and therefore replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.values import utc_date
from stationlake.operators.series import DATE_PARTITION
from stationlake.sources.messages import kept_and_rejected, to_observations, to_rejects
from stationlake.schema import READINGS
from stationlake.streaming.sinks import batch_tag, stream_name, write_batch

# Columns of a stored row as ingestion writes it (the table adds its partitions).
STORED_COLUMNS = ("partition", "offset", "measurement", "station", "obs_time", "ingest_time",
                  "seq", *READINGS)


def ingest_batch(batch: DataFrame, table: str, rejects: str, tag: str) -> None:
    """Decode one micro-batch once and write both of its outputs."""
    decoded = kept_and_rejected(batch, keep=("_ingest_time",)).persist()
    try:
        rows = to_observations(decoded, F.col("_ingest_time"))
        write_batch(rows.withColumn(DATE_PARTITION, utc_date("ingest_time")), table, tag,
                    partition_by=(DATE_PARTITION,))
        write_batch(to_rejects(decoded), rejects, tag)
    finally:
        decoded.unpersist()


def stream_ingest(records: DataFrame, table: str, rejects: str, checkpoint: str,
                  available_now: bool = False,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting a stream of topic records (Kafka or file source).

    ``available_now`` processes everything present and stops; otherwise the query runs
    until stopped, triggered every ``processing_time`` (default: as soon as possible).
    """
    name = stream_name(checkpoint)
    stamped = records.select("partition", "offset", "value",
                             F.current_timestamp().alias("_ingest_time"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, table, rejects, batch_tag(name, batch_id))

    writer = (stamped.writeStream.queryName(f"ingest-{name}")
              .option("checkpointLocation", checkpoint).foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

"""Continuous delivery of the message topic to an external time-series database.

Each micro-batch is decoded once. Storable records become points, the rest go to
quarantine. The database replaces a point of the same measurement, tag and time, so
delivery is safe to repeat as long as a repeated record keeps its time: that time is the
batch's timestamp, which the checkpoint records, plus the record's rank among those of its
station in the batch, in nanoseconds. A batch takes longer than a nanosecond per record, so
the next one's times never overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.session import passing_tables
from stationlake.sinks.line_protocol import deliver, point_lines
from stationlake.sources.messages import kept_and_rejected, to_observations, to_rejects
from stationlake.streaming.sinks import batch_tag, stream_name, write_batch


def stream_point_delivery(records: DataFrame, connect: Callable[[], object], send: Callable[[object, Sequence[str]], None],
                          rejects: str, checkpoint: str, available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start sending every storable record of a topic stream to a database.

    ``connect`` and ``send`` are those of :func:`stationlake.sinks.line_protocol.deliver`: one
    connection per partition, opened and closed on the executor.
    """
    name = stream_name(checkpoint)
    stamped = records.select("partition", "offset", "value", F.current_timestamp().alias("_ingest_time"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = kept_and_rejected(batch, keep=("_ingest_time",)).persist()
        try:
            with passing_tables(batch.sparkSession):
                deliver(point_lines(to_observations(decoded, F.col("_ingest_time"))), connect, send)
            write_batch(to_rejects(decoded), rejects, batch_tag(name, batch_id))
        finally:
            decoded.unpersist()

    writer = (stamped.writeStream.queryName(f"delivery-{name}")
              .option("checkpointLocation", checkpoint).foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

"""All six dashboard panels computed together over a trailing arrival-time range.

Every refresh reads the stored table once per panel with the same pruned range, so
each panel scans only the date partitions of the last few minutes. Results of
different shapes are returned as one table of (panel, row as JSON) so a refresh is
a single output.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.operators.series import as_utc
from stationlake.plans import panels
from stationlake.streaming.sinks import batch_tag, stream_name, write_batch

SPAN = timedelta(minutes=5)


def refresh(obs: DataFrame, as_of: datetime, station: str, span: timedelta = SPAN
            ) -> DataFrame:
    """The six panels over ``[as_of - span, as_of)`` as (as_of, panel, row) rows."""
    stop = as_utc(as_of)
    start = stop - span
    parts = {
        "station_locations": panels.station_locations(obs, start, stop),
        "max_rows_received": panels.max_rows_received(obs, start, stop),
        "station_recap": panels.station_recap(obs, start, stop, station),
        "temperature_series": panels.temperature_series(obs, start, stop, station),
        "mean_tmin_map": panels.mean_tmin_map(obs, start, stop),
        "mean_tmax_map": panels.mean_tmax_map(obs, start, stop),
    }
    out = None
    for name, df in parts.items():
        one = df.select(F.lit(stop).alias("as_of"), F.lit(name).alias("panel"),
                        F.to_json(F.struct(*df.columns)).alias("row"))
        out = one if out is None else out.unionByName(one)
    return out


def dashboard_stream(spark: SparkSession, read_table, out: str, checkpoint: str,
                     station: str, every: str = "5 seconds") -> StreamingQuery:
    """Refresh the panels every few seconds, whether or not new rows have arrived.

    ``read_table()`` returns the stored observations; each refresh writes its panels,
    stamped with their ``as_of`` time, into ``out`` under the batch's partition.
    """
    name = stream_name(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        as_of = datetime.now(timezone.utc)
        write_batch(refresh(read_table(), as_of, station), out, batch_tag(name, batch_id))

    # A clock: one row a second, so every trigger has something to run on.
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (clock.writeStream.queryName(f"dashboard-{name}").option("checkpointLocation", checkpoint)
            .foreachBatch(each_batch).trigger(processingTime=every).start())

"""Alarms for stations that stop sending data, raised and lifted while the feed is stored.

A station's arrivals form sessions: stretches without a break of more than ``SILENCE``. Spark's
session windows keep them as the state of the stream, and a late row lengthens or joins them
like any other. What lies between two sessions is a silence; so is the time since the last one, if
other stations have gone on for longer than that.

After every micro-batch the silences are written to one of two slots in turn, so a reader always
finds a whole table, and the one before it shows what is new. News go to a table of events, in a
partition of the batch: a batch that is repeated after a failure writes the same events again in the
same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.operators.series import drop_null_station, filter_measurement
from stationlake.sources.tables import read_parquet_as
from stationlake.streaming.sinks import batch_tag, stream_name, write_batch

SILENCE = "INTERVAL 5 MINUTES"
SILENCES = "station string, last_seen timestamp, alarm_time timestamp, returned_at timestamp"
EVENTS = f"event string, {SILENCES}, batch string"
_LOCAL_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def sessions(obs: DataFrame, measurement: str = "meteo") -> DataFrame:
    """(station, first_seen, last_seen) of every stretch of arrivals without a silence."""
    rows = drop_null_station(filter_measurement(obs, measurement)).select("station", "ingest_time")
    return (rows.groupBy("station", F.session_window("ingest_time", "5 minutes"))
            .agg(F.min("ingest_time").alias("first_seen"), F.max("ingest_time").alias("last_seen")).drop("session_window"))


def silences(sessions: DataFrame) -> DataFrame:
    """One row per silence: the arrival before it, when it raised the alarm, and the arrival that ended it, if any."""
    order = Window.partitionBy("station").orderBy("first_seen")
    latest = sessions.agg(F.max("last_seen").alias("now"))
    alarm = F.col("last_seen") + F.expr(SILENCE)
    return (sessions.withColumn("returned_at", F.lead("first_seen").over(order)).join(F.broadcast(latest))
            .where(F.coalesce("returned_at", "now") > alarm).select("station", "last_seen", alarm.alias("alarm_time"), "returned_at"))


def silent_station_alarms(obs: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Watch a stream of stored observations; :func:`current_silences` and :func:`alarm_events` read what it finds."""
    name, spark = stream_name(checkpoint), obs.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A row without a station marks the batch, also when there is no silence.
        mark = session.createDataFrame([(None,) * 4], SILENCES)
        batch = batch.persist()
        (silences(batch).unionByName(mark).withColumns({"number": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{path}/silences"))
        batch.unpersist()
        found = news(_after(session, path, batch_id - 1), _after(session, path, batch_id))
        write_batch(found, f"{path}/events", batch_tag(name, batch_id))

    # A running stream keeps the settings it was started with. Sessions are merged before rows
    # leave their task, so a busy station sends one row per task and session.
    merged_locally = spark.conf.get(_LOCAL_MERGE, "false")
    spark.conf.set(_LOCAL_MERGE, "true")
    try:
        writer = (sessions(obs).writeStream.outputMode("complete").queryName(f"alarms-{name}")
                  .option("checkpointLocation", checkpoint).foreachBatch(each_batch))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()
    finally:
        spark.conf.set(_LOCAL_MERGE, merged_locally)


def news(before: DataFrame, now: DataFrame) -> DataFrame:
    """What changed between two states of the silences: ``silent``, ``returned`` or, after a late row, ``withdrawn``."""
    key = ["station", "last_seen"]
    old = before.select(*key, F.col("returned_at").alias("old_return"), F.lit(True).alias("known"), F.col("alarm_time").alias("old_alarm"))
    both = now.withColumn("found", F.lit(True)).join(old, key, "full")
    event = (F.when(F.col("found").isNull(), "withdrawn").when(F.col("returned_at").isNotNull(), "returned").otherwise("silent"))
    changed = F.col("known").isNull() | F.col("found").isNull() | ~F.col("returned_at").eqNullSafe(F.col("old_return"))
    return both.where(changed).select(event.alias("event"), *key, F.coalesce("alarm_time", "old_alarm").alias("alarm_time"),
                                      F.coalesce("returned_at", "old_return").alias("returned_at"))


def _slots(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_as(spark, f"{path}/silences", f"{SILENCES}, number long, slot int")


def _after(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The silences after one of the last two batches."""
    found = drop_null_station(_slots(spark, path))
    return found.where((F.col("slot") == batch_id % 2) & (F.col("number") == batch_id)).drop("slot", "number")


def current_silences(spark: SparkSession, path: str) -> DataFrame:
    """All silences as of the latest batch."""
    return _after(spark, path, _slots(spark, path).agg(F.max("number")).first()[0] or 0)


def alarm_events(spark: SparkSession, path: str) -> DataFrame:
    """Every alarm, return and withdrawal in the order of their batches."""
    return read_parquet_as(spark, f"{path}/events", EVENTS).orderBy("batch", "last_seen", "station")

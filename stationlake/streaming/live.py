"""Live dashboard panels over 5-minute windows that slide by 5 seconds.

A row lies in 60 such windows, so the streams don't aggregate windows. They aggregate
the stored observations, read as a stream, by 5-second buckets of arrival time and
station: one state row per bucket and station, whatever the number of windows. Counts,
sums, extremes and latest values of buckets combine into those of any window, which is
done when a panel is read (``station_counts``, ``mean_map``, …).

No row is ever dropped as late, so there is no watermark and the buckets live in the
checkpoint for the life of the stream. The queries run in update mode: each micro-batch
emits only the buckets it changed, and :func:`changelog_sink` appends them,
batch-partitioned and idempotent, to a changelog table. The current buckets are the
latest versions in that table (:func:`latest_versions`). For streams that run for long,
:func:`fold_changelog` sums the table up from time to time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.values import combined_parts, mean_of_parts, mean_parts, threshold_band
from stationlake.operators.series import (
    drop_missing_values,
    filter_measurement,
    filter_station,
    to_series,
)
from stationlake.schema import RANGE_READINGS, TEMPERATURES
from stationlake.sources.tables import read_parquet_as
from stationlake.streaming.sinks import BATCH_COLUMN, batch_tag, stream_name, write_batch

SLIDE_SECONDS, WINDOW_SECONDS = 5, 300
BUCKET = "bucket"
BUCKET_KEYS = (BUCKET, "station")
WINDOW_KEYS = ("window_start", "window_end")
ORDER = ("ingest_time", "seq")


def live_input(obs: DataFrame, measurement: str = "meteo") -> DataFrame:
    """Rows of one measurement with a station, non-finite readings nulled."""
    df = filter_measurement(obs, measurement).where(F.col("station").isNotNull())
    return drop_missing_values(df)


def bucketed(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per station and 5-second bucket, named by the bucket's start in seconds since 1970."""
    start = F.floor(F.unix_seconds("ingest_time") / SLIDE_SECONDS) * SLIDE_SECONDS
    return df.groupBy(start.cast("long").alias(BUCKET), "station").agg(*aggs)


def windowed(buckets: DataFrame, aggs: Mapping[str, Column], keys: Sequence[str] = ("station",)) -> DataFrame:
    """Combine buckets into every window ``[window_start, window_end)`` that holds them.

    ``aggs`` are plain aggregate functions by the names of their results. What a window holds changes only where a
    bucket comes in or goes out. So each stretch of windows with the same buckets is combined once, and spread into its
    windows at the very end: buckets are moved between tasks, windows never are. One task works on an hour of a
    station at a time, with the few buckets after it that the hour's last windows reach.
    """
    reach = WINDOW_SECONDS - SLIDE_SECONDS

    def hour(second: Column) -> Column:
        return F.floor(second / 3600) * 3600

    values = [c for c in buckets.columns if c != BUCKET and c not in keys]
    hours = F.array_distinct(F.array(hour(F.col(BUCKET) - reach), hour(F.col(BUCKET))))
    held = buckets.withColumn("_hour", F.explode(hours)).repartition("_hour", *keys)
    # A stretch ends at the last window that still holds a bucket, or at the last one before a bucket comes in.
    ends = held.withColumn("_before", F.explode(F.array(F.lit(0), F.lit(WINDOW_SECONDS))))
    ends = ends.select("_hour", *keys, (F.col(BUCKET) - F.col("_before")).alias("_end"),
                       *(F.when(F.col("_before") == 0, F.col(c)).alias(c) for c in (BUCKET, *values)))
    in_order = Window.partitionBy("_hour", *keys).orderBy("_end")
    inside = in_order.rangeBetween(0, reach)
    stretches = ends.select("_hour", *keys, "_end", F.lag("_end").over(in_order).alias("_earlier"),
                            F.count(BUCKET).over(inside).alias("_held"), *(agg.over(inside).alias(c) for c, agg in aggs.items()))
    first = F.greatest(F.col("_earlier") + SLIDE_SECONDS, "_hour")
    last = F.least("_end", F.col("_hour") + (3600 - SLIDE_SECONDS))
    starts = F.when((F.col("_held") > 0) & (first <= last), F.sequence(first, last, F.lit(SLIDE_SECONDS).cast("long")))
    return (stretches.withColumn("_start", F.explode(starts))
            .select(F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + WINDOW_SECONDS).alias("window_end"), *keys, *aggs))


def count_buckets(obs: DataFrame) -> DataFrame:
    """Rows per bucket and station (every row counts, exact copies included)."""
    return bucketed(live_input(obs).select("ingest_time", "station"), [F.count(F.lit(1)).alias("n_rows")])


def station_counts(buckets: DataFrame) -> DataFrame:
    """Rows per window and station."""
    return windowed(buckets, {"n_rows": F.sum("n_rows")})


def station_list(buckets: DataFrame) -> DataFrame:
    """The stations with any row in each window."""
    return windowed(buckets, {})


def map_buckets(obs: DataFrame, field: str) -> DataFrame:
    """What the means of ``field`` and both coordinates need, per bucket and station."""
    df = live_input(obs).select("ingest_time", "station", "lat", "lon", field)
    return bucketed(df, [part for c in ("lat", "lon", field) for part in mean_parts(c)])


def mean_map(buckets: DataFrame, field: str) -> DataFrame:
    """Per window and station with any of them: means of ``field`` and both coordinates."""
    columns = ("lat", "lon", field)
    parts = windowed(buckets, {name: agg for c in columns for name, agg in combined_parts(c).items()})
    means = parts.select(*WINDOW_KEYS, "station", *(mean_of_parts(c).alias(c) for c in columns))
    return means.where(F.col("lat").isNotNull() | F.col("lon").isNotNull() | F.col(field).isNotNull())


def recap_buckets(obs: DataFrame, station: str) -> DataFrame:
    """What the recap of one station needs of every reading, per bucket."""
    df = filter_station(live_input(obs), station).select("ingest_time", "station", *RANGE_READINGS)
    return bucketed(df, [part for f in RANGE_READINGS for part in (
        *mean_parts(f), F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max"))])


def station_recap(buckets: DataFrame) -> DataFrame:
    """Per window: mean, min and max of every reading that has a value."""
    parts = windowed(buckets, {name: agg for f in RANGE_READINGS for name, agg in {
        **combined_parts(f), f"{f}__min": F.min(f"{f}__min"), f"{f}__max": F.max(f"{f}__max")}.items()}, keys=())
    wide = parts.withColumns({f"{f}__mean": mean_of_parts(f) for f in RANGE_READINGS})
    return recap_rows(wide)


def location_buckets(obs: DataFrame) -> DataFrame:
    """Per bucket and station: lat and lon of the latest row that has each, with its order."""
    df = live_input(obs).select("ingest_time", "seq", "station", "lat", "lon")
    return bucketed(df, [F.max(F.when(F.col(c).isNotNull(), F.struct(*ORDER, F.col(c).alias("v")))).alias(c)
                         for c in ("lat", "lon")])


def locations(buckets: DataFrame) -> DataFrame:
    """Per window and station with a position: lat and lon of the latest row that has each."""
    latest = windowed(buckets, {c: F.max(c) for c in ("lat", "lon")})
    latest = latest.withColumns({c: F.col(c)["v"] for c in ("lat", "lon")})
    return latest.where(F.col("lat").isNotNull() | F.col("lon").isNotNull())


def temperature_feed(obs: DataFrame, station: str) -> DataFrame:
    """One station's finite minimum and maximum temperatures, one row per value."""
    df = filter_station(filter_measurement(obs), station)
    long = to_series(df.select("station", "ingest_time", "seq", *TEMPERATURES), TEMPERATURES)
    return long.select("station", "field", "time", "seq", "value")


# ---------------------------------------------------------------- sinks and readers


def changelog_sink(agg: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                   processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a batch-partitioned changelog."""
    name = stream_name(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_tag(name, batch_id))

    writer = (agg.writeStream.outputMode("update").queryName(f"live-{name}")
              .option("checkpointLocation", checkpoint).foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def append_sink(rows: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                processing_time: str | None = None) -> StreamingQuery:
    """Append a stateless stream to a batch-partitioned table, idempotently."""
    name = stream_name(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_tag(name, batch_id))

    writer = (rows.writeStream.queryName(f"feed-{name}")
              .option("checkpointLocation", checkpoint).foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_versions(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key in a changelog (later batches win).

    Batch tags sort in batch order. ``max`` of a struct led by the tag is a partial
    aggregate, so each task reduces its versions before the shuffle on the key.
    """
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("_n")
    return (changelog.groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"_n.{c}").alias(c) for c in values]))


def current_buckets(changelog: DataFrame, snapshots: str, keys: Sequence[str] = BUCKET_KEYS) -> DataFrame:
    """The newest version of every key, from the last snapshot and the batches after it.

    However long a stream has run, a panel reads each key once and what came since :func:`fold_changelog` last ran.
    """
    return latest_versions(_since_snapshot(changelog, snapshots), keys)


def fold_changelog(changelog: DataFrame, snapshots: str, keys: Sequence[str] = BUCKET_KEYS) -> bool:
    """Write a new snapshot of a stream's changelog under ``snapshots``; False if there is nothing to fold.

    The stream may go on meanwhile: its newest batch may still be in writing, so that one is left for next time. A
    snapshot counts once it is noted as complete. Until then readers use the one before, and an interrupted run is simply
    repeated. Folded batches and older snapshots are no longer read; when to delete them is up to the caller.
    """
    spark = changelog.sparkSession
    fresh = changelog.where(F.col(BATCH_COLUMN) > _last_folded(spark, snapshots)).select(BATCH_COLUMN).distinct()
    newest = [r[0] for r in fresh.orderBy(F.desc(BATCH_COLUMN)).limit(2).collect()]
    if len(newest) < 2:
        return False
    complete = _since_snapshot(changelog, snapshots).where(F.col(BATCH_COLUMN) <= newest[1])
    write_batch(latest_versions(complete, keys), f"{snapshots}/buckets", newest[1])
    spark.range(1).select(F.lit(newest[1]).alias("folded")).write.mode("append").parquet(f"{snapshots}/complete")
    return True


def _last_folded(spark: SparkSession, snapshots: str) -> str:
    """Tag of the last batch in the newest complete snapshot; empty before the first one."""
    return read_parquet_as(spark, f"{snapshots}/complete", "folded string").agg(F.max("folded")).first()[0] or ""


def _since_snapshot(changelog: DataFrame, snapshots: str) -> DataFrame:
    """The newest snapshot, as rows of its last batch, and all later batches."""
    folded = _last_folded(changelog.sparkSession, snapshots)
    later = changelog.where(F.col(BATCH_COLUMN) > folded)
    if not folded:
        return later
    snapshot = read_parquet_as(changelog.sparkSession, f"{snapshots}/buckets", changelog.schema)
    return snapshot.where(F.col(BATCH_COLUMN) == folded).unionByName(later)


def max_rows(counts: DataFrame) -> DataFrame:
    """Busiest station's row count per window with its alert colour."""
    return (counts.groupBy(*WINDOW_KEYS).agg(F.max("n_rows").alias("max_rows"))
            .withColumn("band", threshold_band("max_rows")))


def recap_rows(wide: DataFrame) -> DataFrame:
    """Unfold the per-window wide recap into (field, mean, min, max) rows with values."""
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__mean").alias("mean"),
                 F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max"))
        for f in RANGE_READINGS])
    return (wide.select(*WINDOW_KEYS, F.inline(rows))
            .where(F.col("mean").isNotNull()))

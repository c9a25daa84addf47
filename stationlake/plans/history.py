"""Observation-hour history: merging replays into one row per station and hour.

The feed replays the archive, so a station-hour may be stored many times under new
arrival times. :func:`hourly_merge` folds them into one row per (station, hour),
taking each reading from the latest row that has a finite value of it. The merge
shuffles on (station, obs_time), which spreads even the busiest station over many
tasks, and aggregates map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.values import exact_mean, utc_date
from stationlake.operators.series import (
    TimeBound,
    column_stats,
    drop_missing_values,
    filter_measurement,
    filter_station,
    latest_value,
    time_range,
)
from stationlake.plans.panels import decorate_map
from stationlake.schema import RANGE_READINGS, READINGS
from stationlake.session import checkpoint_root

ORDER = ("ingest_time", "seq")
HOUR_KEY = ("station", "obs_time")
MERGED_COLUMNS = (*HOUR_KEY, *READINGS, "versions", "last_ingest_time")


def _hour_rows(obs: DataFrame, measurement: str) -> DataFrame:
    df = filter_measurement(obs, measurement)
    return df.where(F.col("station").isNotNull() & F.col("obs_time").isNotNull())


def hourly_merge(obs: DataFrame, measurement: str = "meteo") -> DataFrame:
    """One row per station-hour; per reading the finite value of the latest row by
    ``(ingest_time, seq)``; ``versions`` rows merged; ``last_ingest_time`` the latest
    arrival."""
    df = drop_missing_values(_hour_rows(obs, measurement))
    return df.groupBy(*HOUR_KEY).agg(
        *[latest_value(c, ORDER).alias(c) for c in READINGS],
        F.count(F.lit(1)).alias("versions"),
        F.max("ingest_time").alias("last_ingest_time"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Fold already-merged rows of the same station-hour together.

    Each state carries, per reading, the ``(ingest_time, seq)`` stamp its value came
    from, so merging states gives the same result as merging the raw rows at once.
    """
    aggs = []
    for c in READINGS:
        stamp = F.col(f"{c}__at")
        key = F.struct(stamp.getField("ingest_time"), stamp.getField("seq"), F.col(c).alias("v"),
                       stamp.alias("at"))
        best = F.max(F.when(F.col(c).isNotNull(), key))
        aggs += [best.getField("v").alias(c), best.getField("at").alias(f"{c}__at")]
    return states.groupBy(*HOUR_KEY).agg(
        *aggs,
        F.sum("versions").alias("versions"),
        F.max("last_ingest_time").alias("last_ingest_time"),
    )


def to_states(obs: DataFrame, measurement: str = "meteo") -> DataFrame:
    """Raw rows as single-row merge states (each reading stamped with its row's order)."""
    df = drop_missing_values(_hour_rows(obs, measurement))
    stamp = F.struct(F.col("ingest_time"), F.col("seq"))
    return df.select(
        *HOUR_KEY,
        *[x for c in READINGS for x in (F.col(c), F.when(F.col(c).isNotNull(), stamp)
                                           .alias(f"{c}__at"))],
        F.lit(1).cast("long").alias("versions"),
        F.col("ingest_time").alias("last_ingest_time"),
    )


def replayed_observations(obs: DataFrame, measurement: str = "meteo") -> DataFrame:
    """Station-hours stored more than once: how often, how many distinct arrivals,
    and the first and last arrival time."""
    df = _hour_rows(obs, measurement).select(*HOUR_KEY, "seq", "ingest_time")
    return (df.groupBy(*HOUR_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("seq").alias("distinct_seq"),
                 F.min("ingest_time").alias("first_ingest"),
                 F.max("ingest_time").alias("last_ingest"))
            .where(F.col("copies") >= 2))


def station_recap_obs_axis(merged: DataFrame, start: TimeBound, stop: TimeBound,
                           station: str) -> DataFrame:
    """Mean, min, max and count of each reading at one station over an
    observation-hour range, each station-hour once after merging replays."""
    df = filter_station(time_range(merged, start, stop, time_col="obs_time"), station)
    return column_stats(df.select(*RANGE_READINGS), RANGE_READINGS)


def mean_map_obs_axis(merged: DataFrame, start: TimeBound, stop: TimeBound,
                      field: str) -> DataFrame:
    """Per-station means of ``field`` and both coordinates over an observation-hour
    range, each station-hour counted once."""
    df = time_range(merged, start, stop, time_col="obs_time").select("station", "lat", "lon",
                                                                      field)
    means = (df.groupBy("station")
             .agg(exact_mean("lat").alias("lat"), exact_mean("lon").alias("lon"),
                  exact_mean(field).alias(field))
             .where(F.col("lat").isNotNull() | F.col("lon").isNotNull()
                    | F.col(field).isNotNull()))
    return decorate_map(means, field)


def station_hour_gaps(obs: DataFrame, measurement: str = "meteo") -> DataFrame:
    """Runs of missing observation hours inside each station's reported span.

    One row per gap: the first and last missing hour and how many hours are missing,
    between two hours the station did report. Replays are folded first (the distinct
    shuffles on (station, hour), so a busy station spreads over many tasks); the
    window then sees each station-hour once, so one station's partition holds at most
    one row per calendar hour of its history, however many times it was replayed.
    """
    hours = (_hour_rows(obs, measurement)
             .select("station", F.timestamp_seconds(F.floor(F.unix_seconds("obs_time") / 3600) * 3600).alias("hour"))
             .distinct())
    nxt = F.lead("hour").over(Window.partitionBy("station").orderBy("hour"))
    step = (F.unix_seconds(F.col("next_hour")) - F.unix_seconds(F.col("hour"))) / 3600
    return (hours.withColumn("next_hour", nxt)
            .where(F.col("next_hour") > F.col("hour") + F.expr("INTERVAL 1 HOUR"))
            .select("station",
                    (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("next_hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    (step - 1).cast("long").alias("missing_hours")))


def daily_station_summary(merged: DataFrame) -> DataFrame:
    """Per station and observation day (UTC): merged station-hours, the day's lowest
    minimum and highest maximum temperature, and the day's rain total.

    Reads the output of :func:`hourly_merge`, so a replayed hour counts once. The
    rain total is summed as an exact decimal where its values allow it, so it does not
    depend on row order.
    """
    day = utc_date("obs_time").alias("obs_date")
    fits = F.col("precip_mm").try_cast("decimal(38,6)")
    rain = F.when(F.bool_and(fits.cast("double") == F.col("precip_mm")), F.try_sum(fits).cast("double")).otherwise(F.sum("precip_mm"))
    return (merged.select("station", day, "t_min", "t_max", "precip_mm")
            .groupBy("station", "obs_date")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.min("t_min").alias("t_min"),
                 F.max("t_max").alias("t_max"),
                 rain.alias("precip_mm")))


COMPASS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")


def wind_rose(merged: DataFrame) -> DataFrame:
    """Per station and compass direction: hours, their share of the station's hours, mean and
    greatest wind speed. Hours without speed or direction don't count; direction 0 is calm."""
    speed, direction = F.col("wind_speed"), F.col("wind_dir")
    point = F.floor(direction * len(COMPASS) / 360 + 0.5) % len(COMPASS)
    sector = F.when(direction == 0, "calm").otherwise(F.get(F.array(*map(F.lit, COMPASS)), point.cast("int")))
    sectors = (merged.where(speed.isNotNull() & direction.between(0, 360))
               .groupBy("station", sector.alias("sector"))
               .agg(F.count(F.lit(1)).alias("n_hours"), exact_mean(speed).alias("mean_speed"), F.max(speed).alias("max_speed")))
    # At most one row per direction is left of each station here.
    share = F.col("n_hours") / F.sum("n_hours").over(Window.partitionBy("station"))
    return sectors.select("station", "sector", "n_hours", share.alias("share"), "mean_speed", "max_speed")


def monthly_anomalies(merged: DataFrame) -> DataFrame:
    """Each station's mean temperature per month against the mean of that calendar month over all years."""
    day = utc_date("obs_time")
    temperature = (F.col("t_min") + F.col("t_max")) / 2
    months = (merged.where(temperature.isNotNull())
              .groupBy("station", F.year(day).alias("year"), F.month(day).alias("month"))
              .agg(F.count(F.lit(1)).alias("n_hours"), exact_mean(temperature).alias("mean_temp")))
    years = Window.partitionBy("station", "month")
    found = months.withColumns({"n_years": F.count(F.lit(1)).over(years), "normal_temp": F.avg("mean_temp").over(years)})
    anomaly = F.when(F.col("n_years") == 1, F.lit(0.0)).otherwise(F.col("mean_temp") - F.col("normal_temp"))
    return found.withColumn("anomaly", anomaly)


# ---------------------------------------------------------------- stored table


def _obs_month(col: str = "obs_time") -> F.Column:
    return F.date_format(utc_date(col), "yyyy-MM")


def hourly_upsert(spark: SparkSession, updates: DataFrame, target: str,
                  batch_id: str, measurement: str = "meteo") -> None:
    """Upsert observation rows into the hourly table at ``target``.

    The table is Parquet keyed by (station, obs_time) and partitioned by observation
    month. Only the months the update touches are rewritten (dynamic partition
    overwrite): their stored states are merged with the new rows and written back.
    Every partition records the batches it holds; one that already holds this batch is
    left alone, so rerunning any earlier batch — even after a failure half-way —
    changes nothing.
    """
    states = to_states(updates, measurement).withColumn("obs_month", _obs_month())
    months = [r[0] for r in states.select("obs_month").distinct().collect()]
    if not months:
        return
    existing, held = _read_existing(spark, target), {}
    if existing is not None:
        held = {r[0]: r[1] for r in existing.where(F.col("obs_month").isin(months))
                .groupBy("obs_month").agg(F.max("batch_ids")).collect()}
        months = [m for m in months if batch_id not in held.get(m, ())]
        if not months:
            return
        old = existing.where(F.col("obs_month").isin(months)).drop("batch_ids")
        states = states.where(F.col("obs_month").isin(months))
        states = states.unionByName(old.select(*states.columns))
    batches = F.create_map(*[x for m in months for x in (F.lit(m), F.array(*[F.lit(b) for b in [*held.get(m, ()), batch_id]]))])
    merged = (merge_states(states.drop("obs_month"))
              .withColumn("obs_month", _obs_month())
              .withColumn("batch_ids", batches[F.col("obs_month")]))
    # Cut the lineage before overwriting partitions this plan also reads.
    if existing is not None:
        checkpoint_root(spark)
        staged = merged.checkpoint(eager=True)
    else:
        staged = merged
    # Range partitioning keeps each task on a contiguous run of (month, station):
    # a month is written as few files, and a large month still spreads over tasks.
    (staged.repartitionByRange("obs_month", "station")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("obs_month")
     .parquet(target))


def _read_existing(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(target)
        return df.withColumn("obs_month", F.col("obs_month").cast("string"))
    except Exception as exc:  # a missing table is the first run
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_hourly(spark: SparkSession, target: str) -> DataFrame:
    """The merged hourly table in its public shape."""
    return spark.read.parquet(target).select(*MERGED_COLUMNS)

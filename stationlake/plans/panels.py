"""The dashboard's panels as DataFrame plans over the wide observations table.

Every panel takes the stored observations, a half-open time range on arrival time
and, where it shows one station, that station. Each is one scan with pushed-down
filters and pruned columns, a partial (map-side) aggregate and at most one shuffle
on the station; a station holding a large share of the rows is reduced on the map
side before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.values import (
    display_value,
    exact_mean,
    scale_to_range,
    threshold_band,
)
from stationlake.operators.series import (
    TimeBound,
    column_stats,
    drop_null_station,
    earliest_row,
    filter_measurement,
    filter_station,
    latest_value,
    panel_input,
    rename_by_regex,
    time_range,
    to_series,
)
from stationlake.schema import OBSERVATION_COLUMNS, RANGE_READINGS, TEMPERATURES

ORDER = ("ingest_time", "seq")


def clean_observations(obs: DataFrame, start: TimeBound, stop: TimeBound,
                       measurement: str = "meteo") -> DataFrame:
    """Stored rows of one measurement in range, non-finite readings nulled.

    Exact copies stay copies; this is the common input of every panel.
    """
    return panel_input(obs, start, stop, measurement).select(*OBSERVATION_COLUMNS)


def station_locations(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Latest known position of each station, for the station map.

    Latitude and longitude are each taken from the latest row, by
    ``(ingest_time, seq)``, that has a finite value of it, so they may come from
    different rows.
    """
    df = panel_input(obs, start, stop).select("station", *ORDER, "lat", "lon")
    return (df.groupBy("station")
            .agg(latest_value("lat", ORDER).alias("lat"), latest_value("lon", ORDER).alias("lon"))
            .where(F.col("lat").isNotNull() | F.col("lon").isNotNull()))


def rows_per_station(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Rows received from each station, every stored row counted, with its alert colour."""
    df = panel_input(obs, start, stop).select("station")
    counts = df.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("band", threshold_band("n_rows"))


def max_rows_received(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Row count of the busiest station with its alert colour; no row for an empty range.

    Every point stores its observation-hour text, so the largest series is the
    busiest station's row count, not the total.
    """
    counts = rows_per_station(obs, start, stop)
    top = counts.agg(F.max("n_rows").alias("max_rows"))
    return (top.where(F.col("max_rows").isNotNull())
            .withColumn("band", threshold_band("max_rows")))


def station_recap_all(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Mean, min, max and count of each reading per station.

    Wind direction is averaged as a plain number (350° and 10° give 180°), as the
    dashboard does.
    """
    df = panel_input(obs, start, stop).select("station", *RANGE_READINGS)
    return column_stats(df, RANGE_READINGS, keys=("station",))


def station_recap(obs: DataFrame, start: TimeBound, stop: TimeBound,
                  station: str) -> DataFrame:
    """Mean, min and max of each reading at one station; a reading with no value has
    no row."""
    df = filter_station(panel_input(obs, start, stop), station).select(*RANGE_READINGS)
    return column_stats(df, RANGE_READINGS).select("field", "mean", "min", "max")


def field_ranges(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Overall min, max, mean and count of each reading across stations (gauge scales)."""
    df = panel_input(obs, start, stop).select(*RANGE_READINGS)
    return column_stats(df, RANGE_READINGS).select("field", "min", "max", "mean", "n")


def temperature_series_all(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Raw minimum and maximum temperature curves of every station, in series order."""
    df = panel_input(obs, start, stop).select("station", *ORDER, *TEMPERATURES)
    long = to_series(df, TEMPERATURES)
    return (long.select("station", "field", "time", "seq", "value")
            .orderBy("station", "field", "time", "seq"))


def temperature_series(obs: DataFrame, start: TimeBound, stop: TimeBound,
                       station: str) -> DataFrame:
    """Raw minimum and maximum temperature curves of one station, in time order."""
    df = filter_station(panel_input(obs, start, stop), station)
    long = to_series(df.select("station", *ORDER, *TEMPERATURES), TEMPERATURES)
    return long.select("station", "field", "time", "seq", "value").orderBy("field", "time", "seq")


def series_rename(points_or_series: DataFrame, pattern: str = r"^t_(.*)$",
                  replacement: str = "T_$1 (°C)") -> DataFrame:
    """Give temperature series display labels with a whole-name regex rule."""
    out = rename_by_regex(points_or_series, pattern, replacement)
    return out.select("station", "field", "label", "time", "seq", "value")


def mean_map(obs: DataFrame, start: TimeBound, stop: TimeBound, field: str) -> DataFrame:
    """Per-station mean of ``field`` and of both coordinates, each over its own values,
    with the value's position on the −20…40 °C colour scale and its display label."""
    df = panel_input(obs, start, stop).select("station", "lat", "lon", field)
    means = (df.groupBy("station")
             .agg(exact_mean("lat").alias("lat"), exact_mean("lon").alias("lon"),
                  exact_mean(field).alias(field))
             .where(F.col("lat").isNotNull() | F.col("lon").isNotNull()
                    | F.col(field).isNotNull()))
    return decorate_map(means, field)


def decorate_map(means: DataFrame, field: str) -> DataFrame:
    """Add the colour-scale position and label columns to per-station means."""
    return means.select(
        "station", "lat", "lon", field,
        scale_to_range(field).alias(f"{field}_pos"),
        display_value(field).alias(f"{field}_label"),
    )


def mean_tmin_map(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Mean minimum temperature and position per station, for the t_min map."""
    return mean_map(obs, start, stop, "t_min")


def mean_tmax_map(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Mean maximum temperature and position per station, for the t_max map."""
    return mean_map(obs, start, stop, "t_max")


def station_list(obs: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Stations with any stored row in range, for the station selector."""
    return panel_input(obs, start, stop).select("station").distinct()


def station_first_row(obs: DataFrame, start: TimeBound, stop: TimeBound,
                      measurement: str = "meteo") -> DataFrame:
    """The first whole stored row of each station, values as stored (NaN kept)."""
    df = drop_null_station(time_range(filter_measurement(obs, measurement), start, stop))
    return earliest_row(df.select(*OBSERVATION_COLUMNS), "station", ORDER)

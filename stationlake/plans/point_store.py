"""Panels and reshaping over the long point store.

The point store holds one row per stored field of a point. These plans answer the
same questions as :mod:`stationlake.plans.panels` directly from that shape, and
convert between the two shapes. Each grouping aggregates map-side before its one
shuffle on the station (or point key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.values import (
    exact_mean,
    finite_or_null,
    format_time,
    parse_utc,
    threshold_band,
)
from stationlake.operators.series import (
    TimeBound,
    fields_as_columns,
    filter_fields,
    filter_station,
    grouping_to_matrix,
    latest_field,
    points_input,
    series_count,
    series_stats,
)
from stationlake.plans.panels import decorate_map
from stationlake.schema import RANGE_READINGS, READINGS, TEMPERATURES

POINT_KEY = ("measurement", "station", "time", "seq")
POINT_ORDER = ("time", "seq")


def observations_to_points(obs: DataFrame) -> DataFrame:
    """Wide → long point store: an ``obs_time`` row per point (its hour as text, or
    ``None`` when unknown) plus one row per finite reading."""
    hour_text = F.coalesce(format_time("obs_time"), F.lit("None"))
    rows = F.array(
        F.struct(F.lit("obs_time").alias("field"), F.lit(None).cast("double").alias("value"),
                 hour_text.alias("value_str")),
        *[F.struct(F.lit(c).alias("field"), finite_or_null(c).alias("value"),
                   F.lit(None).cast("string").alias("value_str")) for c in READINGS],
    )
    return (obs.select("measurement", "station", F.col("ingest_time").alias("time"), "seq",
                       F.inline(rows))
            .where((F.col("field") == "obs_time") | F.col("value").isNotNull()))


def points_to_wide(points: DataFrame) -> DataFrame:
    """Long → wide: one row per point key with ``obs_time`` parsed back and one column
    per reading. One shuffle on the point key, with conditional aggregates instead of
    a pivot."""
    hour = F.max(F.when(F.col("field") == "obs_time", F.col("value_str")))
    merged = fields_as_columns(points, READINGS, POINT_KEY, extra=[hour.alias("_h")])
    obs_time = parse_utc("_h")
    return merged.select(*POINT_KEY, obs_time.alias("obs_time"), *READINGS)


def station_latest_fields(points: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Latest value of every reading per station, each field independently."""
    df = filter_fields(points_input(points, start, stop), READINGS)
    return df.groupBy("station").agg(
        *[latest_field(f, POINT_ORDER) for f in READINGS])


def station_locations_points(points: DataFrame, start: TimeBound, stop: TimeBound
                             ) -> DataFrame:
    """Latest position of every station, from the point store."""
    df = filter_fields(points_input(points, start, stop), ("lat", "lon"))
    return df.groupBy("station").agg(
        *[latest_field(f, POINT_ORDER) for f in ("lat", "lon")])


def station_field_matrix(points: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Station × field matrix of mean readings; empty cells are null."""
    means = station_field_means(points, start, stop)
    return grouping_to_matrix(means, "station", "field", "mean", READINGS)


def station_field_means(points: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Mean of each reading per station, one row per series."""
    df = filter_fields(points_input(points, start, stop), READINGS)
    return df.groupBy("station", "field").agg(exact_mean("value").alias("mean"))


def series_counts(points: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Stored values per (station, field), the observation-hour field included."""
    return series_count(points_input(points, start, stop))


def max_rows_points(points: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Size of the largest series with its alert colour; no row for an empty range."""
    top = series_counts(points, start, stop).agg(F.max("n").alias("max_rows"))
    return (top.where(F.col("max_rows").isNotNull())
            .withColumn("band", threshold_band("max_rows")))


def station_recap_points(points: DataFrame, start: TimeBound, stop: TimeBound,
                         station: str) -> DataFrame:
    """Mean, min and max of each reading at one station, from the point store."""
    df = filter_fields(filter_station(points_input(points, start, stop), station),
                       RANGE_READINGS)
    return series_stats(df, ("field",)).select("field", "mean", "min", "max")


def temperature_series_points(points: DataFrame, start: TimeBound, stop: TimeBound,
                              station: str) -> DataFrame:
    """Raw temperature curves of one station from the point store, in time order."""
    df = filter_fields(filter_station(points_input(points, start, stop), station),
                       TEMPERATURES)
    return df.select("station", "field", "time", "seq", "value").orderBy("field", "time", "seq")


def mean_map_points(points: DataFrame, start: TimeBound, stop: TimeBound,
                    field: str) -> DataFrame:
    """Per-station means of ``field`` and both coordinates from the point store."""
    df = filter_fields(points_input(points, start, stop), ("lat", "lon", field))
    means = df.groupBy("station").agg(
        *[exact_mean(F.when(F.col("field") == f, F.col("value"))).alias(f)
          for f in ("lat", "lon", field)])
    return decorate_map(means, field)


def mean_tmin_map_points(points: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    return mean_map_points(points, start, stop, "t_min")


def mean_tmax_map_points(points: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    return mean_map_points(points, start, stop, "t_max")


def station_list_points(points: DataFrame, start: TimeBound, stop: TimeBound) -> DataFrame:
    """Stations with any stored point in range."""
    return points_input(points, start, stop).select("station").distinct()


def series_rename_input(points: DataFrame, start: TimeBound, stop: TimeBound,
                        station: str) -> DataFrame:
    """One station's temperature rows from the point store, ordered for a chart."""
    df = filter_fields(filter_station(points_input(points, start, stop), station),
                       TEMPERATURES)
    return df.select("station", "field", "time", "seq", "value")

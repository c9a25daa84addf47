"""Checks and repairs of single station-hours: faulty sensors, stuck sensors, missing positions.

All functions take the rows of :func:`stationlake.plans.history.hourly_merge`. What needs a
station's hours in order works on months: a month of one station has few rows, however busy the
station is, and a small table of months carries values over their borders.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.values import utc_date
from stationlake.operators.series import to_long
from stationlake.schema import RANGE_READINGS, TEMPERATURES

EARTH_KM = 6371.0
#: Readings that never rest at one value for long in normal weather.
RESTLESS_READINGS = ("t_min", "t_max", "humidity_min", "humidity_max", "pressure_hpa")
_MONTH = "_month"


def _month(time: str = "obs_time") -> Column:
    return F.trunc(utc_date(time), "month").alias(_MONTH)


def neighbour_check(merged: DataFrame, within_km: float = 20.0, fields: Sequence[str] = TEMPERATURES) -> DataFrame:
    """Each station's values against the median of the stations nearby at the same hour.

    One row per station-hour and field with a value and at least one neighbour: another station with a
    position and a value of that field then, at most ``within_km`` away along the earth's surface. Returns station,
    obs_time, field, value, n_neighbours, neighbour_median and deviation (2 decimals).

    Positions become points in space, which are filed in cubes twice as wide as the distance. Whatever is in reach
    of a point lies in at most eight cubes, also at the poles and across the date line. So stations meet in a
    plain join on the hour and the cube, and no hour is compared as a whole.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    point = {"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM, "z": F.sin(lat) * EARTH_KM}
    some_value = F.coalesce(*fields).isNotNull()
    placed = (merged.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & some_value)
              .select("station", "obs_time", *fields, *(c.alias(axis) for axis, c in point.items())))

    def cube(c: Column) -> Column:
        return F.floor(c / (2 * within_km))

    reach = placed
    for axis in point:
        near = F.array_distinct(F.array(cube(F.col(axis) - within_km), cube(F.col(axis) + within_km)))
        reach = reach.withColumn(f"cube_{axis}", F.explode(near))
    others = placed.select(F.col("station").alias("other"), "obs_time", *(F.col(f).alias(f"other_{f}") for f in fields),
                           *(F.col(axis).alias(f"other_{axis}") for axis in point), *(cube(F.col(axis)).alias(f"cube_{axis}") for axis in point))
    straight = sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in point)
    farthest = 2 * EARTH_KM * math.sin(min(within_km / (2 * EARTH_KM), math.pi / 2))
    pairs = (reach.join(others, ["obs_time", *(f"cube_{axis}" for axis in point)])
             .where((F.col("station") != F.col("other")) & (straight <= farthest ** 2)))
    found = pairs.groupBy("station", "obs_time").agg(*(agg for f in fields for agg in (
        F.max(f).alias(f), F.count(f"other_{f}").alias(f"n_{f}"), F.median(f"other_{f}").alias(f"median_{f}"))))
    rows = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), F.col(f"n_{f}").alias("n_neighbours"),
                              F.col(f"median_{f}").alias("neighbour_median")) for f in fields))
    return (found.select("station", "obs_time", F.inline(rows)).where("value is not null and n_neighbours > 0")
            .withColumn("deviation", F.round(F.col("value") - F.col("neighbour_median"), 2)))


def located_readings(merged: DataFrame) -> DataFrame:
    """Every station-hour with the position its station had then: its own, or else the last known before.

    Latitude and longitude are carried on independently, however old they are; before a station's first one they are null.
    """
    places = ("lat", "lon")
    hours = merged.select("station", "obs_time", *places, *RANGE_READINGS, _month())
    until_now = Window.partitionBy("station", _MONTH).orderBy("obs_time").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("station").orderBy(_MONTH).rowsBetween(Window.unboundedPreceding, -1)
    months = (hours.groupBy("station", _MONTH)
              .agg(*(F.max(F.when(F.col(c).isNotNull(), F.struct("obs_time", c)))[c].alias(c) for c in places))
              .select("station", _MONTH, *(F.last(c, ignorenulls=True).over(earlier).alias(f"before_{c}") for c in places)))
    carried = hours.withColumns({c: F.last(c, ignorenulls=True).over(until_now) for c in places}).join(months, ["station", _MONTH])
    return carried.select("station", "obs_time", *(F.coalesce(c, f"before_{c}").alias(c) for c in places), *RANGE_READINGS)


def stuck_sensors(merged: DataFrame, fields: Sequence[str] = RESTLESS_READINGS, least: int = 2) -> DataFrame:
    """Runs of at least ``least`` equal values in a row per station and field: value, n_values, first_time, last_time.

    Hours without a value neither end nor lengthen a run. Runs are found within months, for all fields at once. Only
    values with an equal neighbour go on from there, and the first and last runs of each month, which may belong together.
    """
    series = ["station", "field"]
    hours = merged.select("station", "obs_time", *fields, _month()).repartition("station", _MONTH)
    month = f"over (partition by station, {_MONTH} order by obs_time)"
    until_now = Window.partitionBy("station", _MONTH).orderBy("obs_time").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumns({f"{side}_{f}": F.expr(f"{side}(`{f}`) ignore nulls {month}") for f in fields for side in ("lag", "lead")})
    hours = hours.withColumns({f"run_{f}": F.count_if(F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col(f"lag_{f}"))).over(until_now) for f in fields})
    rows = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), F.col(f"run_{f}").alias("_run"),
                              F.col(f"lag_{f}").alias("_before"), F.col(f"lead_{f}").alias("_after")) for f in fields))
    value, before, after = (F.col(c) for c in ("value", "_before", "_after"))
    alone = (before != value) & (after != value) if least > 1 else F.lit(False)
    kept = F.filter(rows, lambda r: r["value"].isNotNull())
    values = hours.select("station", _MONTH, "obs_time", F.inline(kept)).where(~F.coalesce(alone, F.lit(False)))
    parts = values.groupBy(*series, _MONTH, "_run").agg(
        F.max("value").alias("value"), F.count("*").alias("n_values"), F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"),
        F.bool_or(before.isNull()).alias("_first"), F.bool_or(after.isNull()).alias("_last"))
    order = Window.partitionBy(*series).orderBy("first_time")
    goes_on = F.col("_first") & F.lag("_last").over(order) & (F.lag("value").over(order) == value)
    runs = parts.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(order)).groupBy(*series, "_run")
    return (runs.agg(F.max(F.when(value == 0, 0.0).otherwise(value)).alias("value"), F.sum("n_values").alias("n_values"),
                     F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
            .where(F.col("n_values") >= least).select(*series, "value", "n_values", "first_time", "last_time"))


def stored_value_check(archive: DataFrame, merged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Archive readings beside the stored ones of the same station and hour, one row per archive line and field.

    Returns station, obs_time, file_name, line_no, field, archive_value, stored_value and outcome: equal (also
    if both are missing), lost (only the stored value is missing), added (only the archive's is) or changed.
    """
    stored = merged.select("station", "obs_time", *(F.col(f).alias(f"stored_{f}") for f in fields))
    both = archive.select("station", "obs_time", "file_name", "line_no", *fields).join(stored, ["station", "obs_time"])
    rows = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("archive_value"), F.col(f"stored_{f}").alias("stored_value")) for f in fields))
    a, b = F.col("archive_value"), F.col("stored_value")
    outcome = (F.when(a.eqNullSafe(b), "equal").when(b.isNull(), "lost").when(a.isNull(), "added").otherwise("changed"))
    return both.select("station", "obs_time", "file_name", "line_no", F.inline(rows)).withColumn("outcome", outcome)


def stored_value_summary(compared: DataFrame) -> DataFrame:
    """How many values of :func:`stored_value_check` had each outcome, per station and field."""
    counts = [F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in ("equal", "lost", "added", "changed")]
    return compared.groupBy("station", "field").agg(F.count("*").alias("n_compared"), *counts)

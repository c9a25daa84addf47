"""Percentiles of readings over any range of days, from one small summary per day.

A summary is a quantile sketch (KLL) of one station, field and UTC day of arrival. Sketches
of several days merge into that of the whole range, so a gauge over a month reads thirty
summaries per series and no observation. Percentiles aren't stretched by one broken value,
as a smallest and a greatest one are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.values import utc_date
from stationlake.operators.series import drop_missing_values, drop_null_station, filter_measurement, to_long
from stationlake.schema import RANGE_READINGS

#: Size of a sketch. A percentile's rank is off by about 0.1 % of the values; up to this many values it is exact.
SKETCH_SIZE = 4096
DAY = "arrival_day"
GAUGE_SHARES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_summaries(obs: DataFrame, fields: Sequence[str] = RANGE_READINGS, measurement: str = "meteo") -> DataFrame:
    """(arrival_day, station, field, n, sketch) of all finite values; tasks sketch their own rows before they meet."""
    rows = drop_missing_values(drop_null_station(filter_measurement(obs, measurement)), fields)
    values = to_long(rows.select("station", utc_date("ingest_time").alias(DAY), *fields), fields, [DAY, "station"])
    return values.groupBy(DAY, "station", "field").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def write_summaries(summaries: DataFrame, table: str) -> None:
    """Store summaries by day. Days that are in ``table`` already are replaced, others stay."""
    (summaries.repartition(DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(table))


def percentiles(summaries: DataFrame, first_day: date, last_day: date, shares: dict[str, float] = GAUGE_SHARES) -> DataFrame:
    """station, field, n and one column per entry of ``shares``, over whole days, both ends included.

    Every percentile is one of the values; a series without values in the range has no row.
    """
    days = summaries.where(F.col(DAY).between(F.lit(first_day), F.lit(last_day)))
    merged = days.groupBy("station", "field").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, shares.values())))
    return merged.select("station", "field", "n", found.alias("_found")).select(
        "station", "field", "n", *(F.col("_found")[i].alias(name) for i, name in enumerate(shares)))

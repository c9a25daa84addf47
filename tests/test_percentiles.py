"""Percentiles from daily sketches against the ranks of all values; the readings of the busy station are made up."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from stationlake import jobs
from stationlake.operators.series import panel_input
from stationlake.plans import percentiles
from stationlake.schema import RANGE_READINGS


def _check(found, values: dict[tuple, list[float]], error: float) -> None:
    assert {(r["station"], r["field"]) for r in found} == set(values)
    for r in found:
        own = sorted(values[r["station"], r["field"]])
        assert r["n"] == len(own)
        shares = percentiles.GAUGE_SHARES
        assert [r[p] for p in shares] == sorted(r[p] for p in shares)
        for name, share in shares.items():
            smaller, up_to = bisect.bisect_left(own, r[name]), bisect.bisect_right(own, r[name])
            assert up_to > smaller and smaller <= (share + error) * len(own) and up_to >= (share - error) * len(own)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gauges_match_ranks(spark, data_root, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no {folder} tables")
    values = defaultdict(list)
    obs = spark.read.parquet(f"{data_root}/{folder}/observations.parquet")
    for row in panel_input(obs, jobs.REPORT_START, jobs.REPORT_STOP).select("station", *RANGE_READINGS).collect():
        for f in RANGE_READINGS:
            if row[f] is not None:
                values[row["station"], f].append(row[f])
    _check(jobs.gauge_percentiles(spark, f"{data_root}/{folder}").collect(), values, 0.005)


def test_busy_station_over_some_days(spark, scratch_dir):
    # 300,000 values over three days, one of which is broken.
    at = F.timestamp_seconds(F.lit(int(datetime(2025, 9, 1, tzinfo=timezone.utc).timestamp())) + F.col("id") % 3 * 86400)
    value = F.when(F.col("id") == 7, 1e9).otherwise(F.pmod(F.xxhash64("id"), F.lit(100_000)).cast("double"))
    obs = spark.range(300_000).select(F.lit("meteo").alias("measurement"), F.lit("BUSY").alias("station"), at.alias("ingest_time"), value.alias("t_min"))
    summaries = percentiles.daily_summaries(obs, ["t_min"])
    for _ in range(2):  # writing a day again replaces it
        percentiles.write_summaries(summaries, scratch_dir + "/days")
    days = spark.read.parquet(scratch_dir + "/days")
    assert days.count() == 3
    kept = [r["t_min"] for r in obs.where("id % 3 < 2").select("t_min").collect()]
    _check(percentiles.percentiles(days, date(2025, 9, 1), date(2025, 9, 2)).collect(), {("BUSY", "t_min"): kept}, 0.003)
    assert percentiles.percentiles(days, date(2024, 9, 1), date(2024, 9, 2)).count() == 0

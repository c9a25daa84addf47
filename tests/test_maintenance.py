"""Compaction keeps every row and sorts each date; a dashboard refresh carries all
panels; number and label formatting rules."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from stationlake.functions.values import utc_date
from stationlake.functions.values import display_value, plain_number
from stationlake.plans import dashboard, maintenance
from stationlake.sources.tables import read_table, table_path

from .oracle import rows


def test_compaction_keeps_rows_and_sorts_dates(spark, small_dir, scratch_dir):
    obs = read_table(spark, table_path(small_dir, "observations"))
    out = f"{scratch_dir}/compact"
    maintenance.compact_observations(obs, out)
    back = read_table(spark, out)
    assert rows(back.drop("ingest_date").collect()) == rows(obs.collect())
    assert back.where(utc_date("ingest_time") != F.col("ingest_date")).count() == 0
    files = back.select(F.input_file_name().alias("f"), "station", "ingest_time", "seq")
    for f in [r[0] for r in files.select("f").distinct().collect()][:5]:
        got = [(r.station is not None, r.station or "", r.ingest_time, r.seq)
               for r in spark.read.parquet(f).collect()]
        assert got == sorted(got)


def test_dashboard_refresh_has_every_panel(spark, small_dir):
    obs = read_table(spark, table_path(small_dir, "observations"))
    out = dashboard.refresh(obs, datetime(2025, 9, 15), "VALDEROC AERO",
                            span=dashboard.timedelta(days=7))
    panels = {r.panel for r in out.collect()}
    assert panels == {"station_locations", "max_rows_received", "station_recap",
                      "temperature_series", "mean_tmin_map", "mean_tmax_map"}
    assert all(isinstance(json.loads(r.row), dict) for r in out.limit(20).collect())


def test_plain_number_and_label(spark):
    vals = [12.3, 100.0, 1e7, 1.5e-4, -0.0, 43.193796, 123456789.125, -3.45, 13.549999999999999]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(plain_number("x")).collect()]
    assert got == ["12.3", "100", "10000000", "0.00015", "-0", "43.193796", "123456789.125",
                   "-3.45", "13.549999999999999"]
    assert all(float(g) == v for g, v in zip(got, vals))
    labels = [r[0] for r in df.select(display_value("x")).collect()]
    assert labels[-2:] == ["-3.5 °C", "13.5 °C"]
    assert labels[4] == "0.0 °C"
    assert spark.createDataFrame([(None,)], "x double").select(display_value("x")).first()[0] == "-"

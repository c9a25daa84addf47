"""Stations compared over years, against plain versions and on rows written by hand; all readings are made up."""

from __future__ import annotations

import random
import statistics
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from stationlake import jobs
from stationlake.plans import history, station_climate, station_climate_sql

from .oracle import duck

HOUR = datetime(2020, 1, 1)
SCHEMA = "station string, obs_time timestamp, lat double, lon double, t_min double, t_max double"


def _hours(spark, rows):
    return spark.createDataFrame([(s, HOUR + timedelta(hours=h), 43.0, 1.0, low, high) for s, h, low, high in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, keys", [("temperature_grid", 4), ("station_correlations", 2)])
def test_equals_sql(spark, data_root, folder, name, keys):
    sql = getattr(station_climate_sql, name.upper())
    expected = {r[:keys]: r[keys:] for r in duck(f"{data_root}/{folder}").execute(sql).fetchall()}
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in getattr(jobs, name)(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == expected.keys() and expected
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, abs=1e-7), key


def test_correlations_in_small_blocks(spark):
    rng, names = random.Random(2), ["Zoé", "a", "B", "é", "𝒳", "～", "still"]
    series = {s: {h: rng.uniform(-9, 30) for h in rng.sample(range(9000), 3000)} for s in names[:-1]} | {"still": dict.fromkeys(range(0, 9000, 2), 4.0)}
    rows = [(s, h, t - 1, t + 1) for s, values in series.items() for h, t in values.items()] + [("a", 9001, None, 3.0), ("alone", 9002, 1.0, 1.0)]
    found = {(r["station_a"], r["station_b"]): r for r in station_climate.station_correlations(_hours(spark, rows), block_stations=2).collect()}
    names.sort(key=str.encode)
    assert set(found) == {(a, b) for i, a in enumerate(names) for b in names[i + 1:]}
    for (a, b), row in found.items():
        shared = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[s][h] for h in shared] for s in (a, b))
        assert row["n_hours"] == len(shared) and row["mean_difference"] == pytest.approx(statistics.mean(x) - statistics.mean(y))
        assert row["correlation"] == (None if "still" in (a, b) else pytest.approx(statistics.correlation(x, y), abs=1e-9))


def _split_plainly(values):
    """Stretches by trying every split with plain sums."""
    n = len(values)
    if n < 2 or (spread := statistics.stdev(values)) < 0.001:
        return [values]
    z = [(v - statistics.fmean(values)) / spread for v in values]
    scores = [k * statistics.fmean(z[:k]) ** 2 + (n - k) * statistics.fmean(z[k:]) ** 2 for k in range(1, n)]
    if max(scores) <= 10:
        return [values]
    k = next(k for k, s in enumerate(scores, 1) if s >= max(scores) - 1e-6)
    return _split_plainly(values[:k]) + _split_plainly(values[k:])


def test_stretches_equal_a_plain_search():
    rng = random.Random(3)
    for jumps in range(6):
        values = [level + rng.gauss(0, 1) for level in rng.choices([0, 3, -4], k=jumps + 1) for _ in range(rng.randint(1, 40))]
        assert [values[i:j] for i, j in station_climate.stretches(np.array(values))] == _split_plainly(values)


def test_planted_shift_is_found(spark):
    rng = random.Random(4)
    rows = [(s, y, m, rng.gauss(0, 0.3) + (2.0 if s == "B" and (y, m) >= (2012, 6) else 0.0)) for s in "ABCDEFGH" for y in range(2008, 2016) for m in range(1, 13)]
    anomalies = spark.createDataFrame([*rows, ("A", 1999, 1, 5.0)], "station string, year int, month int, anomaly double").repartition(3)
    found = [tuple(r) for r in station_climate.sensor_shifts(anomalies).orderBy("station", "first_month").collect()]
    shifted = [r for r in found if r[0] == "B"]
    assert [r[:4] for r in shifted] == [("B", date(2008, 1, 1), date(2012, 5, 1), 53), ("B", date(2012, 6, 1), date(2015, 12, 1), 43)]
    assert shifted[1][4] - shifted[0][4] == pytest.approx(2, abs=0.3)
    assert sum(r[3] for r in found) == 8 * 96


def _estimates(frame):
    return {(r["station"], r["obs_time"], r["field"]): r["estimate"] for r in station_climate.fill_missing_temperatures(frame).collect()}


def test_estimates_are_good_and_never_see_their_value(spark, small_dir):
    merged = history.hourly_merge(spark.read.parquet(f"{small_dir}/observations.parquet"))
    rows = station_climate.fill_missing_temperatures(merged).collect()
    assert len(rows) == 2 * merged.count() and all(r["filled"] == (r["estimate"] if r["value"] is None else r["value"]) for r in rows)
    series = {}
    for r in rows:
        if r["value"] is not None:
            series.setdefault((r["station"], r["field"]), []).append(r)
    errors = [abs(r["estimate"] - r["value"]) for s in series.values() for r in s]
    spreads = [abs(r["value"] - statistics.median(x["value"] for x in s)) for s in series.values() for r in s]
    assert statistics.median(errors) <= statistics.median(spreads) / 4

    rng = random.Random(5)
    base = [(s, 24 * h, t if s != "C" else None, t + 2 if h % 3 else None) for s in "ABC" for h in range(30) for t in [round(rng.uniform(0, 20), 1)]]
    before, i = _estimates(_hours(spark, base)), 6
    for low in (None, -30.0, 1e30):
        changed = [*base[:i], (*base[i][:2], low, base[i][3]), *base[i + 1:]]
        key = (base[i][0], HOUR + timedelta(hours=base[i][1]), "t_min")
        assert _estimates(_hours(spark, changed))[key] == pytest.approx(before[key], abs=1e-9)
    assert None not in before.values()


def test_estimates_of_nearly_empty_tables(spark):
    assert set(_estimates(_hours(spark, [("A", 0, None, None)])).values()) == {None}
    lone = _estimates(_hours(spark, [("A", 0, 3.0, None), ("B", 5, None, None)]))
    assert lone["A", HOUR, "t_max"] == 3.0 and lone["A", HOUR, "t_min"] == station_climate.UNKNOWN_TEMPERATURE
    assert lone["B", HOUR + timedelta(hours=5), "t_min"] == 3.0
    empty = _hours(spark, [("A", 0, 1.0, 1.0)]).where("false")
    assert _estimates(empty) == {} and station_climate.station_correlations(empty).count() == 0

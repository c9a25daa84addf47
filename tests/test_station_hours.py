"""Checks of single station-hours on rows written by hand; all readings are made up."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from stationlake.plans import point_store, station_hours
from stationlake.schema import POINTS_SCHEMA, READINGS
from stationlake.sinks.line_protocol import points_lines

HOUR = datetime(2020, 1, 31, 23)
SCHEMA = "station string, obs_time timestamp, " + ", ".join(f"{c} double" for c in READINGS)


@pytest.fixture(scope="module")
def hours(spark):
    """Merged station-hours from (station, hour number, readings by name)."""

    def make(rows):
        return spark.createDataFrame([(s, HOUR + timedelta(hours=h), *(r.get(c) for c in READINGS)) for s, h, r in rows], SCHEMA).repartition(3)

    return make


def _apart(a, b):
    """Kilometres between two (lat, lon) positions."""
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_neighbours_everywhere_on_earth(hours):
    rng, places = random.Random(1), []
    for lat, lon in [(43.5, 1.4), (89.95, 0), (-89.99, 50), (0, 180), (60, -179.95), (0, 0)]:
        for _ in range(14):
            wide = min(180, 0.25 / max(math.cos(math.radians(lat)), 1e-3))
            places.append((max(-90.0, min(90.0, lat + rng.uniform(-0.25, 0.25))), (lon + rng.uniform(-wide, wide) + 180) % 360 - 180))
    rows = [(f"S{i}", h, {"lat": p[0], "lon": p[1], "t_min": rng.choice([None, 1.0, 2.5, 4.0]), "t_max": float(i)})
            for i, p in enumerate(places) for h in range(2)] + [("NOWHERE", 0, {"lat": 43.5, "t_min": 1.0})]
    expected = {}
    for s, h, r in rows:
        for f in ("t_min", "t_max"):
            near = sorted(o[f] for t, k, o in rows if t != s and k == h and o.get(f) is not None and None not in (r.get("lon"), o.get("lon"))
                          and _apart((r["lat"], r["lon"]), (o["lat"], o["lon"])) <= 20)
            if near and r.get(f) is not None:
                median = (near[(len(near) - 1) // 2] + near[len(near) // 2]) / 2
                expected[s, HOUR + timedelta(hours=h), f] = (r[f], len(near), median, round(r[f] - median, 2))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in station_hours.neighbour_check(hours(rows)).collect()}
    assert found == expected and len(expected) > 200


def test_positions_carry_on_over_months(hours):
    rows = [("A", -1, {}), ("A", 0, {"lat": 1.0}), ("A", 1, {"lon": 7.0, "t_min": 3.0}), ("A", 2, {"lat": 2.0}), ("A", 5000, {}), ("B", 3, {})]
    found = {(r["station"], r["obs_time"]): (r["lat"], r["lon"], r["t_min"]) for r in station_hours.located_readings(hours(rows)).collect()}
    expected = [(None, None, None), (1.0, None, None), (1.0, 7.0, 3.0), (2.0, 7.0, None), (2.0, 7.0, None), (None, None, None)]
    assert found == {(s, HOUR + timedelta(hours=h)): e for (s, h, _), e in zip(rows, expected)}


def test_runs_stay_whole_over_months(hours):
    # Hour 1 is in the next month. The busy station rests at one value for a whole year.
    values = {-3: 5.0, -2: 7.0, -1: 7.0, 0: None, 1: 7.0, 2: 0.0, 3: -0.0, 2000: 1.0, 4000: 1.0, 4001: 2.0}
    rows = [("A", h, {"t_min": v, "wind_speed": 1.0}) for h, v in values.items()]
    rows += [("BUSY", h, {"pressure_hpa": 1000.0}) for h in range(8760)]
    found = {(r["station"], r["field"], r["value"], r["n_values"], r["first_time"], r["last_time"]) for r in station_hours.stuck_sensors(hours(rows)).collect()}
    expected = [("A", "t_min", 7.0, 3, -2, 1), ("A", "t_min", 0.0, 2, 2, 3), ("A", "t_min", 1.0, 2, 2000, 4000), ("BUSY", "pressure_hpa", 1000.0, 8760, 0, 8759)]
    assert found == {(*e[:4], HOUR + timedelta(hours=e[4]), HOUR + timedelta(hours=e[5])) for e in expected}


def test_stuck_sensors_sort_hours_not_single_values(hours):
    plan = station_hours.stuck_sensors(hours([("A", h, {"t_min": 1.0}) for h in range(3)]))._jdf.queryExecution().executedPlan().toString()
    # A plan lists its last step first: hours are numbered whole, read once, and only then split into values.
    assert plan.count("Scan") == 1
    assert plan.index("inline(") < plan.rindex("Window") < plan.rindex("Exchange")


def test_value_check_tells_lost_from_changed(spark, hours):
    stored = hours([("A", 0, {"lat": 0.0, "lon": 1.0, "t_min": 2.0}), ("B", 0, {"lat": 1.0})])
    lines = hours([("A", 0, {"lat": -0.0, "lon": 1.5, "t_max": 3.0}), ("C", 0, {"lat": 1.0})]).selectExpr("*", "'f' as file_name", "2L as line_no")
    compared = station_hours.stored_value_check(lines.unionAll(lines), stored, ("lat", "lon", "t_min", "t_max", "wind_dir"))
    found = {tuple(r) for r in station_hours.stored_value_summary(compared).collect()}
    counts = {"lat": (2, 0, 0, 0), "lon": (0, 0, 0, 2), "t_min": (0, 0, 2, 0), "t_max": (0, 2, 0, 0), "wind_dir": (2, 0, 0, 0)}
    assert found == {("A", f, 2, *n) for f, n in counts.items()}


def test_latest_point_counts_also_without_a_value(spark):
    at = lambda m: datetime(2025, 9, 10, 0, m)
    rows = [("meteo", "A", at(1), 1, "lat", 1.0, None), ("meteo", "A", at(2), 2, "lat", None, None), ("meteo", "A", at(1), 1, "lon", 5.0, None),
            ("meteo", "A", at(1), 1, "obs_time", None, "2020-01-01 00:00:00"), ("meteo", "A", at(2), 2, "obs_time", None, None)]
    points = spark.createDataFrame(rows, POINTS_SCHEMA)
    latest = point_store.station_latest_fields(points, "2025-09-08", "2025-09-22").first()
    assert (latest["lat"], latest["lon"], latest["t_min"]) == (None, 5.0, None)
    assert tuple(point_store.station_locations_points(points, "2025-09-08", "2025-09-22").first()) == ("A", None, 5.0)
    lines = sorted(r["line"].rpartition(" ")[0] for r in points_lines(points).collect())
    assert lines == ['meteo,Station=A Timestamp="2020-01-01 00:00:00",LAT=1,LON=5', 'meteo,Station=A Timestamp="None"']
    bare = points.where("field = 'lon'")
    assert points_lines(bare).first()["line"].startswith("meteo,Station=A LON=5 ")

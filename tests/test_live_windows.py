"""Sliding windows of the live panels, put together from buckets."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from stationlake.schema import OBSERVATIONS_SCHEMA
from stationlake.streaming import live

PANELS = {
    "locations": lambda obs: live.locations(live.location_buckets(obs)),
    "mean t_min": lambda obs: live.mean_map(live.map_buckets(obs, "t_min"), "t_min"),
    "mean t_max": lambda obs: live.mean_map(live.map_buckets(obs, "t_max"), "t_max"),
    "station counts": lambda obs: live.station_counts(live.count_buckets(obs)),
    "station list": lambda obs: live.station_list(live.count_buckets(obs)),
}


@pytest.fixture(scope="module")
def arrivals(spark):
    """Made-up rows around an hour's end: close together, windows apart, and one as late as a window can reach."""
    hour = datetime(2025, 9, 10, 12, tzinfo=timezone.utc)
    rows = []
    for station, seconds in (("A", (-3600, -301, -300, -296, -4, 0, 1, 5, 294, 295, 299, 300, 3599, 3600, 3895)), ("B", (0, 7200))):
        rows += [("meteo", station, None, hour + timedelta(seconds=s), k, float(k) if k % 3 else None, 1.0, *[None] * 10) for k, s in enumerate(seconds)]
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def test_windows_hold_the_rows_of_their_five_minutes(arrivals):
    rows = [(r.station, r.ingest_time, r.lat) for r in arrivals.collect()]
    expected = {}
    for station, time, lat in rows:
        last = time - timedelta(seconds=time.second % 5)
        for k in range(60):
            expected.setdefault((last - timedelta(seconds=5 * k), station), []).append((time, lat))
    counts = live.station_counts(live.count_buckets(arrivals)).collect()
    assert len(counts) == len(expected)
    assert {(r.window_start, r.station): r.n_rows for r in counts} == {k: len(v) for k, v in expected.items()}
    assert {r.window_end - r.window_start for r in counts} == {timedelta(minutes=5)}
    places = live.locations(live.location_buckets(arrivals)).collect()
    assert {(r.window_start, r.station): r.lat for r in places} == {
        k: max(((t, x) for t, x in v if x is not None), default=(None, None))[1] for k, v in expected.items()}


@pytest.mark.parametrize("panel", PANELS)
def test_only_buckets_move_between_tasks(arrivals, panel):
    plan = PANELS[panel](arrivals)._jdf.queryExecution().executedPlan().toString()
    # A plan lists its last step first: windows are spread after the last exchange of rows.
    assert plan.index("explode(") < plan.index("Exchange")


def test_busiest_station_moves_only_maxima(arrivals):
    counts = live.station_counts(live.count_buckets(arrivals))
    busiest = live.max_rows(counts)
    expected = {}
    for r in counts.collect():
        expected[r.window_start] = max(r.n_rows, expected.get(r.window_start, 0))
    assert {r.window_start: r.max_rows for r in busiest.collect()} == expected
    plan = busiest._jdf.queryExecution().executedPlan().toString()
    assert plan[:plan.index("explode(")].count("Exchange") == 1

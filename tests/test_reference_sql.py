"""Every batch job equals its reference SQL on the small tables and on the odd ones
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from stationlake import jobs
from stationlake.plans import history_sql, panels_sql, point_store_sql, station_hours_sql
from stationlake.sinks import line_protocol_sql
from stationlake.sources import archive_sql, messages_sql
from stationlake.streaming import alarms_sql, live_sql

from .oracle import assert_same, duck

CASES = {
    "clean_observations": panels_sql.CLEAN_OBSERVATIONS,
    "station_locations": panels_sql.STATION_LOCATIONS,
    "max_rows_received": panels_sql.MAX_ROWS_RECEIVED,
    "rows_per_station": panels_sql.ROWS_PER_STATION,
    "station_recap": panels_sql.STATION_RECAP,
    "station_recap_all": panels_sql.STATION_RECAP_ALL,
    "field_ranges": panels_sql.FIELD_RANGES,
    "temperature_series": panels_sql.TEMPERATURE_SERIES,
    "temperature_series_all": panels_sql.TEMPERATURE_SERIES_ALL,
    "mean_tmin_map": panels_sql.MEAN_TMIN_MAP,
    "mean_tmax_map": panels_sql.MEAN_TMAX_MAP,
    "station_list": panels_sql.STATION_LIST,
    "station_first_row": panels_sql.STATION_FIRST_ROW,
    "observations_to_points": point_store_sql.OBSERVATIONS_TO_POINTS,
    "points_to_wide": point_store_sql.POINTS_TO_WIDE,
    "station_latest_fields": point_store_sql.STATION_LATEST_FIELDS,
    "station_locations_points": point_store_sql.STATION_LOCATIONS_POINTS,
    "station_field_matrix": point_store_sql.STATION_FIELD_MATRIX,
    "station_field_means": point_store_sql.STATION_FIELD_MEANS,
    "series_counts": point_store_sql.SERIES_COUNTS,
    "max_rows_points": point_store_sql.MAX_ROWS_POINTS,
    "station_recap_points": point_store_sql.STATION_RECAP_POINTS,
    "temperature_series_points": point_store_sql.TEMPERATURE_SERIES_POINTS,
    "series_rename": point_store_sql.SERIES_RENAME,
    "mean_tmin_map_points": point_store_sql.MEAN_TMIN_MAP_POINTS,
    "mean_tmax_map_points": point_store_sql.MEAN_TMAX_MAP_POINTS,
    "station_list_points": point_store_sql.STATION_LIST_POINTS,
    "hourly_upsert": history_sql.HOURLY_UPSERT,
    "replayed_observations": history_sql.REPLAYED_OBSERVATIONS,
    "station_recap_obs_axis": history_sql.STATION_RECAP_OBS_AXIS,
    "mean_tmin_map_obs_axis": history_sql.MEAN_TMIN_MAP_OBS_AXIS,
    "station_hour_gaps": history_sql.STATION_HOUR_GAPS,
    "daily_station_summary": history_sql.DAILY_STATION_SUMMARY,
    "wind_rose": history_sql.WIND_ROSE,
    "monthly_anomalies": history_sql.MONTHLY_ANOMALIES,
    "neighbour_check": station_hours_sql.NEIGHBOUR_CHECK,
    "located_readings": station_hours_sql.LOCATED_READINGS,
    "stuck_sensors": station_hours_sql.STUCK_SENSORS,
    "stored_value_check": station_hours_sql.STORED_VALUE_CHECK,
    "archive_scan": archive_sql.ARCHIVE_SCAN,
    "archive_rejects": archive_sql.ARCHIVE_REJECTS,
    "archive_file_check": archive_sql.ARCHIVE_FILE_CHECK,
    "message_decode": messages_sql.MESSAGE_DECODE,
    "message_rejects": messages_sql.MESSAGE_REJECTS,
    "message_reject_summary": messages_sql.MESSAGE_REJECT_SUMMARY,
    "live_station_counts": live_sql.LIVE_STATION_COUNTS,
    "live_max_rows": live_sql.LIVE_MAX_ROWS,
    "live_station_list": live_sql.LIVE_STATION_LIST,
    "live_mean_tmin_map": live_sql.LIVE_MEAN_TMIN_MAP,
    "live_mean_tmax_map": live_sql.LIVE_MEAN_TMAX_MAP,
    "live_station_recap": live_sql.LIVE_STATION_RECAP,
    "live_locations": live_sql.LIVE_LOCATIONS,
    "live_temperature_series": live_sql.LIVE_TEMPERATURE_SERIES,
    "silent_station_alarms": alarms_sql.SILENT_STATION_ALARMS,
    "point_export": line_protocol_sql.POINT_EXPORT,
    "points_line_protocol": line_protocol_sql.POINTS_LINE_PROTOCOL,
    "point_delivery": line_protocol_sql.POINT_EXPORT,
    "stream_point_export": line_protocol_sql.POINT_EXPORT,
    "observations_compact": "SELECT * FROM observations",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    con = duck(small_dir)
    assert_same(getattr(jobs, name)(spark, small_dir), con, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = duck(odd)
    assert_same(getattr(jobs, name)(spark, odd), con, CASES[name])

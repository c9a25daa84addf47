"""Ready-to-run jobs: each takes a session and a folder of ``<table>.parquet``
tables and returns the result of one report with the standard dashboard
parameters below.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.plans import backfill, dashboard, history, maintenance, panels, percentiles, point_store, station_climate, station_hours
from stationlake.schema import OBSERVATION_COLUMNS, READINGS
from stationlake.session import new_path, stored
from stationlake.sinks import line_protocol
from stationlake.sources import archive, messages
from stationlake.sources.tables import read_table, read_written, table_path
from stationlake.streaming import alarms, archive_feed, delivery, export, ingest, live
from stationlake.streaming import sources as stream_sources

# Standard report parameters: a two-week arrival window, and the station the
# single-station panels show.
REPORT_START = "2025-09-08 00:00:00"
REPORT_STOP = "2025-09-22 00:00:00"
REPORT_STATION = "VALDEROC AERO"


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "observations"))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.clean_observations(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.station_locations(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def max_rows_received(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.max_rows_received(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def rows_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.rows_per_station(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def station_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.station_recap(_obs(spark, data_dir), REPORT_START, REPORT_STOP,
                                REPORT_STATION)


def station_recap_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.station_recap_all(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def field_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.field_ranges(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.temperature_series(_obs(spark, data_dir), REPORT_START, REPORT_STOP,
                                     REPORT_STATION)


def temperature_series_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.temperature_series_all(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def mean_tmin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.mean_tmin_map(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def mean_tmax_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.mean_tmax_map(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.station_list(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def station_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.station_first_row(_obs(spark, data_dir), REPORT_START, REPORT_STOP)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "points"))


def observations_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.observations_to_points(_obs(spark, data_dir))


def points_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.points_to_wide(_points(spark, data_dir))


def station_latest_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.station_latest_fields(_points(spark, data_dir), REPORT_START,
                                             REPORT_STOP)


def station_locations_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.station_locations_points(_points(spark, data_dir), REPORT_START,
                                                REPORT_STOP)


def station_field_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.station_field_matrix(_points(spark, data_dir), REPORT_START,
                                            REPORT_STOP)


def station_field_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.station_field_means(_points(spark, data_dir), REPORT_START,
                                           REPORT_STOP)


def series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.series_counts(_points(spark, data_dir), REPORT_START, REPORT_STOP)


def max_rows_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.max_rows_points(_points(spark, data_dir), REPORT_START, REPORT_STOP)


def station_recap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.station_recap_points(_points(spark, data_dir), REPORT_START,
                                            REPORT_STOP, REPORT_STATION)


def temperature_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.temperature_series_points(_points(spark, data_dir), REPORT_START,
                                                 REPORT_STOP, REPORT_STATION)


def series_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = point_store.series_rename_input(_points(spark, data_dir), REPORT_START,
                                           REPORT_STOP, REPORT_STATION)
    return panels.series_rename(rows).orderBy("field", "time", "seq")


def mean_tmin_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.mean_tmin_map_points(_points(spark, data_dir), REPORT_START,
                                            REPORT_STOP)


def mean_tmax_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.mean_tmax_map_points(_points(spark, data_dir), REPORT_START,
                                            REPORT_STOP)


def station_list_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_store.station_list_points(_points(spark, data_dir), REPORT_START,
                                           REPORT_STOP)


# Observation-hour range of the history reports: one year of archive hours.
HISTORY_START = "2015-01-01 00:00:00"
HISTORY_STOP = "2016-01-01 00:00:00"


def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored observations into a fresh hourly table and read it back."""
    target = new_path(spark, "hourly")
    history.hourly_upsert(spark, _obs(spark, data_dir), target, batch_id="observations")
    return history.read_hourly(spark, target)


def replayed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.replayed_observations(_obs(spark, data_dir))


def station_recap_obs_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = history.hourly_merge(_obs(spark, data_dir))
    return history.station_recap_obs_axis(merged, HISTORY_START, HISTORY_STOP,
                                          REPORT_STATION)


def mean_tmin_map_obs_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = history.hourly_merge(_obs(spark, data_dir))
    return history.mean_map_obs_axis(merged, HISTORY_START, HISTORY_STOP, "t_min")


def station_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.station_hour_gaps(_obs(spark, data_dir))


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_station_summary(history.hourly_merge(_obs(spark, data_dir)))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.wind_rose(history.hourly_merge(_obs(spark, data_dir)))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_anomalies(history.hourly_merge(_obs(spark, data_dir)))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_hours.neighbour_check(history.hourly_merge(_obs(spark, data_dir)))


def located_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_hours.located_readings(history.hourly_merge(_obs(spark, data_dir)))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_hours.stuck_sensors(history.hourly_merge(_obs(spark, data_dir)))


def stored_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive with the stored hours, keep the unequal pairs in a table and count all."""
    readings = archive.archive_scan(_lines(spark, data_dir))
    compared = station_hours.stored_value_check(readings, history.hourly_merge(_obs(spark, data_dir)), READINGS)
    compared = stored(compared, "value-check")
    compared.where("outcome <> 'equal'").write.parquet(new_path(spark, "unequal-values"))
    return station_hours.stored_value_summary(compared)


def _stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged station-hours, written once for jobs that read them several times."""
    return stored(history.hourly_merge(_obs(spark, data_dir)).select("station", "obs_time", "lat", "lon", "t_min", "t_max"), "hours")


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_climate.fill_missing_temperatures(_stored_hours(spark, data_dir))


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = _stored_hours(spark, data_dir)
    return station_climate.temperature_grid(merged, history.monthly_anomalies(merged))


def sensor_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_climate.sensor_shifts(stored(monthly_anomalies(spark, data_dir), "anomalies"))


def station_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_climate.station_correlations(_stored_hours(spark, data_dir))


def gauge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summaries and answer the standard two weeks from them alone."""
    table = new_path(spark, "reading-summaries")
    summaries = percentiles.daily_summaries(_obs(spark, data_dir))
    percentiles.write_summaries(summaries, table)
    first, stop = (date.fromisoformat(t[:10]) for t in (REPORT_START, REPORT_STOP))
    return percentiles.percentiles(read_written(spark, table, summaries), first, stop - timedelta(days=1))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "archive_lines"))


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.archive_scan(_lines(spark, data_dir))


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.archive_rejects(_lines(spark, data_dir))


def archive_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.archive_file_check(_lines(spark, data_dir))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "meteo_messages"))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_decode(_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_rejects(_messages(spark, data_dir))


def message_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_reject_summary(_messages(spark, data_dir))


def message_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_field_report(_messages(spark, data_dir))


# ---------------------------------------------------------------- streaming jobs
# Each runs its stream over everything present (available-now trigger) into fresh
# tables under the checkpoint root, then reads the result back.


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    records = stream_sources.record_file_stream(spark, table_path(data_dir, "meteo_messages"))
    table, rejects = new_path(spark, "observations"), new_path(spark, "rejects")
    _run(ingest.stream_ingest(records, table, rejects, new_path(spark, "ckpt"),
                              available_now=True))
    return read_table(spark, table).select(*ingest.STORED_COLUMNS)


def _live(spark: SparkSession, data_dir: str, build) -> DataFrame:
    """The buckets that a live panel is read from, after streaming the whole table."""
    obs = stream_sources.observations_stream(spark, table_path(data_dir, "observations"))
    path, buckets = new_path(spark, "live"), build(obs)
    _run(live.changelog_sink(buckets, path, new_path(spark, "ckpt"), available_now=True))
    return live.latest_versions(read_written(spark, path, buckets, "batch string"), live.BUCKET_KEYS)


def live_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.station_counts(_live(spark, data_dir, live.count_buckets))


def live_max_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.max_rows(live_station_counts(spark, data_dir))


def live_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.station_list(_live(spark, data_dir, live.count_buckets))


def _live_map(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return live.mean_map(_live(spark, data_dir, lambda obs: live.map_buckets(obs, field)), field)


def live_mean_tmin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live_map(spark, data_dir, "t_min")


def live_mean_tmax_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live_map(spark, data_dir, "t_max")


def live_station_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.station_recap(_live(spark, data_dir, lambda obs: live.recap_buckets(obs, REPORT_STATION)))


def live_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.locations(_live(spark, data_dir, live.location_buckets))


def live_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = stream_sources.observations_stream(spark, table_path(data_dir, "observations"))
    path, feed = new_path(spark, "feed"), live.temperature_feed(obs, REPORT_STATION)
    _run(live.append_sink(feed, path, new_path(spark, "ckpt"), available_now=True))
    return read_written(spark, path, feed)


def silent_station_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = stream_sources.observations_stream(spark, table_path(data_dir, "observations"))
    path = new_path(spark, "alarms")
    _run(alarms.silent_station_alarms(obs, path, new_path(spark, "ckpt"), available_now=True))
    return alarms.current_silences(spark, path)


def point_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the whole observations table as lines and write them as text files."""
    path = new_path(spark, "lines")
    line_protocol.write_lines(line_protocol.point_lines(_obs(spark, data_dir)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def points_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the whole point store as lines and write them as text files."""
    path = new_path(spark, "lines")
    line_protocol.write_lines(line_protocol.points_lines(_points(spark, data_dir)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def point_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every stored point over one connection per partition to a folder
    target, and read back what arrived."""
    folder = new_path(spark, "delivered")
    line_protocol.deliver(line_protocol.point_lines(_obs(spark, data_dir)),
                          connect=lambda: line_protocol.FolderClient(folder),
                          send=lambda client, lines: client.send(lines))
    return line_protocol.delivered_lines(spark, folder)


def stream_point_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the whole topic as a stream to a folder target; its points as text and time."""
    records = stream_sources.record_file_stream(spark, table_path(data_dir, "meteo_messages"))
    folder = new_path(spark, "delivered")
    _run(delivery.stream_point_delivery(records, lambda: line_protocol.FolderClient(folder),
                                        lambda client, lines: client.send(lines), new_path(spark, "rejects"),
                                        new_path(spark, "ckpt"), available_now=True))
    points = line_protocol.delivered_lines(spark, folder)
    return points.select(F.regexp_extract("line", r"(?s)^(.*) \d+$", 1).alias("line"),
                         F.regexp_extract("line", r" (\d+)$", 1).cast("long").alias("time_ns"))


def stream_point_export(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = stream_sources.observations_stream(spark, table_path(data_dir, "observations"))
    lines, rows = new_path(spark, "lines"), new_path(spark, "line-rows")
    _run(export.stream_point_export(obs, lines, rows, new_path(spark, "ckpt"),
                                    available_now=True))
    return spark.read.text(lines).select(F.col("value").alias("line"))


def archive_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's messages to a topic folder, quarantine the other lines and
    return the published rows."""
    lines = _lines(spark, data_dir)
    classified = stored(archive.classify_lines(lines, count_first=True), "classified-lines")
    archive.archive_rejects(lines, classified).write.parquet(new_path(spark, "archive-rejects"))
    msgs = archive.archive_messages(lines, classified)
    archive.publish_to_folder(msgs, new_path(spark, "topic-meteo"))
    return msgs


def republish_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive readings that the stored observations lack, and return their messages."""
    lost = archive.lost_messages(_lines(spark, data_dir), _obs(spark, data_dir))
    archive.publish_to_folder(lost, new_path(spark, "topic-meteo"))
    return lost


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    table = new_path(spark, "observations")
    backfill.archive_backfill(_lines(spark, data_dir), table, new_path(spark, "rejects"))
    return read_table(spark, table).select(*OBSERVATION_COLUMNS)


def archive_stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = archive_feed.archive_lines_stream(spark, table_path(data_dir, "archive_lines"))
    out = new_path(spark, "topic-meteo")
    _run(archive_feed.stream_publish(lines, out, new_path(spark, "rejects"),
                                     new_path(spark, "ckpt"), available_now=True))
    return read_table(spark, out).drop("batch")


def observations_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_path(spark, "observations-compact")
    maintenance.compact_observations(_obs(spark, data_dir), out)
    return read_table(spark, out).select(*OBSERVATION_COLUMNS)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of all panels as of the latest stored arrival."""
    obs = _obs(spark, data_dir)
    latest = obs.agg(F.unix_micros(F.max("ingest_time"))).first()[0] or 0
    as_of = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=latest + 1)
    return dashboard.refresh(obs, as_of, REPORT_STATION)

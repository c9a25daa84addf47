"""Streaming jobs: restart without loss or doubling, idempotent batches, and final
results equal to the batch definitions."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from stationlake import jobs
from stationlake.sinks import line_protocol
from stationlake.sources import messages
from stationlake.sources.tables import read_table, table_path
from stationlake.session import checkpoint_root
from stationlake.streaming import delivery, export, ingest, live
from stationlake.streaming import sources as stream_sources
from stationlake.streaming.sinks import write_batch

from .oracle import assert_same, duck, rows


def _split(spark, src: str, out: str, n: int) -> list[str]:
    """Copy a table into ``n`` files landing one after another (by a hash split)."""
    df = spark.read.parquet(src)
    parts = []
    for i in range(n):
        path = f"{out}/part{i}"
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i).coalesce(1) \
            .write.parquet(path)
        parts.append(path)
    return parts


def _land(spark, part: str, folder: str, name: str) -> None:
    spark.read.parquet(part).coalesce(1).write.mode("append").parquet(folder)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_restart_loses_and_doubles_nothing(spark, small_dir, scratch_dir):
    parts = _split(spark, table_path(small_dir, "meteo_messages"), f"{scratch_dir}/split", 2)
    landing, table, rejects, ckpt = (f"{scratch_dir}/{x}" for x in
                                     ("landing", "table", "rejects", "ckpt"))
    _land(spark, parts[0], landing, "a")
    _run(ingest.stream_ingest(stream_sources.record_file_stream(spark, landing), table,
                              rejects, ckpt, available_now=True))
    _land(spark, parts[1], landing, "b")
    _run(ingest.stream_ingest(stream_sources.record_file_stream(spark, landing), table,
                              rejects, ckpt, available_now=True))
    stored = read_table(spark, table)
    source = read_table(spark, table_path(small_dir, "meteo_messages"))
    expected = messages.kept_and_rejected(source).where("reason IS NULL")
    key = ["partition", "offset"]
    assert stored.count() == expected.count()
    assert stored.select(*key).distinct().count() == stored.count()
    assert rows(stored.select(*key).collect()) == rows(expected.select(*key).collect())
    rej = read_table(spark, rejects).select(*key, "reason")
    assert rows(rej.collect()) == rows(messages.message_rejects(source)
                                       .select(*key, "reason").collect())
    assert stored.where("seq <> offset OR measurement <> 'meteo'").count() == 0


def test_rewritten_batch_leaves_one_copy(spark, scratch_dir):
    df = spark.range(10).withColumn("ingest_date", F.lit("2025-09-01"))
    for _ in range(2):
        write_batch(df, f"{scratch_dir}/t", "s-000000000001", partition_by=("ingest_date",))
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 10


def test_stream_ingest_job_matches_decode(spark, small_dir):
    con = duck(small_dir)
    from stationlake.sources import messages_sql
    got = jobs.stream_ingest(spark, small_dir).drop("ingest_time")
    assert_same(got, con, messages_sql.STREAM_INGEST_ROWS)


def test_export_ranks_continue_across_batches(spark, small_dir, scratch_dir):
    obs_path = table_path(small_dir, "observations")
    # Made-up test input: every row twice, in two separate files, so equal
    # (station, arrival time) groups span two micro-batches.
    landing = f"{scratch_dir}/landing"
    for _ in range(2):
        spark.read.parquet(obs_path).coalesce(1).write.mode("append").parquet(landing)
    stream = stream_sources.observations_stream(spark, landing, max_files_per_trigger=1)
    lines, counts = f"{scratch_dir}/lines", f"{scratch_dir}/counts"
    passing = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    _run(export.stream_point_export(stream, lines, counts, f"{scratch_dir}/ckpt",
                                    available_now=True))
    assert set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) == passing  # nothing is left of the batches
    got = spark.read.text(lines).select(F.col("value").alias("line"))
    doubled = spark.read.parquet(landing)
    want = line_protocol.point_lines(doubled)
    assert rows(got.collect()) == rows(want.collect())
    assert got.distinct().count() == got.count()


def test_live_counts_survive_restart(spark, small_dir, scratch_dir):
    parts = _split(spark, table_path(small_dir, "observations"), f"{scratch_dir}/split", 2)
    landing, log, ckpt = (f"{scratch_dir}/{x}" for x in ("landing", "log", "ckpt"))
    for part in parts:
        _land(spark, part, landing, "x")
        query = live.changelog_sink(live.count_buckets(stream_sources.observations_stream(spark, landing)), log, ckpt, available_now=True)
        _run(query)
    buckets = live.latest_versions(read_table(spark, log), live.BUCKET_KEYS)
    from stationlake.streaming import live_sql
    assert_same(live.station_counts(buckets), duck(small_dir), live_sql.LIVE_STATION_COUNTS)
    # One state row per bucket and station, not one per window.
    assert sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]) == buckets.count()


def test_folded_changelog_gives_the_same_buckets(spark, small_dir, scratch_dir):
    parts = _split(spark, table_path(small_dir, "observations"), f"{scratch_dir}/split", 4)
    landing, log, ckpt, snapshots = (f"{scratch_dir}/{x}" for x in ("landing", "log", "ckpt", "snapshots"))
    folds = []
    for part in parts:  # the stream starts again for each part and writes one batch
        _land(spark, part, landing, "x")
        _run(live.changelog_sink(live.count_buckets(stream_sources.observations_stream(spark, landing)), log, ckpt, available_now=True))
        folds.append(live.fold_changelog(read_table(spark, log), snapshots))
        changelog = read_table(spark, log)
        current = live.current_buckets(changelog, snapshots)
        assert rows(current.collect()) == rows(live.latest_versions(changelog, live.BUCKET_KEYS).collect())
    assert folds == [False, True, True, True]
    assert not live.fold_changelog(changelog, snapshots)  # only the newest batch is left
    # A snapshot that was never completed isn't read.
    write_batch(current.limit(1), f"{snapshots}/buckets", changelog.agg(F.max("batch")).first()[0])
    again = live.current_buckets(changelog, snapshots)
    assert rows(again.collect()) == rows(live.latest_versions(changelog, live.BUCKET_KEYS).collect())


def test_export_puts_a_late_row_in_its_place(spark, small_dir, scratch_dir):
    obs = spark.read.parquet(table_path(small_dir, "observations"))
    # Made-up test input: one arrival time for all rows; the rows with smaller seq come second.
    obs = obs.withColumn("ingest_time", F.lit("2025-09-10 12:00:00").cast("timestamp"))
    middle = obs.agg(F.percentile_approx("seq", 0.5)).first()[0]
    landing = f"{scratch_dir}/landing"
    for part in (obs.where(F.col("seq") > middle), obs.where(F.col("seq") <= middle)):
        part.coalesce(1).write.mode("append").parquet(landing)
        _run(export.stream_point_export(stream_sources.observations_stream(spark, landing), f"{scratch_dir}/lines",
                                        f"{scratch_dir}/rows", f"{scratch_dir}/ckpt", available_now=True))
    got = spark.read.text(f"{scratch_dir}/lines").select("value")
    assert rows(got.collect()) == rows(line_protocol.point_lines(obs).collect())


def test_export_goes_on_after_a_batch_without_rows(spark, small_dir, scratch_dir):
    obs = spark.read.parquet(table_path(small_dir, "observations"))
    landing = f"{scratch_dir}/landing"
    for part in (obs.limit(0), obs, obs.limit(0)):
        part.coalesce(1).write.mode("append").parquet(landing)
        _run(export.stream_point_export(stream_sources.observations_stream(spark, landing), f"{scratch_dir}/lines",
                                        f"{scratch_dir}/rows", f"{scratch_dir}/ckpt", available_now=True))
    got = spark.read.text(f"{scratch_dir}/lines").select("value")
    assert rows(got.collect()) == rows(line_protocol.point_lines(obs).collect())


def test_delivery_restart_leaves_each_point_once(spark, small_dir, scratch_dir):
    parts = _split(spark, table_path(small_dir, "meteo_messages"), f"{scratch_dir}/split", 2)
    landing, target = f"{scratch_dir}/landing", f"{scratch_dir}/database"
    for part in parts:
        _land(spark, part, landing, "x")
        _run(delivery.stream_point_delivery(
            stream_sources.record_file_stream(spark, landing), lambda: line_protocol.FolderClient(target),
            lambda client, lines: client.send(lines), f"{scratch_dir}/rejects", f"{scratch_dir}/ckpt", available_now=True))
    points = [r.line.rsplit(" ", 1) for r in line_protocol.delivered_lines(spark, target).collect()]
    source = read_table(spark, table_path(small_dir, "meteo_messages"))
    stored = messages.to_observations(messages.kept_and_rejected(source), F.lit("2025-09-10").cast("timestamp"))
    expected = [r.line.rsplit(" ", 1)[0] for r in line_protocol.point_lines(stored).collect()]
    assert sorted(p[0] for p in points) == sorted(expected)
    assert len({(line.split(" Timestamp=")[0], time) for line, time in points}) == len(points)


def test_lost_readings_are_those_not_stored(spark, small_dir):
    from stationlake.sources import archive
    lines = read_table(spark, table_path(small_dir, "archive_lines"))
    scan = archive.archive_scan(lines)
    hours = sorted({(r.station, r.obs_time) for r in scan.collect()})
    # Made-up test input: every other station-hour is stored.
    stored = spark.createDataFrame([("meteo", *h) for h in hours[::2]], "measurement string, station string, obs_time timestamp")
    lost = archive.lost_messages(lines, stored).collect()
    assert sorted({(r.station, r.obs_time) for r in lost}) == hours[1::2]
    assert {r.value for r in lost} <= {r.value for r in archive.archive_messages(lines).collect()}


def test_lost_readings_are_found_once_for_all_that_reads_them(spark, small_dir):
    from stationlake.sources import archive
    lines = read_table(spark, table_path(small_dir, "archive_lines"))
    scan = archive.archive_scan(lines).collect()
    first = min((r.station, r.obs_time) for r in scan)
    # Made-up test input: one station-hour is stored twice; the other rows don't count.
    stored = spark.createDataFrame([("meteo", *first), ("meteo", *first), ("meteo", None, first[1]), ("meteo", first[0], None),
                                    *[("other", r.station, r.obs_time) for r in scan]], "measurement string, station string, obs_time timestamp")
    lost = archive.lost_messages(lines.union(lines.where("line_no > 1")), stored)
    plan = lost._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1  # only the sort is left to do
    expected = sorted((r.file_name, r.line_no) for r in scan if (r.station, r.obs_time) != first)
    assert sorted((r.file_name, r.line_no) for r in lost.collect()) == sorted(expected * 2)


def test_archive_publish_messages(spark, small_dir):
    from stationlake.sources import archive_sql
    got = jobs.archive_publish(spark, small_dir).collect()
    exp = duck(small_dir).execute(archive_sql.ARCHIVE_PUBLISH).fetchall()

    def norm(r):
        return (r[0], r[1], json.dumps(json.loads(r[4]), sort_keys=True))
    assert sorted(map(norm, got)) == sorted(map(norm, exp))
    keys = ["AAAAMMJJHH", "NOM_USUEL", "LAT", "LON", "TN", "TX", "RR1", "DRR1", "FF", "DD",
            "UN", "UX", "PSTAT", "VV"]
    assert all(list(json.loads(r[4])) == keys for r in got)
    order = [(r[2], r[3]) for r in got]
    assert order == sorted(order)


def test_archive_backfill_rerun_keeps_one_copy(spark, small_dir, scratch_dir):
    from stationlake.plans import backfill
    from stationlake.sources import archive_sql
    lines = read_table(spark, table_path(small_dir, "archive_lines"))
    table = f"{scratch_dir}/obs"
    # All files but one first, then all of them, then all again.
    one = lines.agg(F.min("file_name")).first()[0]
    for some in (lines.where(F.col("file_name") != one), lines, lines):
        backfill.archive_backfill(some, table)
    stored = read_table(spark, table)
    assert stored.select("seq").distinct().count() == stored.count()
    got = stored.select("measurement", "station", "obs_time", "lat", "lon", "t_min", "t_max",
                        "precip_mm", "precip_dur_min", "wind_speed", "wind_dir",
                        "humidity_min", "humidity_max", "pressure_hpa", "visibility_m")
    assert_same(got, duck(small_dir), archive_sql.ARCHIVE_BACKFILL_ROWS)

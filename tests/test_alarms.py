"""Alarms of silent stations, batch after batch and across restarts; all arrivals are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from stationlake.schema import OBSERVATIONS_SCHEMA
from stationlake.streaming import alarms
from stationlake.streaming.sources import observations_stream

START = datetime(2025, 9, 1)


def _at(minute):
    return None if minute is None else START + timedelta(minutes=minute)


def test_alarms_come_once_and_late_rows_correct_them(spark, scratch_dir):
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("stored", "alarms", "checkpoint"))

    def arrive(*rows):
        """Store rows (station, minute), then run the stream until it has seen them; each call is a restart."""
        full = [("meteo", s, None, _at(m), k, *[None] * 12) for k, (s, m) in enumerate(rows)]
        spark.createDataFrame(full, OBSERVATIONS_SCHEMA).write.mode("append").parquet(source)
        alarms.silent_station_alarms(observations_stream(spark, source), out, checkpoint, available_now=True).awaitTermination()
        return {tuple(r) for r in alarms.current_silences(spark, out).collect()}

    def silence(station, last, back=None):
        return station, _at(last), _at(last + 5), _at(back)

    assert arrive(("A", 0), ("B", 0), ("B", 5), (None, 50)) == set()  # exactly five minutes are no silence
    assert arrive(("B", 8), ("B", 8)) == {silence("A", 0)}
    assert arrive(("A", 12), ("B", 12)) == {silence("A", 0, 12)}
    assert arrive(("B", 16)) == {silence("A", 0, 12)}
    assert arrive(("A", 6), ("A", 16)) == {silence("A", 0, 6), silence("A", 6, 12)}  # a late row splits the silence
    assert arrive(("A", 3), ("A", 8), ("A", 4)) == set()
    events = [(r["event"], r["last_seen"], r["returned_at"]) for r in alarms.alarm_events(spark, out).collect()]
    assert events == [("silent", _at(0), None), ("returned", _at(0), _at(12)), ("returned", _at(0), _at(6)), ("returned", _at(6), _at(12)),
                      ("withdrawn", _at(0), _at(6)), ("withdrawn", _at(6), _at(12))]

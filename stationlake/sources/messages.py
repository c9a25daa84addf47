"""Records of the ``meteo`` message topic: decoding, validation and quarantine.

A record carries a UTF-8 JSON payload: one flat object whose keys are the archive
names (``AAAAMMJJHH``, ``NOM_USUEL``, ``LAT`` …), readings as JSON numbers and a
missing reading as a bare ``NaN``. Spark's own JSON functions accept text after the
object and know no ``NaN``, so each task decodes its payloads with Python's strict
parser, Arrow batch by Arrow batch, once per record. All the rest are narrow projections
or map-side combinable aggregates: no record is ever gathered into one task.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.schema import FIELDS, MEASUREMENT, READINGS

# A time key may hold a full stamp or a date (midnight), both UTC.
_STAMP_TEXT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

REJECT_REASONS = ("empty", "not_object", "no_station", "bad_time")

_READING_SOURCES = tuple(f.source for f in FIELDS if f.kind == "reading")


def _stamp_seconds(text: object) -> int | None:
    """Seconds since 1970 of a UTC stamp; null for anything else."""
    match = _STAMP_TEXT.fullmatch(text) if isinstance(text, str) else None
    try:
        stamp = match and datetime(*(int(x or 0) for x in match.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None
    return int((stamp - _EPOCH).total_seconds()) if stamp else None


def _reading(value: object) -> float | None:
    """A finite JSON number; null for ``NaN``, infinities and every other kind."""
    if type(value) not in (int, float):
        return None
    try:
        return float(value) if math.isfinite(value) else None
    except OverflowError:
        return None


def decode_payload(payload: bytes | None) -> tuple:
    """``status``, ``station``, seconds of the hour and the readings of one payload."""
    nothing = (None,) * (2 + len(_READING_SOURCES))
    if not payload:
        return ("empty", *nothing)
    try:
        found = json.loads(payload.decode("utf-8"))
    except (ValueError, RecursionError):
        found = None
    if not isinstance(found, dict):
        return ("not_object", *nothing)
    station, time = found.get("NOM_USUEL"), found.get("AAAAMMJJHH")
    readings = [found.get(source) for source in _READING_SOURCES]
    # A lone half of a surrogate pair has no UTF-8 form.
    name = station.encode("utf-8", "replace").decode() if isinstance(station, str) else None
    seconds = _stamp_seconds(time)
    bad = (station is not None and name is None or time is not None and seconds is None
           or any(r is not None and type(r) not in (int, float) for r in readings))
    return ("bad_value" if bad else "ok", name, seconds, *map(_reading, readings))


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode every record into typed fields and a status, keeping all records.

    Keys are matched case-sensitively, unknown keys are ignored and of a repeated key the
    last one counts. ``status`` is ``empty`` (null or zero-byte value), ``not_object`` (not
    one JSON object; every field null), ``bad_value`` (some known key holds the wrong kind
    of value: that field is null, the others are kept) or ``ok``. ``NaN`` and ``±Infinity``
    readings are null. Decoding is a pure function of the payload bytes, so a replayed
    payload decodes identically. The columns named in ``keep`` are carried through.
    """
    ids = ["partition", "offset", *keep]
    types = [("status", pa.string()), ("station", pa.string()), ("_seconds", pa.int64()),
             *((c, pa.float64()) for c in READINGS)]

    def decode(batches):
        for batch in batches:
            rows = zip(*map(decode_payload, batch["value"].to_pylist())) if batch.num_rows else [()] * len(types)
            columns = [pa.array(c, t) for c, (_, t) in zip(rows, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *(n for n, _ in types)])

    source = messages.select(*ids, F.col("value").cast("binary").alias("value"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema), "status string, station string, _seconds long",
                        *(f"{c} double" for c in READINGS)])
    return source.mapInArrow(decode, schema).select(
        *ids, F.col("value").cast("string").alias("payload"), "status", "station",
        F.timestamp_seconds("_seconds").alias("obs_time"), *READINGS)


def message_decode(messages: DataFrame) -> DataFrame:
    """Every record decoded, with its status (see :func:`decode_messages`)."""
    return decode_messages(messages)


_KINDS = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


class _Pairs(list):
    """The key-value pairs of an object, repeated keys included."""


def payload_fields(payload: bytes | None) -> set[tuple[str, str]]:
    """The top-level keys of one payload, each with the kind of its value; none unless it is one object."""
    try:
        # NaN and the infinities come as their class, so that they differ from very large numbers.
        found = json.loads((payload or b"").decode("utf-8"), object_pairs_hook=_Pairs, parse_constant=lambda _: _Pairs)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(found, _Pairs):
        return set()
    return {(key.encode("utf-8", "replace").decode(), "non_finite" if value is _Pairs else "object" if isinstance(value, _Pairs) else _KINDS[type(value)])
            for key, value in found}


def message_field_report(messages: DataFrame) -> DataFrame:
    """Which top-level keys the payloads hold, with what kind of value, how often and from when to when.

    ``known`` marks the keys of the feed. A key that stands twice in a record counts once per kind.
    """

    def fields(batches):
        for batch in batches:
            rows = [(i, *pair) for i, payload in enumerate(batch["value"].to_pylist()) for pair in payload_fields(payload)]
            places, names, kinds = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(kinds, pa.string()), batch["timestamp"].take(pa.array(places, pa.int64()))],
                names=["field", "kind", "timestamp"])

    held = messages.select(F.col("value").cast("binary").alias("value"), "timestamp").mapInArrow(
        fields, "field string, kind string, timestamp timestamp")
    return held.groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
    ).select("field", "kind", F.col("field").isin(*(f.source for f in FIELDS)).alias("known"), "n_records", "first_time", "last_time")


def reject_reason(decoded: DataFrame) -> Column:
    """First reason a decoded record cannot be stored, or null when it can."""
    return (F.when(F.col("status").isin("empty", "not_object"), F.col("status"))
            .when(F.col("station").isNull(), "no_station")
            .when(F.col("obs_time").isNull(), "bad_time"))


def kept_and_rejected(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded records with a ``reason`` column: null for storable records."""
    decoded = decode_messages(messages, keep)
    return decoded.withColumn("reason", reject_reason(decoded))


def to_observations(decoded: DataFrame, ingest_time: Column,
                    measurement: str = MEASUREMENT) -> DataFrame:
    """Storable decoded records as observation rows; ``seq`` is the record offset.

    Rows that need quarantine are removed; replays (the same payload under another
    offset) are kept, as each is a separate arrival.
    """
    return (decoded.where(F.col("reason").isNull())
            .select("partition", "offset", F.lit(measurement).alias("measurement"),
                    "station", "obs_time", ingest_time.alias("ingest_time"),
                    F.col("offset").alias("seq"), *READINGS))


def to_rejects(decoded: DataFrame) -> DataFrame:
    """Records that cannot be stored, with their raw text and first reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("partition", "offset", "payload", "reason"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Records ingestion cannot store: ``empty``, ``not_object``, ``no_station`` or
    ``bad_time``, the first that applies. Together with the stored rows they
    partition the topic by (partition, offset)."""
    return to_rejects(kept_and_rejected(messages))


def message_reject_summary(messages: DataFrame) -> DataFrame:
    """Quarantined records per partition and reason with their offset span.

    A partial aggregate per task, then one shuffle of at most partitions × reasons
    rows, so a topic of any size reduces to a handful of rows before moving.
    """
    return (message_rejects(messages).groupBy("partition", "reason")
            .agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))

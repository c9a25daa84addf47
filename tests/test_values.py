"""Means, labels, message decoding and dates on unusual values, against expected values written by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from stationlake.functions.values import display_value, exact_mean, plain_number, utc_date
from stationlake.sources.messages import decode_payload, payload_fields


def test_means_of_very_small_and_large_values(spark):
    rows = [("small", 1e-7), ("small", 3e-7), ("large", 1e35), ("large", 3e35), ("usual", 0.1), ("usual", 0.2), ("usual", None), ("none", None)]
    means = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_mean("v")).collect())
    assert abs(means["small"] - 2e-7) < 1e-20 and abs(means["large"] / 2e35 - 1) < 1e-12
    assert means["usual"] == 0.15 and means["none"] is None


def test_numbers_as_text_read_back_the_same(spark):
    values = [1e25, 1e-20, 1.2345678901234567e-4, 1e35, -2.5e-7, 1.7976931348623157e308, 5e-324, 12345678.9]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_number("v")).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t or "e" in t for t in texts)
    label = spark.createDataFrame([(1e40,)], "v double").select(display_value("v")).first()[0]
    assert label == "1" + "0" * 40 + ".0 °C"


def test_strict_payloads():
    # Made-up payloads: text after the object, two objects, repeated keys, NaN in text and as a station.
    assert decode_payload(b'{"NOM_USUEL": "A"} trailing')[0] == "not_object"
    assert decode_payload(b'{"NOM_USUEL": "A"}{"NOM_USUEL": "B"}')[0] == "not_object"
    assert decode_payload(b'{"NOM_USUEL": "A", "NOM_USUEL": "B"}')[:2] == ("ok", "B")
    assert decode_payload(b'{"NOM_USUEL": "A: NaN, B", "TN": NaN}')[:2] == ("ok", "A: NaN, B")
    assert decode_payload(b'{"NOM_USUEL": NaN}')[:2] == ("bad_value", None)
    assert decode_payload(None)[0] == decode_payload(b"")[0] == "empty"
    assert payload_fields(b'{"a": NaN, "a": 1, "a": 2, "b": {"c": 1}, "d": [], "e": null, "f": true, "g": 1e999}') == {
        ("a", "non_finite"), ("a", "number"), ("b", "object"), ("d", "array"), ("e", "null"), ("f", "boolean"), ("g", "number")}
    assert payload_fields(b"[1]") == payload_fields(b'{"a": 1} x') == payload_fields(None) == set()


def test_dates_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    late = spark.range(1).select(F.timestamp_seconds(F.lit(1_757_466_000)).alias("t"))  # 2025-09-10 01:00 UTC
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert late.select(utc_date("t").cast("string")).first()[0] == str(datetime(2025, 9, 10).date())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

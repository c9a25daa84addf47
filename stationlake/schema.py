"""Field registry: one place that drives every schema, label and name mapping.

Each entry names the archive/wire key, the stored column, the label written to a
time-series database and the fixed-point scale used for reproducible means.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Field:
    source: str   # key in the archive header and in the wire message
    column: str   # column of the stored observations table
    label: str    # field (or tag) name written to a time-series database
    kind: str     # "time", "tag" or "reading"


# The 14 archive/wire keys the feed carries, in wire order, with the stored column
# and the database label of each (the labels are the ones the dashboard reads).
FIELDS: tuple[Field, ...] = (
    Field("AAAAMMJJHH", "obs_time", "Timestamp", "time"),
    Field("NOM_USUEL", "station", "Station", "tag"),
    Field("LAT", "lat", "LAT", "reading"),
    Field("LON", "lon", "LON", "reading"),
    Field("TN", "t_min", "T_min (°C)", "reading"),
    Field("TX", "t_max", "T_max (°C)", "reading"),
    Field("RR1", "precip_mm", "Precipitations (mm)", "reading"),
    Field("DRR1", "precip_dur_min", "Precipitations_dur (mn)", "reading"),
    Field("FF", "wind_speed", "Wind_speed (m/s)", "reading"),
    Field("DD", "wind_dir", "Wind_dir (°)", "reading"),
    Field("UN", "humidity_min", "Humidity_min (%)", "reading"),
    Field("UX", "humidity_max", "Humidity_max (%)", "reading"),
    Field("PSTAT", "pressure_hpa", "Pressure (hPa)", "reading"),
    Field("VV", "visibility_m", "Visibility (m)", "reading"),
)

SOURCE_KEYS: tuple[str, ...] = tuple(f.source for f in FIELDS)
SOURCE_TO_COLUMN: dict[str, str] = {f.source: f.column for f in FIELDS}
COLUMN_TO_LABEL: dict[str, str] = {f.column: f.label for f in FIELDS}

# All 12 numeric readings, coordinates included, in stored order.
READINGS: tuple[str, ...] = tuple(f.column for f in FIELDS if f.kind == "reading")
# The 10 readings a station recap reports: everything but the coordinates.
RANGE_READINGS: tuple[str, ...] = tuple(c for c in READINGS if c not in ("lat", "lon"))
TEMPERATURES: tuple[str, ...] = ("t_min", "t_max")

MEASUREMENT = "meteo"

OBSERVATION_COLUMNS: tuple[str, ...] = (
    "measurement", "station", "obs_time", "ingest_time", "seq", *READINGS,
)

OBSERVATIONS_SCHEMA = StructType(
    [
        StructField("measurement", StringType(), False),
        StructField("station", StringType(), True),
        StructField("obs_time", TimestampType(), True),
        StructField("ingest_time", TimestampType(), False),
        StructField("seq", LongType(), False),
        *[StructField(c, DoubleType(), True) for c in READINGS],
    ]
)

POINTS_SCHEMA = StructType(
    [
        StructField("measurement", StringType(), False),
        StructField("station", StringType(), True),
        StructField("time", TimestampType(), False),
        StructField("seq", LongType(), False),
        StructField("field", StringType(), False),
        StructField("value", DoubleType(), True),
        StructField("value_str", StringType(), True),
    ]
)

# Schema of a record as a message-bus source delivers it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestamp_type", IntegerType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
    ]
)

# Wire payload decoded as text first, so each value can be validated by type.
WIRE_TEXT_SCHEMA = StructType([StructField(k, StringType(), True) for k in SOURCE_KEYS])

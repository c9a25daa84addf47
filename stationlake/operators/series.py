"""Filters, reshaping and aggregations over stored observations and points.

Two shapes are used. ``observations`` is wide: one row per stored point with a
column per reading. ``points`` is long: one row per stored field of a point, with
``field``/``value`` (and ``value_str`` for the observation-hour text). Queries read
the wide table where they can, since a field filter after an unpivot prunes no
columns; the long functions serve data that is already stored long.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.functions.values import exact_mean, finite_or_null
from stationlake.schema import READINGS
from stationlake.session import stored

TimeBound = datetime | str

# Date partition column of the stored observations table (UTC date of ingest_time).
DATE_PARTITION = "ingest_date"

# One task may sort groups of up to so many rows; larger ones are spread over tasks.
GROUP_ROWS = 50_000


def as_utc(bound: TimeBound) -> datetime:
    """A timezone-aware UTC datetime; naive values and ISO strings are taken as UTC."""
    dt = datetime.fromisoformat(bound) if isinstance(bound, str) else bound
    return dt.replace(tzinfo=timezone.utc) if dt.tzinfo is None else dt.astimezone(timezone.utc)


def _dates_touched(start: datetime, stop: datetime) -> tuple[date, date]:
    return start.date(), (stop - timedelta(microseconds=1)).date()


def time_range(df: DataFrame, start: TimeBound, stop: TimeBound,
               time_col: str = "ingest_time") -> DataFrame:
    """Keep ``start <= time < stop``.

    When the frame carries the date partition column, the matching date predicate is
    added so that only the partitions the range touches are listed and read; Spark
    does not infer it from the timestamp predicate alone.
    """
    lo, hi = as_utc(start), as_utc(stop)
    out = df.where((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi)))
    if time_col == "ingest_time" and DATE_PARTITION in df.columns:
        d0, d1 = _dates_touched(lo, hi)
        out = out.where(F.col(DATE_PARTITION).between(F.lit(d0), F.lit(d1)))
    return out


def filter_measurement(df: DataFrame, name: str = "meteo") -> DataFrame:
    """Exact equality on the measurement name."""
    return df.where(F.col("measurement") == F.lit(name))


def filter_station(df: DataFrame, station: str) -> DataFrame:
    """Exact, byte-for-byte equality on the station tag."""
    return df.where(F.col("station") == F.lit(station))


def drop_null_station(df: DataFrame) -> DataFrame:
    """Points made from undecodable messages carry no station; panels ignore them."""
    return df.where(F.col("station").isNotNull())


def filter_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Long shape: keep rows whose field is one of ``fields``."""
    return df.where(F.col("field").isin(list(fields)))


def drop_missing_values(df: DataFrame, readings: Iterable[str] = READINGS) -> DataFrame:
    """Null every NaN or ±Infinity reading, as a point store would never hold them."""
    return df.withColumns({c: finite_or_null(c) for c in readings if c in df.columns})


def panel_input(observations: DataFrame, start: TimeBound, stop: TimeBound,
                measurement: str = "meteo") -> DataFrame:
    """The common input of every panel: one measurement, one range, named stations,
    readings cleaned."""
    df = time_range(filter_measurement(observations, measurement), start, stop)
    return drop_missing_values(drop_null_station(df))


def points_input(points: DataFrame, start: TimeBound, stop: TimeBound,
                 measurement: str = "meteo") -> DataFrame:
    """The common input of queries on the long store: one measurement, one range on
    the point time, named stations."""
    df = time_range(filter_measurement(points, measurement), start, stop, time_col="time")
    return drop_null_station(df)


def rename_by_regex(df: DataFrame, pattern: str, replacement: str, col: str = "field",
                    out: str = "label") -> DataFrame:
    """Rewrite series names with a whole-name regular expression and capture groups.

    The pattern is anchored, so a non-matching name is left unchanged and ``(.*)``
    cannot also match the empty tail of the name.
    """
    anchored = pattern if pattern.startswith("^") else "^" + pattern
    anchored = anchored if anchored.endswith("$") else anchored + "$"
    return df.withColumn(out, F.regexp_replace(F.col(col), anchored, replacement))


# ---------------------------------------------------------------- reshaping


def to_series(wide: DataFrame, fields: Sequence[str] = READINGS,
              time_col: str = "ingest_time") -> DataFrame:
    """Wide → long: one ``(field, value)`` row per present, finite reading.

    Implemented as ``explode`` of an array of (name, value) structs, one narrow
    projection per row, so it adds no shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), finite_or_null(f).alias("value"))
                      for f in fields])
    keep = [c for c in ("measurement", "station") if c in wide.columns]
    return (
        wide.select(*keep, F.col(time_col).alias("time"), "seq", F.explode(pairs).alias("p"))
        .select(*keep, "time", "seq", "p.field", "p.value")
        .where(F.col("value").isNotNull())
    )


def to_long(wide: DataFrame, fields: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row (``keys``, field, value) per value that isn't null."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return wide.select(*keys, F.inline(pairs)).where(F.col("value").isNotNull())


def fields_as_columns(long: DataFrame, fields: Sequence[str] = READINGS,
                      keys: Sequence[str] = ("measurement", "station", "time", "seq"),
                      extra: Sequence[Column] = ()) -> DataFrame:
    """Long → wide: one row per point key, one column per field (gaps null).

    A conditional aggregate per field replaces ``pivot`` (one shuffle instead of two,
    and no need to list values first). Each (key, field) holds at most one row.
    """
    aggs = [F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in fields]
    return long.groupBy(*keys).agg(*extra, *aggs)


def latest_value(value: Column | str, order: Sequence[str]) -> Column:
    """The value of the row with the greatest ``order`` among rows where it is not null.

    ``max`` over a struct whose last member is the value returns exactly that row's
    value; rows with a null value are masked out first, so the latest non-null wins.
    """
    v = F.col(value) if isinstance(value, str) else value
    key = F.struct(*[F.col(c) for c in order], v.alias("v"))
    return F.max(F.when(v.isNotNull(), key)).getField("v")


def latest_field(field: str, order: Sequence[str]) -> Column:
    """Long shape: the value of the ``field`` row with the greatest ``order``, also if it is null."""
    row = F.struct(*order, "value")
    return F.max(F.when(F.col("field") == field, row)).getField("value").alias(field)


def earliest_row(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the first whole row per key by ``order`` (a deterministic ``unique``).

    ``min`` of a struct led by the order columns is a partial, map-side-combinable
    aggregate, so a hot key is reduced before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*[F.col(c) for c in others]).alias("_row"))
    return (df.groupBy(key).agg(F.min(packed).alias("_m"))
            .select(key, *[F.col("_m._row").getField(c).alias(c) for c in others])
            .select(*df.columns))


def row_number_in_groups(df: DataFrame, group: Sequence[str], order: Sequence[str],
                         name: str = "row_number") -> DataFrame:
    """Add a 0-based row number within each group by ``order`` (nulls first).

    A window numbers the rows, but it sorts a whole group in one task, so groups of more
    than :data:`GROUP_ROWS` rows are found first and numbered over many tasks. ``df`` must
    give the same rows each time it is read.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    large = stored(sizes.where(F.col("_n") > GROUP_ROWS)
                   .select(*[F.col(c).alias(f"_g_{c}") for c in group]), "large-groups")
    number = (F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1).cast("long")
    if large.isEmpty():
        return df.withColumn(name, number)
    on = [df[c].eqNullSafe(large[f"_g_{c}"]) for c in group]
    return (df.join(large, on, "left_anti").withColumn(name, number)
            .union(_number_over_tasks(df.join(large, on, "left_semi"), group, order, name)))


def _number_over_tasks(df: DataFrame, group: Sequence[str], order: Sequence[str],
                       name: str) -> DataFrame:
    """Number the rows of large groups, none of which is sorted by a single task.

    Rows are range-partitioned on (group, order), so a hot group spans many tasks;
    each task numbers its rows locally, and a running sum over the small table of
    (group, task) row counts gives each task's first number in the group. The
    partitioned rows are stored first: range boundaries come from a sample, so counting
    and numbering must read the same partitioning.
    """
    keys = [*group, *order]
    spread = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_pos", F.monotonically_increasing_id()), "numbered")
    earlier = (Window.partitionBy(*group).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    runs = (spread.groupBy(*group, "_part")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
            .select(*[F.col(c).alias(f"_g_{c}") for c in group], F.col("_part").alias("_g_part"),
                    "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    on = [spread[c].eqNullSafe(runs[f"_g_{c}"]) for c in group] + [
        spread["_part"] == runs["_g_part"]]
    number = F.col("_offset") + F.col("_pos") - F.col("_first")
    return spread.join(runs, on).select(*[spread[c] for c in df.columns],
                                        number.cast("long").alias(name))


def grouping_to_matrix(long: DataFrame, row: str, column: str, value: str,
                       columns: Sequence[str]) -> DataFrame:
    """Cross-tabulate ``row × column → value``; absent cells are null."""
    return long.groupBy(row).agg(
        *[F.max(F.when(F.col(column) == c, F.col(value))).alias(c) for c in columns])


# ---------------------------------------------------------------- aggregation


def series_count(long: DataFrame) -> DataFrame:
    """Stored values per (station, field); a series without rows does not appear."""
    return long.groupBy("station", "field").agg(F.count(F.lit(1)).alias("n"))


def series_stats(long: DataFrame, keys: Sequence[str] = ("station", "field")) -> DataFrame:
    """Mean, min, max and count of ``value`` per series."""
    return long.groupBy(*keys).agg(
        exact_mean("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("value").alias("n"),
    )


def column_stats(wide: DataFrame, fields: Sequence[str], keys: Sequence[str] = ()
                 ) -> DataFrame:
    """Per-field mean, min, max and count over the wide shape, as long rows.

    One aggregate computes all fields at once (one scan, one shuffle); the single
    row per group is then unfolded into (field, ...) rows, and fields without any
    value are dropped.
    """
    aggs = []
    for f in fields:
        aggs += [exact_mean(f).alias(f"{f}__mean"), F.min(f).alias(f"{f}__min"),
                 F.max(f).alias(f"{f}__max"), F.count(f).alias(f"{f}__n")]
    grouped = wide.groupBy(*keys).agg(*aggs) if keys else wide.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__mean").alias("mean"),
                 F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max"),
                 F.col(f"{f}__n").alias("n"))
        for f in fields])
    return (grouped.select(*keys, F.inline(rows))
            .where(F.col("n") > 0))

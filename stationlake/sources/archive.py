"""The hourly station archive: ``;``-separated text files with a header row.

Archives arrive as lines (``file_name``, ``line_no``, ``line``). Every file binds its
cells by the names in its own header, so files may reorder or add columns. The
header of each file is parsed once and joined to its data lines; headers are one
small row per file, which is broadcast or shuffled by their number or measured size, so
no file — however large — is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.functions.values import finite_or_null, format_time, parse_hour
from stationlake.schema import FIELDS, READINGS, SOURCE_KEYS
from stationlake.session import stored

# A plain decimal number as the archive writes it (optionally signed, with exponent).
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

REASONS = ("missing_column", "cell_count", "bad_stamp", "no_station")

# The headers of so many files are small enough for every task: about 200 bytes each.
FEW_FILES = 20_000


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read archive files (plain or gzipped) as ``(file_name, line_no, line)`` rows.

    Line numbers follow each file's byte order without gathering a file into one
    task: every split of a file counts its lines, a running sum over the file's
    splits (one small row each) gives each split's first line number, and a line's
    number is that plus its place inside the split.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    split_key = ("file_name", "_block")
    earlier = (Window.partitionBy("file_name").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = (raw.groupBy(*split_key)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
              .select(*split_key, "_first",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    line_no = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return raw.join(splits, list(split_key)).select(
        "file_name", line_no.cast("long").alias("line_no"), "line")


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its trimmed header names and the feed columns it lacks."""
    text = F.regexp_replace(_strip_cr(F.col("line")), "^\ufeff", "")
    names = F.transform(F.split(text, ";", -1), lambda x: F.trim(x))
    keys = F.array(*[F.lit(k) for k in SOURCE_KEYS])
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", names.alias("names"))
            .withColumn("missing_columns",
                        F.filter(keys, lambda k: F.array_position(F.col("names"), k) == 0)))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are non-empty once a trailing ``\\r`` is dropped."""
    return lines.where((F.col("line_no") > 1) & (_strip_cr(F.col("line")) != ""))


def header_layouts(lines: DataFrame) -> DataFrame:
    """One short row per file: where its header has each feed key, how many cells it has
    and whether a feed column is missing."""
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    positions = F.transform(F.array(*[F.lit(k) for k in SOURCE_KEYS]),
                            lambda k: F.array_position(names, k).cast("int"))
    return file_headers(lines).select("file_name", positions.alias("_positions"), F.size(names).alias("_width"),
                                      (F.size("missing_columns") > 0).alias("_missing"))


def classify_lines(lines: DataFrame, count_first: bool = False) -> DataFrame:
    """Every data line with its header bound: cells by name, parsed values and the
    first reason (if any) that keeps it from becoming a reading.

    Spark can't tell how few the headers are before it has shuffled the lines to join
    them. With ``count_first`` they are counted at once, and those of up to
    :data:`FEW_FILES` files are sent to the lines instead.
    """
    layouts = header_layouts(lines)
    if count_first and lines.where(F.col("line_no") == 1).count() <= FEW_FILES:
        layouts = F.broadcast(layouts)
    # Split each line once, below the join, so the cells are computed a single time
    # per line and every cell lookup after the join reads that array.
    split = data_lines(lines).withColumn("_cells", F.split(_strip_cr(F.col("line")), ";", -1))
    df = split.join(layouts, "file_name", "left")

    # Each line's cells in feed-key order, then every reading parsed, as two array
    # transforms: one small expression per row instead of one per key.
    by_key = F.transform("_positions", lambda p: F.when(p > 0, F.try_element_at(F.col("_cells"), p)))
    numbers = F.transform(F.slice(F.col("_by_key"), 3, len(SOURCE_KEYS) - 2),
                          lambda x: F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double")))
    keyed = df.select("file_name", "line_no", "line", F.size("_cells").alias("_size"), "_width",
                      F.coalesce("_missing", F.lit(True)).alias("_missing"), by_key.alias("_by_key"))
    keyed = keyed.select("*", numbers.alias("_numbers"))

    stamp = F.get(F.col("_by_key"), SOURCE_KEYS.index("AAAAMMJJHH"))
    station = F.get(F.col("_by_key"), SOURCE_KEYS.index("NOM_USUEL"))
    reading_keys = SOURCE_KEYS[2:]
    parsed = {f.column: finite_or_null(F.get(F.col("_numbers"), reading_keys.index(f.source)))
              for f in FIELDS if f.kind == "reading"}
    obs_time = parse_hour(stamp)
    reason = (F.when(F.col("_missing"), "missing_column")
              .when(F.col("_size") != F.col("_width"), "cell_count")
              .when(obs_time.isNull(), "bad_stamp")
              .when(F.coalesce(station, F.lit("")) == "", "no_station"))
    return keyed.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        station.alias("station"), obs_time.alias("obs_time"),
        *[parsed[c].alias(c) for c in READINGS],
    )


def _classified(lines: DataFrame, classified: DataFrame | None) -> DataFrame:
    return classify_lines(lines) if classified is None else classified


def archive_scan(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Typed readings from every valid archive line; files lacking a feed column give
    no rows. Repeated lines and station-hours are all kept.

    Here and below, ``classified`` is what :func:`classify_lines` gives for the lines, if
    the caller has it already.
    """
    return (_classified(lines, classified).where(F.col("reason").isNull())
            .select("file_name", "line_no", "station", "obs_time", *READINGS))


def archive_rejects(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Data lines that cannot become readings, with their stored text and the reason."""
    return (_classified(lines, classified).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def archive_file_check(lines: DataFrame) -> DataFrame:
    """Per file: header validity, missing feed columns, data and valid line counts."""
    headers = file_headers(lines)
    counts = (classify_lines(lines).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines")))
    files = lines.select("file_name").distinct()
    return (files.join(headers, "file_name", "left").join(counts, "file_name", "left")
            .select("file_name",
                    F.coalesce(F.size("missing_columns") == 0, F.lit(False)).alias("header_ok"),
                    F.coalesce(F.col("missing_columns"),
                               F.array(*[F.lit(k) for k in SOURCE_KEYS])).alias("missing_columns"),
                    F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
                    F.coalesce(F.col("valid_lines"), F.lit(0)).cast("long").alias("valid_lines")))


# ---------------------------------------------------------------- publishing and loading


def to_message_value(df: DataFrame) -> Column:
    """The wire message of a reading: one JSON object with all 14 archive keys, the
    hour as ``yyyy-MM-dd HH:mm:ss`` text and missing readings as ``null``."""
    fields = [format_time("obs_time").alias("AAAAMMJJHH"), F.col("station").alias("NOM_USUEL"),
              *[F.col(f.column).alias(f.source) for f in FIELDS if f.kind == "reading"]]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def archive_messages(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """One message per valid archive line, in publish order (observation hour, then
    station). The global order is a range-partitioned sort: each task sorts one
    slice of hours, so no task holds more than its share."""
    return messages_of(archive_scan(lines, classified))


def messages_of(scan: DataFrame) -> DataFrame:
    """The messages of some readings of :func:`archive_scan`, in publish order.

    The readings are sorted, not the messages, which are longer.
    """
    return (scan.orderBy("obs_time", "station", "file_name", "line_no")
            .select("file_name", "line_no", "obs_time", "station", to_message_value(scan).alias("value")))


def lost_messages(lines: DataFrame, obs: DataFrame, measurement: str = "meteo") -> DataFrame:
    """Messages of the archive readings whose station-hour ``obs`` doesn't hold, in publish order.

    The readings are found at once and stored, as sorting reads them twice each time.
    """
    hour = ["station", "obs_time"]
    known = obs.where(F.col("measurement") == measurement).select(*hour).distinct()
    readings = archive_scan(lines, classify_lines(lines, count_first=True))
    return messages_of(stored(readings.join(known, hour, "left_anti"), "lost-readings"))


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write messages as UTF-8 text, one per line, in publish order across files."""
    messages.select("value").write.mode("overwrite").text(path)


def publish_to_topic(messages: DataFrame, servers: str, topic: str = "meteo") -> None:
    """Send messages to a Kafka topic keyed by station, so one station's messages keep
    their order within a topic partition. Needs the Spark Kafka connector."""
    (messages.select(F.col("station").alias("key"), F.col("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def load_rows(lines: DataFrame, measurement: str = "meteo") -> DataFrame:
    """Valid archive readings as stored observation rows (without arrival time), with the
    ``file_name`` they come from.

    ``seq`` orders the rows of a file by line: the file's checksum in the high 32 bits and
    the line number in the low ones, so it is the same whichever files are loaded together.
    """
    file_no = F.shiftleft((F.crc32(F.col("file_name")) % (1 << 31)).cast("long"), 32)
    return archive_scan(lines).select("file_name", F.lit(measurement).alias("measurement"), "station", "obs_time",
                                      (file_no + F.col("line_no")).alias("seq"), *READINGS)

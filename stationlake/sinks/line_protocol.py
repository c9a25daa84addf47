"""Encode stored points as time-series database lines and deliver them.

A line is ``measurement[,Station=<tag>] <field>=<value>,... <time>``: the observation
hour as a quoted string field ``Timestamp`` (``"None"`` when unknown) followed by the
readings under their database labels, a missing or non-finite reading left out, and
the time in nanoseconds since 1970. Commas and spaces in the measurement, and
commas, ``=`` and spaces in the tag value and field keys, are escaped with a
backslash. Numbers are plain decimals that read back to the same double.

The database keeps one point per (measurement, tags, time), so rows of one station
sharing an arrival time are spread over consecutive nanoseconds by their rank in
``seq`` order; otherwise they would overwrite each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.values import finite_or_null, format_time, plain_number
from stationlake.operators.series import row_number_in_groups
from stationlake.schema import COLUMN_TO_LABEL, READINGS

# Order of rows within one (station, arrival time): by seq, then by content, so that
# rows sharing a seq still get a deterministic rank (nulls first).
RANK_ORDER = ("seq", "measurement", "obs_time", *READINGS)


def _escape_key(text: str) -> str:
    return text.replace(",", "\\,").replace("=", "\\=").replace(" ", "\\ ")


def _escape(c: Column, chars: str) -> Column:
    return F.regexp_replace(c, f"([{chars}])", "\\\\$1")


def _fields(obs_text: Column, readings: dict[str, Column]) -> Column:
    stamp = F.concat(F.lit(_escape_key(COLUMN_TO_LABEL["obs_time"]) + '="'), obs_text, F.lit('"'))
    # One expression for all readings: a copy for each would be too much code to compile.
    pairs = F.array(*[F.struct(F.lit(_escape_key(COLUMN_TO_LABEL[c]) + "=").alias("key"), finite_or_null(readings[c]).alias("value"))
                      for c in READINGS])
    return F.concat_ws(",", stamp, F.transform(pairs, lambda x: F.concat(x["key"], plain_number(x["value"]))))


def encode_line(measurement: Column, station: Column, obs_text: Column,
                readings: dict[str, Column], time_ns: Column) -> Column:
    """One line from its parts; a null ``obs_text`` is left out like a missing reading."""
    head = F.concat(_escape(measurement, ", "),
                    F.coalesce(F.concat(F.lit(",Station="), _escape(station, ",= ")), F.lit("")))
    return F.concat_ws(" ", head, _fields(obs_text, readings), time_ns.cast("string"))


def point_lines(obs: DataFrame) -> DataFrame:
    """Every stored observation as one line, time = arrival plus its rank.

    The rank orders the rows of one (station, arrival time); a group that holds a
    large share of the rows (a backfill stamped with one arrival) is still ranked
    over many tasks.
    """
    return ranked_lines(obs)


def ranked_lines(obs: DataFrame, *keep: str) -> DataFrame:
    """The lines of :func:`point_lines` beside the columns named in ``keep``."""
    ranked = row_number_in_groups(obs, ("station", "ingest_time"), RANK_ORDER, "_rank")
    ns = F.unix_micros("ingest_time") * 1000 + F.col("_rank")
    obs_text = F.coalesce(format_time("obs_time"), F.lit("None"))
    return ranked.select(*keep, encode_line(F.col("measurement"), F.col("station"), obs_text,
                                            {c: F.col(c) for c in READINGS}, ns).alias("line"))


def points_lines(points: DataFrame) -> DataFrame:
    """The long point store as one line per (measurement, station, time, seq).

    One conditional aggregate per field rebuilds each point (a single shuffle on the
    point key), then the same encoder as :func:`point_lines` writes it. An hour without
    text is written as "None"; only a point without an hour row has no ``Timestamp``.
    """
    keys = ("measurement", "station", "time", "seq")
    hour = F.col("field") == "obs_time"
    hour_text = F.coalesce(F.max(F.when(hour, F.col("value_str"))), F.max(F.when(hour, "None")))
    wide = points.groupBy(*keys).agg(
        hour_text.alias("_obs_text"),
        *[F.max(F.when(F.col("field") == c, F.col("value"))).alias(c) for c in READINGS])
    return wide.select(encode_line(F.col("measurement"), F.col("station"), F.col("_obs_text"),
                                   {c: F.col(c) for c in READINGS},
                                   F.unix_micros("time") * 1000).alias("line"))


def write_lines(lines: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write lines as text files (one per task), replacing ``path``."""
    lines.write.mode("overwrite").option("compression", compression).text(path)


def deliver(lines: DataFrame, connect: Callable[[], object],
            send: Callable[[object, Sequence[str]], None], chunk: int = 5000) -> None:
    """Send lines to a database: one connection per partition, lines in chunks.

    ``connect()`` opens a client on the executor; ``send(client, lines)`` writes one
    chunk and raises on failure, which fails the task so Spark retries it (the
    database overwrites identical points, so a retried chunk does no harm). A client
    with a ``close`` method is closed afterwards.
    """
    def each_partition(rows: Iterable) -> None:
        client = connect()
        try:
            buf: list[str] = []
            for row in rows:
                buf.append(row.line)
                if len(buf) >= chunk:
                    send(client, buf)
                    buf = []
            if buf:
                send(client, buf)
        finally:
            close = getattr(client, "close", None)
            if callable(close):
                close()

    lines.select("line").foreachPartition(each_partition)


class FolderClient:
    """A delivery target that keeps each connection's lines in a file of a shared folder.

    Stands in for a database client where none is reachable. ``folder`` is a path or the
    address of any file system that Arrow opens. A file gets its final name when the connection is
    closed, so a lost executor leaves none of its lines behind. Like a database, readers must
    count a line that was sent again once (:func:`delivered_lines`).
    """

    def __init__(self, folder: str):
        from pyarrow import fs

        local = "://" not in folder and not folder.startswith("file:")
        self._system, path = (fs.LocalFileSystem(), folder) if local else fs.FileSystem.from_uri(folder)
        self._system.create_dir(path)
        name = f"{uuid.uuid4().hex}.txt"
        self._open, self._done = f"{path}/_{name}", f"{path}/{name}"
        self._file = self._system.open_output_stream(self._open)

    def send(self, lines: Sequence[str]) -> None:
        self._file.write(("\n".join(lines) + "\n").encode("utf-8"))

    def close(self) -> None:
        self._file.close()
        self._system.move(self._open, self._done)


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The points that a :class:`FolderClient` target holds, each once."""
    return spark.read.schema("line string").text(folder).distinct()

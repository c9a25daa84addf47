"""History backfill: load archive files straight into the stored observations table.

Each file is its own ``batch`` partition of the date-partitioned table. A file that was
loaded before keeps its load time, hence its date, so loading it again, alone or with
others, replaces its rows and the table keeps exactly one copy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stationlake.functions.values import utc_date
from stationlake.operators.series import DATE_PARTITION
from stationlake.session import stored
from stationlake.sources import archive
from stationlake.streaming.sinks import BATCH_COLUMN

_PREFIX = "backfill-"


def file_tag(file_name: str = "file_name") -> Column:
    """The batch partition of a file."""
    return F.concat(F.lit(_PREFIX), F.substring(F.sha1(F.col(file_name)), 1, 16))


def _load_times(table: str, spark) -> DataFrame | None:
    """When each file in ``table`` was loaded first."""
    try:
        rows = spark.read.parquet(table)
    except AnalysisException:
        return None
    return (rows.where(F.col(BATCH_COLUMN).startswith(_PREFIX))
            .groupBy(BATCH_COLUMN).agg(F.min("ingest_time").alias("_loaded")))


def _replace(rows: DataFrame, path: str, *partition_by: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def archive_backfill(lines: DataFrame, table: str, rejects: str | None = None,
                     load_time: datetime | None = None) -> None:
    """Load the archive's valid readings into ``table``; quarantine the other lines."""
    spark = lines.sparkSession
    rows = archive.load_rows(lines).withColumn(BATCH_COLUMN, file_tag()).drop("file_name")
    now = F.lit(load_time or datetime.now(timezone.utc)).cast("timestamp")
    earlier = _load_times(table, spark)
    if earlier is None:
        rows = rows.withColumn("ingest_time", now)
    else:
        # Stored first, as the write replaces files that the load times are read from.
        rows = rows.join(stored(earlier, "load-times"), BATCH_COLUMN, "left")
        rows = rows.withColumn("ingest_time", F.coalesce("_loaded", now)).drop("_loaded")
    _replace(rows.withColumn(DATE_PARTITION, utc_date("ingest_time")), table, DATE_PARTITION, BATCH_COLUMN)
    if rejects:
        _replace(archive.archive_rejects(lines).withColumn(BATCH_COLUMN, file_tag()), rejects, BATCH_COLUMN)

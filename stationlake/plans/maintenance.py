"""Table maintenance: compacting the stored observations table.

Streams append many small files per date. Compaction rewrites dates into large files,
each sorted by station (nulls first), arrival time and ``seq``, so later scans read fewer
files and station filters skip row groups by their min/max statistics. Rows are copied
as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.values import utc_date
from stationlake.operators.series import DATE_PARTITION
from stationlake.schema import OBSERVATION_COLUMNS


def compact_observations(obs: DataFrame, out: str) -> None:
    """Rewrite ``obs`` into the new table ``out``, partitioned by arrival date, sorted within it.

    Range partitioning on (date, station, arrival time, seq) splits a date — or the
    busiest station — over several tasks, and adaptive execution merges small ones up to
    its advisory size. The table appears whole: Spark moves its files into place when all
    are written, and readers of the old table are not touched.
    """
    order = [F.col(DATE_PARTITION), F.col("station").asc_nulls_first(),
             F.col("ingest_time"), F.col("seq")]
    df = obs.select(*OBSERVATION_COLUMNS).withColumn(DATE_PARTITION, utc_date("ingest_time"))
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(out))

"""Open the stored tables.

The stored observations table is Parquet, partitioned by the UTC date of arrival
(``ingest_date``) so that time-range queries list only the dates they touch. Plain
Parquet folders or files without that column are read as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (file or partitioned folder)."""
    return spark.read.parquet(path)


def read_written(spark: SparkSession, path: str, rows: DataFrame, more: str = "") -> DataFrame:
    """What a job has written to ``path`` from ``rows``; an empty table if it had nothing to write.

    ``more`` names columns that the writer added, as a schema text.
    """
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])
    if more:
        schema = StructType([*schema, *StructType.fromDDL(more)])
    return read_parquet_as(spark, path, schema)


def read_parquet_as(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet table with a known schema; an empty one if nothing has been written to ``path``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

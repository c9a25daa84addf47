"""Streaming sources: the message topic (Kafka or a folder of record files) and the
stored observations table read as a stream of new files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationlake.schema import MESSAGE_SCHEMA, OBSERVATIONS_SCHEMA


def topic_stream(spark: SparkSession, servers: str, topic: str = "meteo",
                 starting_offsets: str = "earliest", fail_on_data_loss: bool = True,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; rows carry the record columns of a message bus.

    By default the first start reads everything the topic holds, and offsets that were
    lost stop the stream; after that the checkpoint decides where a restart resumes. Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def _file_stream(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and os.path.isfile(path):
        # A single file: stream its folder, keeping only that file name.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def record_file_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files (same columns as the Kafka source)."""
    return _file_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def observations_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored observations table as a stream of newly written files."""
    return _file_stream(spark, path, OBSERVATIONS_SCHEMA, max_files_per_trigger)

"""Reading the state topic as a stream: Kafka, or a folder of message files.

Both give the columns of the message log: ``msg_partition``, ``msg_offset``,
``msg_key``, ``msg_value``, ``topic`` and ``published_at``.  Rate limits bound
every micro-batch, so each batch has a known maximum size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.schemas import TOPIC_SCHEMA
from aerolens.streaming.tables import path_exists


def file_topic_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log stored as Parquet files in ``folder`` (files matching ``file_glob``)."""
    reader = (spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """The message log stored as the Parquet table ``path``, whether that is one file or a folder.

    A stream can't start from a file's own path, but from a pattern that only this path matches.
    A missing table is an error, not an empty topic.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no message log at {path}")
    return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       max_offsets_per_trigger: int = 100_000,
                       options: dict[str, str] | None = None) -> DataFrame:
    """The state topic read from Kafka from the earliest uncommitted offset.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
           .options(**(options or {})).load())
    return raw.select(F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                      "topic", F.col("timestamp").alias("published_at"))

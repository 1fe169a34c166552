"""Partition-exact replacement of Parquet tables, used by the streaming marts.

Spark's dynamic partition overwrite replaces the partitions that receive rows
but cannot empty a partition whose rows all moved away.  ``replace_partitions``
does both: partitions with rows are replaced in one dynamic overwrite, and
listed partitions without rows are overwritten with an empty file.  Rewriting
the same partitions twice gives the same table, so a re-run batch is harmless.

An overwrite deletes a partition before its new files move in.  The new rows are
therefore stored beside the table first; if the run is lost in between, the next
writer puts them in place.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PENDING = "_pending"  # readers skip folders that start with an underscore
PLAN = "schema string, part_cols array<string>, emptied array<string>, has_rows boolean"


def partition_path(path: str, names: Sequence[str], values: Sequence) -> str:
    parts = []
    for n, v in zip(names, values):
        if isinstance(v, dt.datetime):
            raise TypeError("timestamp partition values are not supported")
        text = v.isoformat() if isinstance(v, dt.date) else str(v)
        parts.append(f"{n}={text}")
    return "/".join([path.rstrip("/")] + parts)


def replace_partitions(rows: DataFrame, path: str, part_cols: Sequence[str],
                       partitions: Sequence[tuple]) -> list[tuple]:
    """Make the listed partitions of the table at ``path`` hold exactly ``rows``.

    ``rows`` must only hold rows of the listed partitions (or of partitions it
    adds); it may be computed from the table itself.  Returns every partition
    written or emptied.
    """
    spark = rows.sparkSession
    finish_replacements(spark, path)
    pending = f"{path.rstrip('/')}/{PENDING}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{pending}/rows")
    stored = spark.read.schema(rows.schema).parquet(f"{pending}/rows")
    present = {tuple(r) for r in stored.select(*part_cols).distinct().collect()}
    emptied = [partition_path("", part_cols, p) for p in partitions if tuple(p) not in present]
    # From here on the replacement is due, whatever happens to this run.
    (spark.createDataFrame([(rows.schema.json(), list(part_cols), emptied, bool(present))], PLAN)
     .coalesce(1).write.parquet(f"{pending}/plan"))
    _put_in_place(spark, path, pending)
    remove_folder(spark, pending)
    return sorted(present | {tuple(p) for p in partitions})


def _put_in_place(spark: SparkSession, path: str, pending: str) -> None:
    plan = spark.read.schema(PLAN).parquet(f"{pending}/plan").first()
    schema = T.StructType.fromJson(json.loads(plan["schema"]))
    if plan["has_rows"]:
        # Clustering by the partition columns writes each partition from few
        # tasks; the rebalance hint lets adaptive execution split large ones.
        (spark.read.schema(schema).parquet(f"{pending}/rows").hint("rebalance", *plan["part_cols"])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*plan["part_cols"]).parquet(path))
    data_schema = T.StructType([f for f in schema.fields if f.name not in plan["part_cols"]])
    for partition in plan["emptied"]:
        if path_exists(spark, path.rstrip("/") + partition):
            spark.createDataFrame([], data_schema).coalesce(1).write.mode("overwrite") \
                .parquet(path.rstrip("/") + partition)


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Completes replacements that a lost run left between their first and last partition.

    For the table's writer, before it reads the table: partitions may be missing until then.
    """
    jvm = spark.sparkContext._jvm
    plans = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{PENDING}/*/plan/_SUCCESS")
    for found in plans.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(plans) or []:
        pending = found.getPath().getParent().getParent().toString()
        if not path_exists(spark, f"{pending}/finished"):
            _put_in_place(spark, path, pending)
            spark.range(1).coalesce(1).write.parquet(f"{pending}/finished")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the caller made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with a fixed schema; empty when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)

"""Draining the state topic into the hour-partitioned lake.

One query reads the topic once.  Decodable messages land as Snappy Parquet
under ``year/month/day/hour`` of their own ingest time, undecodable ones go to
a quarantine folder with their reason.  Both lie in folders of their batch, and
the topic's position moves on only when both are written: a batch that stopped
between the two is written again in the same places.  ``availableNow`` stops the
query once the backlog is drained.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.schemas import LAKE_PARTITIONS
from aerolens.sources.lake import lake_partitions
from aerolens.sources.messages import classify_messages, decode_messages
from aerolens.sources.notes import read_note, write_note
from aerolens.sources.tables import spread
from aerolens.streaming.tables import path_exists, read_table_or_empty

OFFSETS = T.StructType([T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())])


@dataclass(frozen=True)
class DrainPaths:
    lake: str
    quarantine: str
    checkpoints: str


@dataclass(frozen=True)
class DrainResult:
    lake_files: int
    quarantine_files: int


def run_clock() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(sep=" ")


def land_batch(batch: DataFrame, batch_id: int, lake: str, quarantine: str) -> list[tuple[str, str, str]]:
    """Land one micro-batch in the lake and the quarantine; returns the (year, month, day) folders it touched.

    Rows are appended under their hour folders with the batch id as the
    innermost folder.  Markers note that a batch began and that it has landed: one
    that landed isn't landed again, and one that only began has its own
    folders overwritten.  Each row keeps its message's partition and offset, so that all can be accounted for.
    """
    spark = batch.sparkSession
    marker, begun = (f"{lake}/{name}/batch_id={int(batch_id)}" for name in ("_landed", "_begun"))
    again = path_exists(spark, begun)
    # Rows without a readable time lie where the batch's first attempt put them.
    clock = spark.read.parquet(begun).first()["clock"] if again else run_clock()
    batch = spread(batch).persist(StorageLevel.MEMORY_AND_DISK)
    landed = (lake_partitions(decode_messages(batch, keep=["msg_partition", "msg_offset"]), f"TIMESTAMP'{clock}'")
              .selectExpr("*", f"CAST({int(batch_id)} AS BIGINT) AS batch_id")
              .persist(StorageLevel.MEMORY_AND_DISK))
    days = [(r["year"], r["month"], r["day"])
            for r in landed.select("year", "month", "day").distinct().collect()]
    if not path_exists(spark, marker):
        note = spark.createDataFrame([(int(batch_id), clock)], "batch_id bigint, clock string").coalesce(1)
        if not again:
            note.write.parquet(begun)
        # Clustering by hour folder writes one file per folder and batch.
        (landed.hint("rebalance", *LAKE_PARTITIONS).write.mode("overwrite" if again else "append")
         .option("partitionOverwriteMode", "dynamic").option("compression", "snappy").partitionBy(*LAKE_PARTITIONS, "batch_id")
         .parquet(lake))
        write_quarantine(batch, f"{quarantine}/batch_id={int(batch_id)}")
        note.write.mode("overwrite").parquet(marker)
    landed.unpersist()
    batch.unpersist()
    return days


def write_quarantine(batch: DataFrame, path: str) -> None:
    """The batch's undecodable messages with their reason; no file if there are none."""
    bad = classify_messages(batch, "msg_value").where("__reason IS NOT NULL").selectExpr(
        "msg_partition", "msg_offset", "CAST(msg_key AS STRING) AS msg_key", "__reason AS reason", "published_at")
    bad.hint("rebalance").write.mode("overwrite").parquet(path)


def start_drain(stream: DataFrame, paths: DrainPaths, available_now: bool = True,
                processing_time: str = "1 minute"):
    """Start the query that lands the topic batch by batch."""
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}

    def land(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, paths.lake, paths.quarantine)

    return (stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{paths.checkpoints}/drain")
            .trigger(**trigger).start())


def _files(spark: SparkSession, path: str) -> int:
    return len(read_table_or_empty(spark, path, OFFSETS).inputFiles())


def drain_to_lake(stream: DataFrame, paths: DrainPaths) -> DrainResult:
    """Drain the backlog into the lake and stop (resumable at-least-once delivery).

    Returns how many files this run added, and adds that to the note that ``drain_runs`` reads.
    """
    spark = stream.sparkSession
    before = _files(spark, paths.lake), _files(spark, paths.quarantine)
    query = start_drain(stream, paths, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    result = DrainResult(_files(spark, paths.lake) - before[0], _files(spark, paths.quarantine) - before[1])
    write_note(spark, f"{paths.checkpoints}/runs", {"runs": [asdict(r) for r in [*drain_runs(spark, paths), result]]})
    return result


def drain_runs(spark: SparkSession, paths: DrainPaths) -> list[DrainResult]:
    """The files that every finished run added, oldest first."""
    noted = read_note(spark, f"{paths.checkpoints}/runs") or {"runs": []}
    return [DrainResult(**run) for run in noted["runs"]]


def drain_report(spark: SparkSession, paths: DrainPaths) -> DataFrame:
    """Per topic partition: messages read, lake rows written, messages quarantined and the last offset read.

    Counted from the committed files of all runs, so a drain that was interrupted and
    resumed reports the same as one that wasn't.
    """
    written, bad = (read_table_or_empty(spark, path, OFFSETS).selectExpr("msg_partition", "msg_offset", f"{flag} AS bad")
                    for path, flag in ((paths.lake, "0"), (paths.quarantine, "1")))
    return written.unionByName(bad).groupBy("msg_partition").agg(
        F.expr("count(1) AS messages_read"), F.expr("count_if(bad = 0) AS records_written"),
        F.expr("count_if(bad = 1) AS quarantined"), F.expr("max(msg_offset) AS last_offset"))

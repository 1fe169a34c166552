"""Rebuilding history from stored poll responses, reconciled step by step.

Responses are published as messages, landed in the lake, loaded into the raw
table, staged and built into marts, each step reading what the one before
stored.  Equal counts from the topic to the raw table show that nothing was
lost or doubled on the way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.operators.marts import within_radius
from aerolens.operators.quality import Check
from aerolens.plans.build import publish_clean
from aerolens.schemas import RAW_PARTITIONED_SCHEMA
from aerolens.sources.lake import FOLDER_DATE_SQL, lake_partitions, load_days, read_lake, write_lake
from aerolens.sources.messages import decode_messages
from aerolens.sources.publish import snapshot_messages, write_messages
from aerolens.sources.snapshots import decode_snapshots, snapshot_rejects
from aerolens.streaming.tables import read_table_or_empty

POLL_TIME = "timestamp_seconds(poll_timestamp)"
STEPS = ("snapshots", "unreadable", "vectors", "messages", "lake_rows", "raw_rows", "staged_rows", "near_aircraft")


def replay_snapshots(stored: DataFrame, checks: Sequence[Check], run_dir: str,
                     as_of: str | dt.datetime | None = None, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Takes stored responses through every step into fresh stores below ``run_dir``.

    A row's ingest time is its poll time.  Returns one row per poll date with the
    count of each step; raises ``QualityGateError`` if a check of the build fails.
    """
    spark = stored.sparkSession
    snapshot_rejects(stored).write.parquet(f"{run_dir}/unreadable")
    write_messages(snapshot_messages(stored, cfg, POLL_TIME), f"{run_dir}/topic")
    topic = spark.read.schema("snapshot_id long, key binary, value binary").parquet(f"{run_dir}/topic")
    write_lake(lake_partitions(decode_messages(topic, "value")), f"{run_dir}/lake")
    lake = read_lake(spark, f"{run_dir}/lake")
    load_days(lake, f"{run_dir}/raw", f"{run_dir}/quarantine")
    raw = read_table_or_empty(spark, f"{run_dir}/raw", RAW_PARTITIONED_SCHEMA)
    staged = publish_clean(raw, checks, run_dir, as_of, cfg).staged

    poll_date = f"to_date({POLL_TIME})"
    sent = topic.selectExpr("CAST(get_json_object(CAST(value AS STRING), '$.poll_timestamp') AS BIGINT) AS poll_timestamp")
    unreadable = spark.read.schema("poll_timestamp long, reason string").parquet(f"{run_dir}/unreadable")
    counted = [
        (stored, poll_date, "count(1)"),
        (unreadable.where("reason = 'unparseable_json'"), poll_date, "count(1)"),
        (decode_snapshots(stored), poll_date, "count(1)"),
        (sent, poll_date, "count(1)"),
        (lake, FOLDER_DATE_SQL, "count(1)"),
        (raw, "ingested_date", "count(1)"),
        (staged, "ingested_date", "count(1)"),
        (within_radius(staged, cfg), "ingested_date", "count(DISTINCT icao24)"),
    ]
    counts = [rows.groupBy(F.expr(day).alias("poll_date")).agg(F.expr(count).alias("n")).withColumn("step", F.lit(step))
              for step, (rows, day, count) in zip(STEPS, counted)]
    return (reduce(DataFrame.unionByName, counts).groupBy("poll_date")
            .agg(*(F.expr(f"coalesce(sum(CASE WHEN step = '{step}' THEN n END), 0L) AS {step}") for step in STEPS))
            .where("snapshots > 0"))

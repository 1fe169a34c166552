"""Exact numbers of different aircraft over days, weeks and longer, from one summary per day.

An aircraft's address is a 24-bit number, so the aircraft of a day fit into bitmaps of 4 KB for
each 32,768 addresses.  Bitmaps of several days are merged without reading reports again, and an aircraft
seen on many of them counts once.  Text that is no address is kept as it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.operators.marts import within_radius
from aerolens.schemas import columns
from aerolens.streaming.tables import finish_replacements, read_table_or_empty, replace_partitions

SUMMARY = columns("ingested_date date, part bigint, seen binary, other string")
PERIODS = {"aircraft_1d": 1, "aircraft_7d": 7, "aircraft_28d": 28}


def fleet_summary(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The aircraft near the airport on every day: ``seen`` bitmaps by ``part`` of the address range, and ``other`` text."""
    near = within_radius(staged, cfg).select("ingested_date", "icao24").distinct().selectExpr(
        "ingested_date", "icao24", "CASE WHEN icao24 RLIKE '^[0-9a-f]{6}$' THEN CAST(conv(icao24, 16, 10) AS BIGINT) END AS address")
    numbered = near.where("address IS NOT NULL").groupBy("ingested_date", F.expr("bitmap_bucket_number(address)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(address)) AS seen"), F.expr("CAST(NULL AS STRING) AS other"))
    return numbered.unionByName(near.where("address IS NULL").selectExpr(
        "ingested_date", "CAST(NULL AS BIGINT) AS part", "CAST(NULL AS BINARY) AS seen", "icao24 AS other"))


def renew_fleet(staged: DataFrame, path: str, days: Sequence[dt.date] | None = None, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The summaries kept at ``path`` after staging changed on ``days`` (None: all are made anew)."""
    spark = staged.sparkSession
    finish_replacements(spark, path)
    if days is None:
        stored = read_table_or_empty(spark, path, SUMMARY).select("ingested_date").distinct()
        days = [r["ingested_date"] for r in stored.collect()]
    else:
        staged = staged.where(F.col("ingested_date").isin(list(days)))
    replace_partitions(fleet_summary(staged, cfg), path, ["ingested_date"], [(d,) for d in days])
    return read_table_or_empty(spark, path, SUMMARY).select(*SUMMARY.fieldNames())


def trailing_fleet(summary: DataFrame) -> DataFrame:
    """For every date from the first to the last: the different aircraft of the day, week and four weeks that end with it."""
    spark = summary.sparkSession
    present = summary.where("seen IS NOT NULL OR other IS NOT NULL")
    first, last = present.agg(F.min("ingested_date"), F.max("ingested_date")).first()
    if first is None:
        return spark.createDataFrame([], columns("day date, " + ", ".join(f"{name} bigint" for name in PERIODS)))
    reached = (present.selectExpr("*", f"explode(sequence(0, {max(PERIODS.values()) - 1})) AS back")
               .withColumn("day", F.expr("date_add(ingested_date, back)")).where(F.col("day") <= F.lit(last)))
    merged = reached.where("seen IS NOT NULL").groupBy("day", "part").agg(
        *(F.expr(f"bitmap_count(bitmap_or_agg(seen) FILTER (WHERE back < {days})) AS {name}") for name, days in PERIODS.items()))
    others = reached.where("other IS NOT NULL").groupBy("day", "other").agg(F.min("back").alias("back")).selectExpr(
        "day", *(f"CAST(back < {days} AS BIGINT) AS {name}" for name, days in PERIODS.items()))
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    empty = dates.selectExpr("day", *(f"0L AS {name}" for name in PERIODS))
    return merged.drop("part").unionByName(others).unionByName(empty).groupBy("day").agg(
        *(F.sum(name).alias(name) for name in PERIODS))

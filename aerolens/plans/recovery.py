"""Completing the raw table after an outage from what other stores still hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from aerolens.sources.lake import RAW_COLUMNS, append_raw_rows, read_raw

REPORT = ["icao24", "poll_timestamp"]


def missing_reports(raw: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """The different raw rows of every report that ``raw`` lacks, from the first of the ``sources`` that has it.

    A report is an aircraft at a poll; rows without either belong to none.  Returns ``source``, the raw
    columns and ``ingested_date``.  All steps work on rows dealt by report, so each store is shuffled once.
    """
    held = "icao24 != '' AND poll_timestamp IS NOT NULL"
    offered = reduce(DataFrame.unionByName, (
        rows.where(held).selectExpr(f"{rank} AS rank", f"'{name}' AS source", *RAW_COLUMNS, "to_date(ingested_at) AS ingested_date")
        for rank, (name, rows) in enumerate(sources.items())))
    lacking = offered.join(raw.where(held).select(*REPORT), REPORT, "left_anti")
    first = lacking.selectExpr("*", "min(rank) OVER (PARTITION BY icao24, poll_timestamp) AS first").where("rank = first")
    return first.select("source", *RAW_COLUMNS, "ingested_date").distinct()


def recover_missing_reports(raw_path: str, sources: dict[str, DataFrame], found_path: str) -> DataFrame:
    """Adds the missing reports to the raw table at ``raw_path`` under their ingest dates; returns the added rows.

    They are stored at ``found_path`` first, so that what is reported is what is added.  Existing files stay as they
    are, and a second run finds nothing to add.
    """
    spark = next(iter(sources.values())).sparkSession
    missing_reports(read_raw(spark, raw_path), sources).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    append_raw_rows(found.drop("source"), raw_path)
    return found

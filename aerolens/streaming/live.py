"""Minute-by-minute live refresh of the lake, the raw table and the marts.

Each micro-batch of the state topic is decoded, landed in the hour lake,
every day it touched is reloaded from the lake into the raw table, the staging
table and the marts are renewed for the days this changes, behind the quality gate.  Late rows are
never dropped: a row ingested for an old day reloads that day.

Each step can be repeated for a batch id: a batch lands in ``batch_id`` folders
of its own, which a second attempt overwrites, and reloads and refreshes replace whole
days.  One lock lets either a batch or the
clock's refresh of the live map write the marts, never both.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.operators import marts
from aerolens.operators.quality import Check, count_failures
from aerolens.operators.staging import stage_states
from aerolens.plans.build import new_version, report_checks, switch_marts, write_mart
from aerolens.plans.incremental import refresh_marts, refresh_staging
from aerolens.schemas import LAKE_SCHEMA, RAW_SCHEMA
from aerolens.sources.lake import normalize_for_load, read_raw, write_raw_days
from aerolens.streaming.drain import land_batch
from aerolens.streaming.tables import path_exists, remove_folder

LIVE_LAKE_SCHEMA = T.StructType(LAKE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

MART_WRITER = threading.Lock()
# Live maps that this process has published; readers may still be in the latest ones.
LIVE_MAPS: deque[str] = deque()
KEPT_MAPS = 10


@dataclass(frozen=True)
class LivePaths:
    lake: str
    raw: str
    marts: str
    quarantine: str
    work: str
    checkpoint: str


def reload_days(spark, days: Sequence[tuple[str, str, str]], paths: LivePaths) -> None:
    """Replace the raw partitions of the given lake days with their lake rows."""
    if not days:
        return
    lake = (spark.read.schema(LIVE_LAKE_SCHEMA).option("basePath", paths.lake)
            .option("pathGlobFilter", "*.parquet").parquet(f"{paths.lake}/year=*"))
    wanted = ", ".join(f"'{y}-{m}-{d}'" for y, m, d in days)
    rows = normalize_for_load(lake.where(f"concat_ws('-', year, month, day) IN ({wanted})"))
    write_raw_days(rows.where("ingested_at IS NOT NULL"), paths.raw)


def refresh_batch(batch: DataFrame, batch_id: int, paths: LivePaths, checks: Sequence[Check],
                  as_of: str | dt.datetime | None = None,
                  cfg: AirportConfig = DEFAULT_CONFIG) -> None:
    """Land, reload touched days, rebuild the marts behind the gate."""
    spark = batch.sparkSession
    days = land_batch(batch, batch_id, paths.lake, paths.quarantine)
    if not days:
        return
    reload_days(spark, days, paths)
    rebuild_marts(spark, paths, checks, [dt.date(int(y), int(m), int(d)) for y, m, d in days], as_of, cfg)


def rebuild_marts(spark, paths: LivePaths, checks: Sequence[Check], reloaded: Sequence[dt.date],
                  as_of: str | dt.datetime | None = None,
                  cfg: AirportConfig = DEFAULT_CONFIG) -> None:
    """Gated refresh of the marts after the ``reloaded`` days of the raw table gained rows.

    The staging table in the work folder and the day marts are renewed for the days that can
    change, the live map whole.  A failing check is reported (``check_report`` next to the marts) and
    leaves the previously published marts in place; the stream keeps running.
    """
    raw = read_raw(spark, paths.raw, added=T.StructType())
    staged, days = refresh_staging(spark, raw, f"{paths.work}/staging", reloaded, cfg)
    with MART_WRITER:
        failures, ready = refresh_marts(raw, staged, checks, paths.marts, reloaded, days, cfg)
        if ready:
            recent = staged.where(F.col("ingested_date") >= F.to_date(_seen_since(as_of, cfg)))
            failures |= publish_live_map(recent, paths, checks, as_of, cfg)
        report_checks(spark, checks, failures).coalesce(1).write.mode("overwrite").parquet(f"{paths.marts}/check_report")


def _seen_since(as_of: str | dt.datetime | None, cfg: AirportConfig):
    return marts.timestamp_literal(as_of) - F.expr(f"INTERVAL {int(cfg.active_window_minutes)} MINUTES")


def publish_live_map(staged: DataFrame, paths: LivePaths, checks: Sequence[Check], as_of: str | dt.datetime | None,
                     cfg: AirportConfig) -> dict[int, int]:
    """Publish the live map if it passes its checks; returns their violations."""
    spark, folder = staged.sparkSession, f"{new_version()}/active_aircraft"
    active = marts.active_aircraft(staged, as_of, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    failures = count_failures(active, [c for c in checks if c.relation == "active_aircraft"])
    if not any(failures.values()):
        write_mart("active_aircraft", active, f"{paths.marts}/{folder}")
        switch_marts(spark, paths.marts, {"active_aircraft": folder})
        LIVE_MAPS.append(f"{paths.marts}/{folder}")
        if len(LIVE_MAPS) > KEPT_MAPS:
            remove_folder(spark, LIVE_MAPS.popleft())
    active.unpersist()
    return failures


def start_live_refresh(stream: DataFrame, paths: LivePaths, checks: Sequence[Check],
                       as_of: str | dt.datetime | None = None,
                       cfg: AirportConfig = DEFAULT_CONFIG, available_now: bool = False,
                       processing_time: str = "1 minute"):
    """Start the refresh query: one micro-batch per minute, one at a time."""
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (stream.writeStream
            .foreachBatch(lambda df, bid: refresh_batch(df, bid, paths, checks, as_of, cfg))
            .option("checkpointLocation", paths.checkpoint)
            .trigger(**trigger).start())


def refresh_active_mart(spark, paths: LivePaths, checks: Sequence[Check],
                        as_of: str | dt.datetime | None = None,
                        cfg: AirportConfig = DEFAULT_CONFIG) -> bool:
    """Rebuild only the live-map mart from recent raw rows (clock tick without data).

    The live map ages with the clock, so it is refreshed even when no batch
    arrived.  It is published only when the last full build's raw and staging
    checks passed and its own checks pass; returns whether it was published.
    """
    if not path_exists(spark, f"{paths.marts}/check_report"):
        return False
    report = spark.read.parquet(f"{paths.marts}/check_report")
    upstream_ok = report.where(F.col("relation").isin("raw", "staging")
                               & (F.col("status") != "pass")).isEmpty()
    if not upstream_ok:
        return False
    raw = read_raw(spark, paths.raw).where(F.col("ingested_date") >= F.date_sub(F.to_date(_seen_since(as_of, cfg)), 1))
    raw = raw.select(*RAW_SCHEMA.fieldNames())
    recent = stage_states(raw, cfg, prefilter=marts.seen_since_sql(as_of, cfg))
    return not any(publish_live_map(recent, paths, checks, as_of, cfg).values())


def run_live(stream: DataFrame, paths: LivePaths, checks: Sequence[Check],
             cfg: AirportConfig = DEFAULT_CONFIG, interval_seconds: int = 60,
             ticks: int | None = None) -> None:
    """Run the live refresh: the stream every minute, plus a live-map refresh on
    every tick (driver-side timing only; all data work runs on the cluster).

    Raises the error of a stream that fails."""
    query = start_live_refresh(stream, paths, checks, None, cfg,
                               processing_time=f"{interval_seconds} seconds")
    n = 0
    try:
        while query.isActive and (ticks is None or n < ticks):
            time.sleep(interval_seconds)
            with MART_WRITER:
                refresh_active_mart(stream.sparkSession, paths, checks, None, cfg)
            n += 1
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()

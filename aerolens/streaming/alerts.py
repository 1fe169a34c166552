"""Alerts for emergencies that aircraft signal by transponder code, raised live from the topic.

Such codes are rare, so their reports go to a small table of their own, in folders of their
batch.  An alert is a run of reports without a long gap.  A batch raises the alerts that hold
none of the reports of earlier batches; repeating it after an interruption writes the same
folders again, so no alert is raised twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.functions import clean_callsign_sql, distance_km_sql, trim_text_sql, valid_position_sql
from aerolens.operators.flights import contact_runs
from aerolens.schemas import columns
from aerolens.streaming.state import raw_rows
from aerolens.streaming.tables import read_table_or_empty

# Unlawful interference, radio failure and general emergency.
EMERGENCY_CODES = ("7500", "7600", "7700")
REPORTS = columns("icao24 string, code string, poll_timestamp bigint, callsign string, distance_km double, batch_id bigint")


@dataclass(frozen=True)
class AlertPaths:
    reports: str
    raised: str
    checkpoint: str


def emergency_reports(raw: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The different reports with an emergency code; a position that is off the globe has no distance."""
    distance = distance_km_sql("latitude", "longitude", cfg.airport_lat, cfg.airport_lon, cfg.earth_radius_km)
    return raw.where("icao24 IS NOT NULL AND poll_timestamp IS NOT NULL").selectExpr(
        "icao24", f"{trim_text_sql('squawk')} AS code", "poll_timestamp", f"{clean_callsign_sql(trim_text_sql('callsign'))} AS callsign",
        f"CASE WHEN {valid_position_sql('latitude', 'longitude')} THEN {distance} END AS distance_km",
    ).where(F.col("code").isin(*EMERGENCY_CODES)).distinct()


def find_alerts(reports: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG, since_batch: int = 0) -> DataFrame:
    """One row per alert that has no report from before ``since_batch``; repeated reports count once."""
    runs = contact_runs(reports, {
        "reports": ("count(DISTINCT poll_timestamp)", "sum(reports)"),
        "callsigns": ("collect_set(callsign)", "array_sort(array_distinct(flatten(collect_list(callsigns))))"),
        "min_distance_km": ("min(distance_km)", "min(min_distance_km)"),
        "first_batch": ("min(batch_id)", "min(first_batch)"),
    }, cfg.active_window_minutes * 60, keys=("icao24", "code"))
    return runs.where(F.col("first_batch") >= since_batch).selectExpr(
        "icao24", "code", "timestamp_seconds(first_poll) AS alert_start", "timestamp_seconds(last_poll) AS alert_end",
        "reports", "callsigns", "min_distance_km")


def raise_alerts(batch: DataFrame, batch_id: int, paths: AlertPaths, cfg: AirportConfig = DEFAULT_CONFIG) -> None:
    """Keeps a batch's emergency reports and writes the alerts that begin with it to ``paths.raised``."""
    spark, folder = batch.sparkSession, f"batch_id={int(batch_id)}"
    emergency_reports(raw_rows(batch), cfg).coalesce(1).write.mode("overwrite").parquet(f"{paths.reports}/{folder}")
    reports = read_table_or_empty(spark, paths.reports, REPORTS).where(F.col("batch_id") <= batch_id)
    own = reports.where(F.col("batch_id") == batch_id)
    first, last = own.agg(F.min("poll_timestamp"), F.max("poll_timestamp")).first()
    if first is None:
        return
    # Reports of the same alert lie no further than its longest gap from one of this batch.
    gap = cfg.active_window_minutes * 60
    near = reports.where(F.col("poll_timestamp").between(first - gap, last + gap)).join(own.select("icao24", "code").distinct(), ["icao24", "code"], "left_semi")
    find_alerts(near, cfg, since_batch=batch_id).coalesce(1).write.mode("overwrite").parquet(f"{paths.raised}/{folder}")


def start_alerts(stream: DataFrame, paths: AlertPaths, cfg: AirportConfig = DEFAULT_CONFIG, available_now: bool = False,
                 processing_time: str = "10 seconds"):
    """Start the query that raises alerts batch by batch; a restart goes on after the last finished batch."""
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (stream.writeStream.foreachBatch(lambda batch, batch_id: raise_alerts(batch, batch_id, paths, cfg))
            .option("checkpointLocation", paths.checkpoint).trigger(**trigger).start())


def read_alerts(spark: SparkSession, paths: AlertPaths, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """All alerts as they stand now; late messages may have lengthened or joined them since they were raised."""
    return find_alerts(read_table_or_empty(spark, paths.reports, REPORTS), cfg)

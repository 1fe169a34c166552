"""Stream-fed marts kept current by merging each micro-batch into a store.

The store holds the deduplicated state vectors: for every ``(icao24,
poll_timestamp)`` its winning raw row (latest ingest, ties broken as in
staging), partitioned by ingest date and hour.  A micro-batch is merged by
reading only the stored rows of its own keys, choosing the new winners, and
rewriting only the hour partitions that changed.  Staging is a pure function
of the store, so each mart is refreshed only for the hours or days those
partitions cover: the hourly counts for the changed hours, the day marts
(country distribution, holds) for the changed days.

Merging is a ``max`` per key, so applying a batch twice gives the same store.
The partitions a batch changes are noted under its id before the store is
written, and a batch that runs again refreshes the marts for them too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.functions import hour_floor_sql
from aerolens.operators import marts, reports
from aerolens.operators.staging import (
    RAW_COLUMNS,
    RAW_TIE_ORDER,
    STAGED_TIE_ORDER,
    dedupe_polls,
    enrich,
    filter_valid,
    latest_per_key,
)
from aerolens.plans.incremental import polled_within
from aerolens.schemas import (
    columns,
    COUNTRY_DISTRIBUTION_SCHEMA,
    HOLDING_EVENTS_SCHEMA,
    RAW_SCHEMA,
)
from aerolens.sources.lake import to_raw_rows
from aerolens.sources.messages import classify_messages, decode_messages
from aerolens.sources.tables import spread
from aerolens.streaming.tables import finish_replacements, path_exists, read_table_or_empty, replace_partitions

STORE_PARTS = ["ingested_date", "ingest_hour"]
STORE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [
    T.StructField("ingested_date", T.DateType()), T.StructField("ingest_hour", T.IntegerType())])
HOURLY_COUNTS_SCHEMA = columns(
    "traffic_hour timestamp, unique_aircraft_count bigint, total_observations bigint, "
    "traffic_date date")
POSITIONS_SCHEMA = columns(
    "icao24 string, callsign string, origin_country string, latitude double, "
    "longitude double, baro_altitude double, on_ground boolean, velocity_knots double, "
    "altitude_band string, distance_km double, poll_timestamp bigint, last_seen_at timestamp, "
    "last_contact bigint, time_position bigint, velocity double, true_track double, "
    "vertical_rate double, geo_altitude double, squawk string, spi boolean, "
    "position_source bigint, bucket int")
METRIC_PARTIALS_SCHEMA = columns(
    "publish_hour timestamp, msg_key string, messages bigint, corrupt bigint, batch_id bigint")


@dataclass(frozen=True)
class StatePaths:
    """Folders of the stream-fed tables.

    ``store_parts`` is the store's partitioning: by ingest date and hour for
    live minute batches (a batch rewrites only the hours it touches), or by
    date alone for catch-up runs whose batches span many days (fewer, larger
    partitions and files).
    """

    store: str
    hourly_counts: str
    country_distribution: str
    holding_events: str
    positions: str
    metrics: str
    checkpoint: str
    store_parts: tuple[str, ...] = ("ingested_date", "ingest_hour")


def raw_rows(batch: DataFrame) -> DataFrame:
    """Decodable messages with a parseable ingest time, as raw-table rows."""
    rows = to_raw_rows(decode_messages(batch))
    return rows.where(F.col("ingested_at").isNotNull())


def _with_parts(df: DataFrame) -> DataFrame:
    return (df.withColumn("ingested_date", F.to_date("ingested_at"))
            .withColumn("ingest_hour", F.hour("ingested_at")))


def _key_match(left: DataFrame, keys: DataFrame):
    return ((left["icao24"] == keys["k_icao24"])
            & left["poll_timestamp"].eqNullSafe(keys["k_poll"]))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, STORE_SCHEMA)


def merge_into_store(spark: SparkSession, batch_raw: DataFrame, path: str,
                     store_parts: tuple[str, ...] = STORE_PARTS,
                     before_write: Callable[[list[tuple]], None] = lambda parts: None) -> list[tuple]:
    """Merge valid raw rows into the store; returns the partitions that changed.

    ``before_write`` is told these partitions before the store changes.  Only stored rows polled in
    the time span of the batch's own polls are searched for its keys.
    """
    parts_cols = list(store_parts)
    winners = _with_parts(dedupe_polls(filter_valid(batch_raw)))
    if not path_exists(spark, path):
        # First batch: nothing stored yet, the batch winners are the store.
        content = winners.select(*STORE_SCHEMA.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        before_write([tuple(r) for r in content.select(*parts_cols).distinct().collect()])
        written = replace_partitions(content, path, parts_cols, [])
        content.unpersist()
        return written
    finish_replacements(spark, path)
    winners = winners.persist(StorageLevel.MEMORY_AND_DISK)
    keys = winners.select(F.col("icao24").alias("k_icao24"),
                          F.col("poll_timestamp").alias("k_poll")).distinct()
    store = read_store(spark, path)
    store = polled_within(store, keys)
    old = store.join(keys, _key_match(store, keys), "left_semi").persist(
        StorageLevel.MEMORY_AND_DISK)
    merged = _with_parts(latest_per_key(old.select(*RAW_COLUMNS)
                                        .unionByName(winners.select(*RAW_COLUMNS)),
                                        ["icao24", "poll_timestamp"], RAW_TIE_ORDER))
    parts = sorted({tuple(r) for r in old.select(*parts_cols).distinct().collect()}
                   | {tuple(r) for r in winners.select(*parts_cols).distinct().collect()})
    full = read_store(spark, path)
    kept = _in_parts(full, spark, parts_cols, parts).join(keys, _key_match(full, keys),
                                                          "left_anti")
    before_write(parts)
    changed = replace_partitions(kept.unionByName(merged).select(*STORE_SCHEMA.fieldNames()), path, parts_cols, parts)
    old.unpersist()
    winners.unpersist()
    return changed


def _in_parts(store: DataFrame, spark: SparkSession, parts_cols: list[str],
              parts: list[tuple]) -> DataFrame:
    """Rows of the listed partitions: a partition filter on the dates, then (for
    hour partitions) a semi-join with the list of partitions."""
    days = sorted({p[0] for p in parts})
    pruned = store.where(F.col("ingested_date").isin(days))
    if parts_cols == ["ingested_date"]:
        return pruned
    wanted = spark.createDataFrame(parts, "p_date date, p_hour int")
    return pruned.join(wanted, (pruned["ingested_date"] == wanted["p_date"])
                       & (pruned["ingest_hour"] == wanted["p_hour"]), "left_semi")


def staged_for_days(spark: SparkSession, path: str, days: list[dt.date],
                    cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staging rows of the given ingest days, straight from the store (pruned scan)."""
    store = read_store(spark, path).where(F.col("ingested_date").isin(days))
    return enrich(store.select(*RAW_COLUMNS), cfg)


def refresh_hourly_counts(spark: SparkSession, paths: StatePaths,
                          parts: list[tuple], cfg: AirportConfig) -> None:
    days = sorted({p[0] for p in parts})
    staged = staged_for_days(spark, paths.store, days, cfg)
    near = marts.within_radius(staged, cfg).selectExpr(
        "icao24", hour_floor_sql("ingested_at") + " AS traffic_hour")
    counts = (near.groupBy("traffic_hour")
              .agg(F.expr("count(DISTINCT icao24) AS unique_aircraft_count"),
                   F.expr("count(1) AS total_observations"))
              .selectExpr("*", "to_date(traffic_hour) AS traffic_date")
              .persist(StorageLevel.MEMORY_AND_DISK))
    replace_partitions(counts, paths.hourly_counts, ["traffic_date"], [(d,) for d in days])
    counts.unpersist()


def refresh_day_mart(spark: SparkSession, name: str, path: str, store: str,
                     days: list[dt.date], cfg: AirportConfig) -> None:
    staged = staged_for_days(spark, store, days, cfg)
    mart = (marts.country_distribution(staged, cfg) if name == "country_distribution"
            else marts.holding_events(staged, cfg)).persist(StorageLevel.MEMORY_AND_DISK)
    replace_partitions(mart, path, ["ingested_date"], [(d,) for d in days])
    mart.unpersist()


def upsert_positions(spark: SparkSession, batch_raw: DataFrame, path: str,
                     buckets: int = 64, cfg: AirportConfig = DEFAULT_CONFIG) -> None:
    """Merge each aircraft's latest valid report of a batch into the positions table.

    The table is partitioned by a hash bucket of ``icao24``; only buckets of
    aircraft in the batch are rewritten, and a stored row is replaced only by
    a later one (``max`` over the staging tie order), so replays change nothing.
    """
    staged = enrich(dedupe_polls(filter_valid(batch_raw)), cfg)
    latest = reports.last_known_positions(staged)
    extra = latest_per_key(staged, ["icao24"], STAGED_TIE_ORDER).select(
        "icao24", "last_contact", "time_position", "velocity", "true_track", "vertical_rate",
        "geo_altitude", "squawk", "spi", "position_source")
    fresh = (latest.join(extra, "icao24")
             .withColumn("bucket", F.pmod(F.xxhash64("icao24"), F.lit(buckets)).cast("int")))
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
    if not touched:
        fresh.unpersist()
        return
    finish_replacements(spark, path)
    current = read_table_or_empty(spark, path, POSITIONS_SCHEMA).where(F.col("bucket").isin(touched))
    both = current.unionByName(fresh.select(*POSITIONS_SCHEMA.fieldNames()))
    order = ["last_seen_at", "last_contact", "icao24", "callsign", "origin_country",
             "time_position", "longitude", "latitude", "baro_altitude", "on_ground", "velocity",
             "true_track", "vertical_rate", "geo_altitude", "squawk", "spi", "position_source",
             "poll_timestamp"]
    replace_partitions(latest_per_key(both, ["icao24"], order), path, ["bucket"], [(b,) for b in touched])
    fresh.unpersist()


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """The positions table in the columns of the last-known-positions report."""
    return read_table_or_empty(spark, path, POSITIONS_SCHEMA).select(
        "icao24", "callsign", "origin_country", "latitude", "longitude", "baro_altitude",
        "on_ground", "velocity_knots", "altitude_band", "distance_km", "poll_timestamp",
        "last_seen_at")


def record_metric_partials(batch: DataFrame, batch_id: int, path: str) -> None:
    """Per publish hour and key counters of one batch, stored under its batch id."""
    c = classify_messages(batch, "msg_value").selectExpr(
        "date_trunc('HOUR', published_at) AS publish_hour", "CAST(msg_key AS STRING) AS msg_key",
        "__reason")
    partial = (c.groupBy("publish_hour", "msg_key")
               .agg(F.expr("count(1) AS messages"), F.expr("count_if(__reason IS NOT NULL) AS corrupt"))
               .selectExpr("*", f"CAST({int(batch_id)} AS BIGINT) AS batch_id"))
    (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Topic counters per publish hour from the stored per-batch partials."""
    p = read_table_or_empty(spark, path, METRIC_PARTIALS_SCHEMA)
    return p.groupBy("publish_hour").agg(
        F.expr("CAST(sum(messages) AS BIGINT) AS messages"),
        F.expr("CAST(sum(corrupt) AS BIGINT) AS corrupt"),
        F.expr("CAST(sum(CASE WHEN msg_key = 'unknown' THEN messages ELSE 0 END) AS BIGINT) "
               "AS unknown_keys"),
        F.expr("count(DISTINCT CASE WHEN msg_key != 'unknown' THEN msg_key END) AS distinct_keys"))


MARTS = ("hourly_counts", "country_distribution", "holding_events", "positions", "metrics")


def process_batch(batch: DataFrame, batch_id: int, paths: StatePaths,
                  outputs: tuple[str, ...] = MARTS, cfg: AirportConfig = DEFAULT_CONFIG) -> None:
    """Apply one micro-batch to the store and the requested outputs."""
    spark = batch.sparkSession
    # The micro-batch is replayable from the source; persisting it only avoids
    # decoding it once per output.
    batch = spread(batch).persist(StorageLevel.MEMORY_AND_DISK)
    if "metrics" in outputs:
        record_metric_partials(batch, batch_id, paths.metrics)
    rows = raw_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
    if "positions" in outputs:
        upsert_positions(spark, rows, paths.positions, cfg=cfg)
    needs_store = {"hourly_counts", "country_distribution", "holding_events", "active"}
    if not needs_store.intersection(outputs):
        rows.unpersist()
        batch.unpersist()
        return
    # A batch that failed between the merge and the marts is run again.  By then the store no longer
    # shows which partitions a row left, so they are noted under the batch id first.
    note = f"{paths.store}_changes/batch-{int(batch_id)}"
    schema = T.StructType([f for f in STORE_SCHEMA.fields if f.name in paths.store_parts])
    noted = {tuple(r) for r in read_table_or_empty(spark, note, schema).collect()}

    def keep_note(parts: list[tuple]) -> None:
        spark.createDataFrame(sorted(noted.union(parts)), schema).coalesce(1).write.mode("overwrite").parquet(note)

    parts = sorted(noted.union(merge_into_store(spark, rows, paths.store, paths.store_parts, keep_note)))
    if not parts:
        rows.unpersist()
        batch.unpersist()
        return
    days = sorted({p[0] for p in parts})
    if "hourly_counts" in outputs:
        refresh_hourly_counts(spark, paths, parts, cfg)
    if "country_distribution" in outputs:
        refresh_day_mart(spark, "country_distribution", paths.country_distribution, paths.store,
                         days, cfg)
    if "holding_events" in outputs:
        refresh_day_mart(spark, "holding_events", paths.holding_events, paths.store, days, cfg)
    rows.unpersist()
    batch.unpersist()


def start_state_stream(stream: DataFrame, paths: StatePaths, outputs: tuple[str, ...] = MARTS,
                       cfg: AirportConfig = DEFAULT_CONFIG, available_now: bool = False,
                       processing_time: str = "1 minute"):
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (stream.writeStream
            .foreachBatch(lambda df, bid: process_batch(df, bid, paths, outputs, cfg))
            .option("checkpointLocation", paths.checkpoint).trigger(**trigger).start())


def active_from_store(spark: SparkSession, store: str, as_of: str | dt.datetime | None,
                      cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The live map from the store: only partitions from the active window on are read."""
    start = marts.timestamp_literal(as_of) - F.expr(
        f"INTERVAL {int(cfg.active_window_minutes)} MINUTES")
    recent = read_store(spark, store).where((F.col("ingested_date") >= F.to_date(start))
                                            & (F.col("ingested_at") >= start))
    return marts.active_aircraft(enrich(recent.select(*RAW_COLUMNS), cfg), as_of, cfg)


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, HOURLY_COUNTS_SCHEMA).select(
        "traffic_hour", "unique_aircraft_count", "total_observations")


def read_day_mart(spark: SparkSession, name: str, path: str) -> DataFrame:
    schema = COUNTRY_DISTRIBUTION_SCHEMA if name == "country_distribution" else HOLDING_EVENTS_SCHEMA
    return read_table_or_empty(spark, path, schema).select(*schema.fieldNames())


__all__ = ["StatePaths", "start_state_stream", "process_batch", "merge_into_store",
           "active_from_store", "read_hourly_counts", "read_day_mart", "read_positions",
           "read_metrics"]

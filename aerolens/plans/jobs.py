"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the tables it needs from ``tables_dir`` (Parquet files named
after the tables), applies the library's operators and returns the result as a
lazy DataFrame.  Jobs that write (lake landing, loads, builds, streams) put
their files in a fresh folder below the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.config import DEFAULT_CONFIG
from aerolens.operators import fleet, flights, forecast, marts, quality, reports
from aerolens.operators.staging import stage_states as _stage
from aerolens.plans import build, incremental, loads, recovery, replay
from aerolens.schemas import LAKE_SCHEMA, RAW_PARTITIONED_SCHEMA, RAW_SCHEMA
from aerolens.session import new_run_dir, use_utc
from aerolens.sources import lake, messages, publish, snapshots
from aerolens.sources.tables import read_table, spread, table_path
from aerolens.streaming import alerts, drain, live, state, topic

# Reference time of the live-map jobs: the end of the recorded span.
SPAN_END = "2025-04-28 00:00:00"
# First hour mark of the live-map replay (one hour after the span starts).
REPLAY_START = "2025-03-03 01:00:00"
# The week that is forecast, and the start of the history before it.
FORECAST_START = dt.datetime(2025, 4, 21)
HISTORY_START = dt.datetime(2025, 3, 3)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "raw_states")


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage(_raw(spark, tables_dir), DEFAULT_CONFIG)


def stage_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, deduplicated and enriched state vectors (one row per aircraft and poll)."""
    return _staged(spark, tables_dir)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic mart near the airport."""
    return marts.hourly_traffic(_staged(spark, tables_dir), DEFAULT_CONFIG)


def country_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily origin-country mart near the airport."""
    return marts.country_distribution(_staged(spark, tables_dir), DEFAULT_CONFIG)


def holding_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred daily holding events near the airport."""
    return marts.holding_events(_staged(spark, tables_dir), DEFAULT_CONFIG)


def active_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live map at the end of the span.

    The recency filter is applied to raw rows before deduplication (the latest
    row of a key passes whenever any row does), so only recent data is shuffled.
    """
    raw = _raw(spark, tables_dir)
    recent = _stage(raw, DEFAULT_CONFIG, prefilter=marts.seen_since_sql(SPAN_END, DEFAULT_CONFIG))
    return marts.active_aircraft(recent, SPAN_END, DEFAULT_CONFIG)


def _holds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.holding_events(_staged(spark, tables_dir), DEFAULT_CONFIG)


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.hourly_traffic(_staged(spark, tables_dir), DEFAULT_CONFIG)


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per day: aircraft, observations, countries, holds and busiest hour."""
    staged = _staged(spark, tables_dir)
    return reports.daily_traffic_summary(staged, marts.holding_events(staged, DEFAULT_CONFIG),
                                         DEFAULT_CONFIG)


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical aircraft counts per weekday and hour."""
    return reports.weekday_hour_profile(_hourly(spark, tables_dir))


def hourly_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations and aircraft per hour and altitude band."""
    return reports.hourly_band_counts(_staged(spark, tables_dir), DEFAULT_CONFIG)


def traffic_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic by peak period."""
    return reports.traffic_period_summary(_staged(spark, tables_dir), DEFAULT_CONFIG)


def holding_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily holds by class."""
    return reports.holding_daily_summary(_holds(spark, tables_dir))


def hourly_holding_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holds started per traffic hour against aircraft present."""
    staged = _staged(spark, tables_dir)
    return reports.hourly_holding_pressure(marts.hourly_traffic(staged, DEFAULT_CONFIG),
                                           marts.holding_events(staged, DEFAULT_CONFIG))


def holding_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each country's daily aircraft that held."""
    staged = _staged(spark, tables_dir)
    return reports.holding_share_by_country(marts.country_distribution(staged, DEFAULT_CONFIG),
                                            marts.holding_events(staged, DEFAULT_CONFIG))


def aircraft_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft and day activity at any distance."""
    return reports.aircraft_daily_activity(_staged(spark, tables_dir))


def top_aircraft_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most observed aircraft per day near the airport."""
    return reports.top_aircraft_daily(_staged(spark, tables_dir), 10, DEFAULT_CONFIG)


def last_known_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest report of every aircraft ever seen."""
    return reports.last_known_positions(_staged(spark, tables_dir))


def new_aircraft_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft seen for the first time per day."""
    return reports.new_aircraft_daily(_staged(spark, tables_dir))


def rejected_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows rejected by validation per ingest day."""
    return reports.rejected_rows_report(_raw(spark, tables_dir))


def duplicate_poll_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered rows and repeated aircraft-poll keys per ingest day."""
    return reports.duplicate_poll_report(_raw(spark, tables_dir))


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll-to-ingest delay per ingest day."""
    return reports.ingest_lag_report(_raw(spark, tables_dir))


def active_count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and airborne aircraft at every hour mark of the span."""
    return reports.active_count_by_hour(_staged(spark, tables_dir), REPLAY_START, SPAN_END,
                                        DEFAULT_CONFIG)


def active_holding_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active aircraft at the end of the span that are holding."""
    return reports.active_holding_aircraft(active_aircraft(spark, tables_dir), DEFAULT_CONFIG)


def staged_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feet, peak-hour flag and three-place distance per staged row."""
    return reports.staged_units(_staged(spark, tables_dir), DEFAULT_CONFIG)


def weekly_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of distinct aircraft by origin country."""
    return reports.weekly_country_share(_staged(spark, tables_dir), DEFAULT_CONFIG)


def hourly_country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly aircraft and observations per origin country."""
    return reports.hourly_country_traffic(_staged(spark, tables_dir), DEFAULT_CONFIG)


def aircraft_holding_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold days, holds and minutes per aircraft over the whole period."""
    return reports.aircraft_holding_history(_holds(spark, tables_dir))


def approx_hourly_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based hourly distinct aircraft."""
    return reports.approx_hourly_aircraft(_staged(spark, tables_dir), 0.01, DEFAULT_CONFIG)


def approx_daily_country_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based daily distinct aircraft per country."""
    return reports.approx_daily_country_aircraft(_staged(spark, tables_dir), 0.01, DEFAULT_CONFIG)


def approx_altitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based hourly altitude median and 90th percentile."""
    return reports.approx_altitude_quantiles(_staged(spark, tables_dir), 10000, DEFAULT_CONFIG)


# ---------------------------------------------------------------- sources

def decode_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed state row per vector of the stored poll responses."""
    use_utc(spark)
    return snapshots.decode_snapshots(spread(read_table(spark, tables_dir, "state_snapshots")))


def preview_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server time, vector count and first three aircraft of each stored response."""
    use_utc(spark)
    return snapshots.preview_snapshots(read_table(spark, tables_dir, "state_snapshots"), 3)


def poll_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the in-box vectors of stored responses as keyed messages, then read them back.

    The messages go to a file sink in the run folder (the Kafka sink takes the
    same ``key``/``value`` columns); unparseable payloads are quarantined next
    to it.  The result is the published messages decoded again.
    """
    use_utc(spark)
    run = new_run_dir(spark, "poll_to_messages")
    stored = spread(read_table(spark, tables_dir, "state_snapshots"))
    published = publish.publish_snapshots(stored, f"{run}/topic", f"{run}/quarantine",
                                          DEFAULT_CONFIG)
    return published


def bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the state topic that cannot be decoded, with the reason."""
    use_utc(spark)
    return messages.bad_messages(spread(read_table(spark, tables_dir, "state_messages")))


def message_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages published more than once."""
    use_utc(spark)
    return messages.message_replays(read_table(spark, tables_dir, "state_messages"))


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish hour counters of the state topic."""
    use_utc(spark)
    return messages.ingest_metrics(spread(read_table(spark, tables_dir, "state_messages")))


def misfiled_lake_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows stored under another hour than their own ingest hour."""
    use_utc(spark)
    return lake.misfiled_lake_rows(read_table(spark, tables_dir, "lake_states"))


# Day reloaded by the single-day load and the incremental refreshes.
RELOAD_DAY = dt.date(2025, 3, 17)
# Backfill range, inclusive.
BACKFILL_START = dt.date(2025, 3, 3)
BACKFILL_END = dt.date(2025, 4, 29)
# The week whose reload ``backfill_impact`` examines.
IMPACT_START = dt.date(2025, 4, 14)
IMPACT_END = dt.date(2025, 4, 20)
# The emitter category, a field that messages gained, and the first day it is loaded for.
CATEGORY = T.StructType([T.StructField("category", T.LongType())])
CATEGORY_START = dt.date(2025, 3, 31)


def load_lake_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one day of lake folders into a raw table and return that day's partition."""
    use_utc(spark)
    run = new_run_dir(spark, "load_lake_day")
    raw_path = f"{run}/raw"
    result = lake.load_day(read_table(spark, tables_dir, "lake_states"), RELOAD_DAY, raw_path,
                           f"{run}/quarantine")
    if result.status == "skipped_no_files":
        return spark.createDataFrame([], RAW_PARTITIONED_SCHEMA)
    return (lake.read_raw(spark, raw_path).where(F.col("ingested_date") == F.lit(RELOAD_DAY))
            .select(*RAW_PARTITIONED_SCHEMA.fieldNames()))


def backfill_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload a range of lake days into a raw table, then run the gated build once."""
    use_utc(spark)
    run = new_run_dir(spark, "backfill_days")
    raw_path = f"{run}/raw"
    status = loads.backfill_days(read_table(spark, tables_dir, "lake_states"), raw_path,
                                 BACKFILL_START, BACKFILL_END, f"{run}/quarantine")
    status = status.persist()
    if status.where(F.col("status") == "loaded").limit(1).count():
        checks = quality.declared_checks(read_table(spark, tables_dir, "declared_checks"))
        build.publish_clean(lake.read_raw(spark, raw_path), checks, run, SPAN_END, DEFAULT_CONFIG)
    return status


def backfill_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a reload of a range of lake days changes in the published marts, per mart and date.

    The new marts are a version beside the old ones, which stay whole; pointing readers to
    the old folders again undoes the reload.
    """
    raw = _raw(spark, tables_dir)
    run = new_run_dir(spark, "backfill_impact")
    raw_path, published = f"{run}/raw", f"{run}/marts"
    checks = quality.declared_checks(read_table(spark, tables_dir, "declared_checks"))
    lake.init_raw_table(raw, raw_path)
    build.publish_clean(lake.read_raw(spark, raw_path), checks, f"{run}/before", SPAN_END, DEFAULT_CONFIG, published)
    before = {name: build.mart_path(spark, f"{published}/{name}") for name in build.MART_KEYS}
    loads.backfill_days(read_table(spark, tables_dir, "lake_states"), raw_path, IMPACT_START, IMPACT_END, f"{run}/quarantine")
    build.publish_clean(lake.read_raw(spark, raw_path), checks, f"{run}/after", SPAN_END, DEFAULT_CONFIG, published)
    changes = [build.mart_changes(name, build.read_mart(spark, name, before[name]), build.read_mart(spark, name, f"{published}/{name}"))
               for name in build.MART_KEYS]
    return reduce(DataFrame.unionByName, changes)


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly publish of the marts without the raw rows that break a check; lists the rows published per day."""
    run = new_run_dir(spark, "publish_marts")
    checks = quality.declared_checks(read_table(spark, tables_dir, "declared_checks"))
    build.publish_clean(_raw(spark, tables_dir), checks, run, SPAN_END, DEFAULT_CONFIG)
    listed = spark.read.parquet(f"{run}/set_aside").selectExpr("'quarantine' AS relation", "to_date(ingested_at) AS ingested_date")
    for name in build.MART_NAMES:
        day = build.MART_LAYOUT[name][0] or "CAST(NULL AS DATE)"
        listed = listed.unionByName(build.read_mart(spark, name, f"{run}/marts/{name}").selectExpr(
            f"'{name}' AS relation", f"{day} AS ingested_date"))
    return listed.groupBy("relation", "ingested_date").agg(F.count(F.lit(1)).alias("rows"))


def repair_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the lake with every row under its own ingest hour and few files per hour.

    The new lake is complete before it is read; the old one stays untouched.
    """
    use_utc(spark)
    path = f"{new_run_dir(spark, 'repair_lake')}/lake"
    rows = lake.refile(read_table(spark, tables_dir, "lake_states"))
    lake.write_lake(rows, path)
    return lake.read_lake(spark, path, T.StructType([f for f in rows.schema.fields if f.name not in LAKE_SCHEMA.fieldNames()]))


def load_new_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after days whose messages carry the emitter category were loaded into it.

    Earlier days keep their rows; the new column is NULL there.
    """
    raw = _raw(spark, tables_dir)
    run = new_run_dir(spark, "load_new_field")
    lake.init_raw_table(raw, f"{run}/raw")
    landed = messages.decode_messages(spread(read_table(spark, tables_dir, "state_messages")), added=CATEGORY)
    lake.write_lake(lake.lake_partitions(landed), f"{run}/lake")
    days = lake.read_lake(spark, f"{run}/lake", CATEGORY).where(f"{lake.FOLDER_DATE_SQL} >= DATE'{CATEGORY_START}'")
    lake.load_days(days, f"{run}/raw", f"{run}/quarantine")
    return lake.read_raw(spark, f"{run}/raw", CATEGORY)


def replay_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rebuilt from the stored poll responses, with the row counts of every step per day."""
    use_utc(spark)
    checks = quality.declared_checks(read_table(spark, tables_dir, "declared_checks"))
    return replay.replay_snapshots(spread(read_table(spark, tables_dir, "state_snapshots")), checks,
                                   new_run_dir(spark, "replay_snapshots"), SPAN_END, DEFAULT_CONFIG)


def recover_missing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds to the raw table what only the lake, the topic or the stored poll responses still hold, then publishes the marts."""
    raw = _raw(spark, tables_dir)
    run = new_run_dir(spark, "recover_missing_reports")
    lake.init_raw_table(raw, f"{run}/raw")
    responses = publish.snapshot_messages(spread(read_table(spark, tables_dir, "state_snapshots")), DEFAULT_CONFIG, replay.POLL_TIME)
    decoded = {"lake": read_table(spark, tables_dir, "lake_states"),
               "topic": messages.decode_messages(spread(read_table(spark, tables_dir, "state_messages"))),
               "responses": messages.decode_messages(responses, "value")}
    sources = {name: lake.to_raw_rows(rows).where("ingested_at IS NOT NULL") for name, rows in decoded.items()}
    found = recovery.recover_missing_reports(f"{run}/raw", sources, f"{run}/found")
    checks = quality.declared_checks(read_table(spark, tables_dir, "declared_checks"))
    build.publish_clean(lake.read_raw(spark, f"{run}/raw"), checks, run, SPAN_END, DEFAULT_CONFIG)
    return found


def flight_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aircraft's flights, split at gaps in contact, with the hold of each."""
    return flights.flight_segments(_staged(spark, tables_dir), DEFAULT_CONFIG)


def trailing_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different aircraft near the airport in the day, week and four weeks up to every date, from stored day summaries."""
    path = f"{new_run_dir(spark, 'trailing_fleet')}/summaries"
    return fleet.trailing_fleet(fleet.renew_fleet(_staged(spark, tables_dir), path))


def arrival_departure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and departures per hour near the airport."""
    return flights.arrival_departure_counts(_staged(spark, tables_dir), DEFAULT_CONFIG)


def holding_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many aircraft held at the same time on each day."""
    return flights.holding_stack(flight_segments(spark, tables_dir))


def traffic_density_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, aircraft and flights per small map cell and altitude band."""
    return flights.traffic_density_map(_staged(spark, tables_dir))


def traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A week's hourly aircraft counts forecast from the weeks before, beside their plain mean and what came."""
    raw, weeks = _raw(spark, tables_dir), (FORECAST_START - HISTORY_START).days // 7
    path = f"{new_run_dir(spark, 'traffic_forecast')}/model"
    known = raw.where(F.col("ingested_at") < marts.timestamp_literal(FORECAST_START))
    history = forecast.hourly_counts(_stage(known, DEFAULT_CONFIG), HISTORY_START, weeks).persist()
    forecast.train_forecast(history, weeks, path)
    came = forecast.hourly_counts(_stage(raw, DEFAULT_CONFIG), FORECAST_START, 1)
    return came.join(forecast.forecast_week(history, weeks, path), "slot").selectExpr(
        "traffic_hour", "aircraft AS actual_aircraft", "baseline_aircraft", "predicted_aircraft")


def close_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of airborne aircraft that came closer than the usual separation minima."""
    return flights.close_encounters(_staged(spark, tables_dir))


# ---------------------------------------------------------------- quality

def checked_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-gated build of staging and the marts; returns the check report.

    Marts that pass are published under the run folder; the report lists
    skipped checks downstream of a failure.
    """
    raw = _raw(spark, tables_dir)
    run = new_run_dir(spark, "checked_build")
    checks = quality.declared_checks(read_table(spark, tables_dir, "declared_checks"))
    return build.run_build(raw, checks, f"{run}/work", SPAN_END, DEFAULT_CONFIG, gate=True,
                           publish_dir=f"{run}/marts").report


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared check on every relation, without gating."""
    raw = _raw(spark, tables_dir)
    run = new_run_dir(spark, "quality_report")
    checks = quality.declared_checks(read_table(spark, tables_dir, "declared_checks"))
    return build.run_build(raw, checks, f"{run}/work", SPAN_END, DEFAULT_CONFIG,
                           gate=False).report


# ---------------------------------------------------------------- streaming

def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return topic.table_topic_stream(spark, table_path(tables_dir, "state_messages"))


def drain_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the state topic into hour lake folders and read the lake back."""
    run = new_run_dir(spark, "drain_to_lake")
    paths = drain.DrainPaths(f"{run}/lake", f"{run}/quarantine", f"{run}/checkpoints")
    drain.drain_to_lake(_topic(spark, tables_dir), paths)
    return lake.read_lake(spark, paths.lake)


def drain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the state topic and account for every message per topic partition."""
    run = new_run_dir(spark, "drain_report")
    paths = drain.DrainPaths(f"{run}/lake", f"{run}/quarantine", f"{run}/checkpoints")
    drain.drain_to_lake(_topic(spark, tables_dir), paths)
    return drain.drain_report(spark, paths)


def live_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live refresh over the whole topic and return the final raw table."""
    stream = _topic(spark, tables_dir)
    run = new_run_dir(spark, "live_refresh")
    paths = live.LivePaths(f"{run}/lake", f"{run}/raw", f"{run}/marts", f"{run}/quarantine",
                           f"{run}/work", f"{run}/checkpoint")
    checks = quality.declared_checks(read_table(spark, tables_dir, "declared_checks"))
    q = live.start_live_refresh(stream, paths, checks, SPAN_END, DEFAULT_CONFIG,
                                available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return (lake.read_raw(spark, paths.raw)
            .select(*RAW_PARTITIONED_SCHEMA.fieldNames()))


def emergency_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for emergencies signalled by transponder code, raised batch by batch from the topic."""
    stream = _topic(spark, tables_dir)
    run = new_run_dir(spark, "emergency_alerts")
    paths = alerts.AlertPaths(f"{run}/reports", f"{run}/raised", f"{run}/checkpoint")
    q = alerts.start_alerts(stream, paths, DEFAULT_CONFIG, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return alerts.read_alerts(spark, paths)


def _state_run(spark: SparkSession, tables_dir: str, name: str, outputs: tuple[str, ...]):
    stream = _topic(spark, tables_dir)
    run = new_run_dir(spark, name)
    # The whole topic is caught up in one run, so the store is partitioned by day.
    paths = state.StatePaths(f"{run}/store", f"{run}/hourly_counts",
                             f"{run}/country_distribution", f"{run}/holding_events",
                             f"{run}/positions", f"{run}/metrics", f"{run}/checkpoint",
                             store_parts=("ingested_date",))
    q = state.start_state_stream(stream, paths, outputs, DEFAULT_CONFIG, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return paths


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly aircraft and observation counts kept current from the state topic."""
    paths = _state_run(spark, tables_dir, "stream_hourly_counts", ("hourly_counts",))
    return state.read_hourly_counts(spark, paths.hourly_counts)


def stream_active_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live map at the end of the span, fed by the state topic."""
    paths = _state_run(spark, tables_dir, "stream_active_aircraft", ("active",))
    return state.active_from_store(spark, paths.store, SPAN_END, DEFAULT_CONFIG)


def stream_holding_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding events kept current from the state topic."""
    paths = _state_run(spark, tables_dir, "stream_holding_events", ("holding_events",))
    return state.read_day_mart(spark, "holding_events", paths.holding_events)


def stream_country_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily country distribution kept current from the state topic."""
    paths = _state_run(spark, tables_dir, "stream_country_distribution",
                       ("country_distribution",))
    return state.read_day_mart(spark, "country_distribution", paths.country_distribution)


def upsert_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid report per aircraft, merged batch by batch from the state topic."""
    paths = _state_run(spark, tables_dir, "upsert_latest_positions", ("positions",))
    return state.read_positions(spark, paths.positions)


def stream_ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish hour topic counters kept current from the stream."""
    paths = _state_run(spark, tables_dir, "stream_ingest_metrics", ("metrics",))
    return state.read_metrics(spark, paths.metrics)


# ---------------------------------------------------------------- incremental refresh

def _reload_setup(spark: SparkSession, tables_dir: str, name: str, mart: str):
    """A raw table from raw_states, its full mart, then one day reloaded from the lake.

    Returns the paths and the keys of the replaced and the reloaded rows.
    """
    raw = _raw(spark, tables_dir)
    run = new_run_dir(spark, name)
    raw_path, mart_path = f"{run}/raw", f"{run}/{mart}"
    lake.init_raw_table(raw, raw_path)
    table = lake.read_raw(spark, raw_path)
    staged = _stage(table.select(*RAW_SCHEMA.fieldNames()), DEFAULT_CONFIG)
    build.write_mart(mart, build.build_mart(mart, staged, SPAN_END, DEFAULT_CONFIG), mart_path)
    old_keys = incremental.keys_of_days(table, [RELOAD_DAY]).checkpoint(eager=True)
    lake.load_day(read_table(spark, tables_dir, "lake_states"), RELOAD_DAY, raw_path,
                  f"{run}/quarantine")
    new_keys = incremental.keys_of_days(lake.read_raw(spark, raw_path), [RELOAD_DAY])
    return raw_path, mart_path, old_keys.unionByName(new_keys).distinct()


def incremental_holding_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding mart after a one-day reload, refreshed only where it changed."""
    raw_path, mart_path, keys = _reload_setup(spark, tables_dir, "incremental_holding_refresh",
                                              "holding_events")
    incremental.refresh_holding_mart(spark, raw_path, mart_path, keys, [RELOAD_DAY],
                                     DEFAULT_CONFIG)
    return build.read_mart(spark, "holding_events", mart_path)


def incremental_hourly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mart after a one-day reload, refreshed only where it changed."""
    raw_path, mart_path, keys = _reload_setup(spark, tables_dir, "incremental_hourly_refresh",
                                              "hourly_traffic")
    incremental.refresh_hourly_mart(spark, raw_path, mart_path, keys, [RELOAD_DAY],
                                    DEFAULT_CONFIG)
    return build.read_mart(spark, "hourly_traffic", mart_path)

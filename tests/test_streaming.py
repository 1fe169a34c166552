"""Streams over a topic split into several files equal batch runs; restarts add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerolens.operators import marts, reports
from aerolens.operators.staging import stage_states
from aerolens.sources.lake import read_lake, to_raw_rows
from aerolens.sources.messages import decode_messages, ingest_metrics
from aerolens.sources.tables import read_table
from aerolens.streaming import drain, live, state
from aerolens.streaming.topic import file_topic_stream
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def topic_dir(spark, odd):
    """The odd message table split into four files by offset, read one file per batch."""
    msgs = read_table(spark, odd, "state_messages")
    out = tempfile.mkdtemp(prefix="topic-")
    for i in range(4):
        part = msgs.where((F.col("msg_offset") % 4) == i)
        part.coalesce(1).write.parquet(f"{out}/part{i}")
        src = [f for f in os.listdir(f"{out}/part{i}") if f.endswith(".parquet")][0]
        os.link(f"{out}/part{i}/{src}", f"{out}/messages-{i}.parquet")
    return out


def stream(spark, topic_dir):
    return file_topic_stream(spark, topic_dir, "messages-*.parquet", max_files_per_trigger=1)


def batch_raw(spark, odd):
    rows = to_raw_rows(decode_messages(read_table(spark, odd, "state_messages")))
    return rows.where(F.col("ingested_at").isNotNull())


def same(a, b):
    cols = list(a.columns)
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def run_state(spark, topic_dir, outputs):
    run = tempfile.mkdtemp(prefix="state-")
    paths = state.StatePaths(*(f"{run}/{n}" for n in [
        "store", "hourly", "country", "holding", "positions", "metrics", "ckpt"]))
    for _ in range(2):  # the second run restarts from the checkpoint
        q = state.start_state_stream(stream(spark, topic_dir), paths, outputs, available_now=True)
        q.awaitTermination()
        assert q.exception() is None
    return paths


def test_stream_marts_equal_batch(spark, odd, topic_dir):
    paths = run_state(spark, topic_dir, state.MARTS + ("active",))
    staged = stage_states(batch_raw(spark, odd))
    hourly = marts.hourly_traffic(staged).select("traffic_hour", "unique_aircraft_count",
                                                 "total_observations")
    same(state.read_hourly_counts(spark, paths.hourly_counts), hourly)
    same(state.read_day_mart(spark, "holding_events", paths.holding_events),
         marts.holding_events(staged))
    same(state.read_day_mart(spark, "country_distribution", paths.country_distribution),
         marts.country_distribution(staged))
    same(state.read_positions(spark, paths.positions), reports.last_known_positions(staged))
    same(state.read_metrics(spark, paths.metrics),
         ingest_metrics(read_table(spark, odd, "state_messages")))
    as_of = "2025-04-28 00:00:00"
    same(state.active_from_store(spark, paths.store, as_of), marts.active_aircraft(staged, as_of))


def test_drain_restart_adds_no_rows(spark, odd, topic_dir):
    run = tempfile.mkdtemp(prefix="drain-")
    paths = drain.DrainPaths(f"{run}/lake", f"{run}/quarantine", f"{run}/ckpt")
    drain.drain_to_lake(stream(spark, topic_dir), paths)
    first = read_lake(spark, paths.lake).count()
    drain.drain_to_lake(stream(spark, topic_dir), paths)
    assert read_lake(spark, paths.lake).count() == first
    decoded = decode_messages(read_table(spark, odd, "state_messages"))
    assert first == decoded.count()
    assert spark.read.parquet(paths.quarantine).count() == \
        read_table(spark, odd, "state_messages").count() - first


def test_live_refresh_raw_equals_decoded_messages(spark, odd, topic_dir):
    from aerolens.operators.quality import declared_checks

    run = tempfile.mkdtemp(prefix="live-")
    paths = live.LivePaths(*(f"{run}/{n}" for n in ["lake", "raw", "marts", "q", "work", "ckpt"]))
    checks = declared_checks(read_table(spark, odd, "declared_checks"))
    for _ in range(2):
        q = live.start_live_refresh(stream(spark, topic_dir), paths, checks,
                                    "2025-04-28 00:00:00", available_now=True)
        q.awaitTermination()
        assert q.exception() is None
    from aerolens.sources.lake import read_raw
    raw = read_raw(spark, paths.raw).drop("ingested_date")
    same(raw, batch_raw(spark, odd))
    report = spark.read.parquet(f"{paths.marts}/check_report")
    assert report.count() == 17


def test_live_batch_replay_changes_nothing(spark, odd):
    from aerolens.operators.quality import declared_checks
    from aerolens.sources.lake import read_raw

    run = tempfile.mkdtemp(prefix="replay-")
    paths = live.LivePaths(*(f"{run}/{n}" for n in ["lake", "raw", "marts", "q", "work", "ckpt"]))
    checks = declared_checks(read_table(spark, odd, "declared_checks"))
    batch = read_table(spark, odd, "state_messages").where("msg_offset % 2 = 0")
    live.refresh_batch(batch, 7, paths, checks, "2025-04-28 00:00:00")
    first = read_raw(spark, paths.raw).toPandas()
    live.refresh_batch(batch, 7, paths, checks, "2025-04-28 00:00:00")
    again = read_raw(spark, paths.raw).toPandas()
    cols = list(first.columns)
    assert rows_of(again, cols) == rows_of(first, cols)
    expected = to_raw_rows(decode_messages(batch)).where("ingested_at IS NOT NULL").count()
    assert len(first) == expected

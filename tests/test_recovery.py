"""Loads and streams that fail halfway, run twice or meet unusual input."""

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolens.operators import flights, marts
from aerolens.operators.staging import stage_states
from aerolens.plans import jobs, loads
from aerolens.plans.replay import replay_snapshots
from aerolens.operators.quality import declared_checks
from aerolens.schemas import LAKE_SCHEMA, TOPIC_SCHEMA
from aerolens.sources import lake, messages
from aerolens.sources.tables import read_table
from aerolens.streaming import drain, state, tables, topic
from tests.oracle import rows_of

DAY = dt.date(2025, 3, 17)


def lake_rows(spark, times, extra=None):
    rows = spark.createDataFrame([(f"a{i}", t) for i, t in enumerate(times)], "icao24 string, ingested_at string")
    fixed = {"year": "2025", "month": "03", "day": "17", "hour": "00"}
    for f in LAKE_SCHEMA.fields:
        if f.name not in rows.columns:
            rows = rows.withColumn(f.name, F.lit(fixed.get(f.name)).cast(f.dataType))
    return rows.withColumn(extra, F.lit(7)) if extra else rows


@pytest.mark.parametrize("load", ["day", "range"])
def test_a_day_of_unreadable_times_is_emptied_and_new_columns_arrive(spark, load):
    run = tempfile.mkdtemp(prefix="loads-")

    def reload(rows):
        for _ in range(2):
            if load == "day":
                lake.load_day(rows, DAY, f"{run}/raw", f"{run}/bad")
            else:
                loads.backfill_days(rows, f"{run}/raw", DAY, DAY + dt.timedelta(days=1), f"{run}/bad")
        return lake.read_raw(spark, f"{run}/raw")

    assert reload(lake_rows(spark, ["2025-03-17T00:00:00Z", "nonsense"])).count() == 1
    assert spark.read.parquet(f"{run}/bad").count() == 1
    assert reload(lake_rows(spark, ["nonsense", None])).count() == 0
    assert spark.read.parquet(f"{run}/bad").count() == 2
    widened = reload(lake_rows(spark, ["2025-03-17T00:00:00Z"], extra="category"))
    assert [r.category for r in widened.collect()] == [7]


@pytest.mark.parametrize("text,complete", [
    ('{"icao24": "a"}', True), ('\n\t{"icao24": "a"} ', True), ('{"velocity": NaN}', True), ("{}", True),
    ('{"icao24": "a"} trailing', False), ('{"icao24": "a"}{"icao24": "b"}', False), ('{"icao24": "a"},{}', False),
    ("{'icao24': 'a'}", False), ('[{"icao24": "a"}]', False), ("1", False), ("", False), ("null", False), ('{"icao24": "a"', False)])
def test_only_one_complete_object_is_a_message(spark, text, complete):
    row = spark.createDataFrame([(bytearray(text.encode()),)], "v binary")
    assert (messages.classify_messages(row, "v").first()["__reason"] is None) == complete


def test_numbers_with_a_type_suffix_are_text(spark):
    row = spark.createDataFrame([(bytearray(b'{"velocity": "1.5d", "latitude": "2f", "longitude": "3.5", "poll_timestamp": "4D"}'),)], "v binary")
    found = messages.decode_messages(row, "v").first()
    assert (found.velocity, found.latitude, found.longitude, found.poll_timestamp) == (None, None, 3.5, None)


def test_snapshots_with_text_after_the_document_give_no_rows(spark):
    from aerolens.sources.snapshots import decode_snapshots

    states = json.dumps({"time": 1, "states": [["a"] + [None] * 16]})
    stored = spark.createDataFrame([(1, 1, states), (2, 1, states + " x"), (3, 1, states + states)],
                                   "snapshot_id long, poll_timestamp long, payload string")
    assert [r.snapshot_id for r in decode_snapshots(stored).collect()] == [1]


def message(offset, icao24, poll, ingested):
    # Made-up reports of an aircraft above the airport.
    value = {"icao24": icao24, "origin_country": "Kenya", "latitude": -1.3, "longitude": 36.9, "baro_altitude": 2000.0, "on_ground": False,
             "poll_timestamp": poll, "ingested_at": ingested, "last_contact": poll}
    return (0, offset, bytearray(icao24.encode()), bytearray(json.dumps(value).encode()), "states", dt.datetime(2025, 3, 17))


def test_topic_may_be_a_file_or_a_folder(spark, odd):
    import os

    run = tempfile.mkdtemp(prefix="topic-")
    os.makedirs(f"{run}/file")
    read_table(spark, odd, "state_messages").repartition(3).write.parquet(f"{run}/folder/state_messages.parquet")
    os.symlink(f"{odd}/state_messages.parquet", f"{run}/file/state_messages.parquet")
    as_file, as_folder = (jobs.stream_ingest_metrics(spark, f"{run}/{kind}").toPandas() for kind in ("file", "folder"))
    assert len(as_file) and rows_of(as_file, list(as_file.columns)) == rows_of(as_folder, list(as_file.columns))
    with pytest.raises(FileNotFoundError):
        topic.table_topic_stream(spark, f"{run}/state_messages.parquet")


def test_marts_are_right_after_a_batch_fails_between_store_and_mart(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="failed-")
    paths = state.StatePaths(*(f"{run}/{n}" for n in ["store", "hourly", "country", "holding", "positions", "metrics", "ckpt"]))
    first = spark.createDataFrame([message(0, "a", 100, "2025-03-17T08:00:00Z"), message(1, "b", 100, "2025-03-17T08:00:00Z")], TOPIC_SCHEMA)
    later = spark.createDataFrame([message(2, "a", 100, "2025-03-18T09:00:00Z")], TOPIC_SCHEMA)
    outputs = ("hourly_counts", "country_distribution", "holding_events")
    state.process_batch(first, 0, paths, outputs)
    refresh = state.refresh_hourly_counts
    monkeypatch.setattr(state, "refresh_hourly_counts", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        state.process_batch(later, 1, paths, outputs)
    monkeypatch.setattr(state, "refresh_hourly_counts", refresh)
    state.process_batch(later, 1, paths, outputs)
    counts = {r.traffic_hour: r.unique_aircraft_count for r in state.read_hourly_counts(spark, paths.hourly_counts).collect()}
    assert counts == {dt.datetime(2025, 3, 17, 8): 1, dt.datetime(2025, 3, 18, 9): 1}
    days = state.read_day_mart(spark, "country_distribution", paths.country_distribution)
    assert sorted(r.unique_aircraft for r in days.selectExpr(f"{days.columns[2]} AS unique_aircraft").collect()) == [1, 1]


def test_a_replacement_lost_between_its_partitions_is_finished_by_the_next_writer(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='table-')}/t"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "p string, v int")
    tables.replace_partitions(rows, path, ["p"], [])
    place = tables._put_in_place
    monkeypatch.setattr(tables, "_put_in_place", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        tables.replace_partitions(spark.read.schema(rows.schema).parquet(path).selectExpr("'a' AS p", "v + 10 AS v"), path, ["p"], [("a",), ("b",)])
    monkeypatch.setattr(tables, "_put_in_place", place)
    tables.finish_replacements(spark, path)
    tables.replace_partitions(rows.where("v = 2").selectExpr("'c' AS p", "v"), path, ["p"], [])
    assert sorted((r.p, r.v) for r in spark.read.schema(rows.schema).parquet(path).collect()) == [("a", 11), ("a", 12), ("c", 2)]


def test_drain_report_is_the_same_after_an_interruption(spark):
    run = tempfile.mkdtemp(prefix="drain-")
    paths = drain.DrainPaths(f"{run}/lake", f"{run}/bad", f"{run}/ckpt")
    good = [message(i, f"a{i}", 100, "2025-03-17T08:00:00Z") for i in range(3)]
    broken = (1, 7, bytearray(b"x"), bytearray(b"{cut"), "states", dt.datetime(2025, 3, 17))  # deliberately damaged
    for rows in ([good[0], broken], good[1:], []):
        if rows:
            spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/topic")
        result = drain.drain_to_lake(topic.file_topic_stream(spark, f"{run}/topic"), paths)
        assert (result.lake_files > 0) == bool(rows)
        drained = {tuple(r) for r in drain.drain_report(spark, paths).collect()}
    assert drained == {(0, 3, 3, 0, 2), (1, 1, 0, 1, 7)}


def test_a_batch_that_stops_between_lake_and_quarantine_is_landed_once(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="drain-")
    paths = drain.DrainPaths(f"{run}/lake", f"{run}/bad", f"{run}/ckpt")
    rows = [message(0, "a0", 100, "2025-03-17T08:00:00Z"), message(1, "a1", 100, "no time"),
            (1, 7, bytearray(b"x"), bytearray(b"{cut"), "states", dt.datetime(2025, 3, 17))]  # deliberately damaged
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{run}/topic")
    hours = iter(["2025-03-17 09:59:59+00:00", "2025-03-17 10:00:01+00:00"])
    monkeypatch.setattr(drain, "run_clock", lambda: next(hours))
    with monkeypatch.context() as lost:
        lost.setattr(drain, "write_quarantine", lambda *a: 1 / 0)
        with pytest.raises(Exception):
            drain.drain_to_lake(topic.file_topic_stream(spark, f"{run}/topic"), paths)
    assert lake.read_lake(spark, paths.lake).count() == 2
    drain.drain_to_lake(topic.file_topic_stream(spark, f"{run}/topic"), paths)
    assert sorted((r.icao24, r.hour) for r in lake.read_lake(spark, paths.lake).collect()) == [("a0", "08"), ("a1", "09")]
    assert {tuple(r) for r in drain.drain_report(spark, paths).collect()} == {(0, 2, 2, 0, 1), (1, 1, 0, 1, 7)}


def test_a_new_message_field_reaches_the_raw_table(spark, odd):
    table = jobs.load_new_field(spark, odd)
    loaded, kept = table.where("ingested_date >= '2025-03-31'"), table.where("ingested_date < '2025-03-31'")
    sent = Counter()
    for row in read_table(spark, odd, "state_messages").select("msg_value").collect():
        try:
            value = json.loads(bytes(row.msg_value).decode())
            day = dt.datetime.fromisoformat(value["ingested_at"]).date()
        except (ValueError, TypeError):
            continue
        if day >= dt.date(2025, 3, 31):
            sent[day, value.get("category")] += 1
    found = Counter({(r.ingested_date, r.category): r["count"] for r in loaded.groupBy("ingested_date", "category").count().collect()})
    assert {k: n for k, n in found.items() if k[0] in {day for day, _ in sent}} == sent and any(c for _, c in sent)
    raw = read_table(spark, odd, "raw_states")
    assert kept.drop("ingested_date", "category").exceptAll(raw.where("ingested_at < '2025-03-31'").select(*kept.columns[:-2])).isEmpty()
    assert kept.where("category IS NOT NULL").isEmpty()
    assert stage_states(table).count() > 0


def test_replayed_snapshots_lose_nothing_on_the_way(spark, odd):
    checks = declared_checks(read_table(spark, odd, "declared_checks"))
    stored = read_table(spark, odd, "state_snapshots")
    days = replay_snapshots(stored, checks, tempfile.mkdtemp(prefix="replay-"), jobs.SPAN_END).collect()
    assert sum(r.snapshots for r in days) == stored.count() and sum(r.unreadable for r in days) > 0
    assert all(r.vectors >= r.messages == r.lake_rows == r.raw_rows >= r.staged_rows >= r.near_aircraft for r in days)
    assert sum(r.staged_rows for r in days) > 0
    none = replay_snapshots(stored.limit(0), checks, tempfile.mkdtemp(prefix="replay-"), jobs.SPAN_END)
    assert none.isEmpty()


def test_flights_and_legs_match_a_plain_reading(spark, odd):
    staged = stage_states(read_table(spark, odd, "raw_states"))
    rows = staged.selectExpr("*", f"coalesce({marts.holding_test_sql()}, false) AS holds").where("poll_timestamp IS NOT NULL")
    reports = sorted((r.asDict() for r in rows.collect()), key=lambda r: (r["icao24"], r["poll_timestamp"]))
    flown, legs, last = [], [], None
    for r in reports:
        if not last or last["icao24"] != r["icao24"] or r["poll_timestamp"] - last["poll_timestamp"] > 600:
            flown.append([])
        flown[-1].append(r)
        last = r
    expected = sorted((f[0]["icao24"], f[0]["poll_timestamp"], f[-1]["poll_timestamp"], len(f), sum(r["holds"] for r in f),
                       sorted({r["callsign_clean"] for r in f} - {None})) for f in flown)
    found = flights.flight_segments(staged).selectExpr("icao24", "unix_seconds(segment_start)", "unix_seconds(segment_end)",
                                                       "observations", "holding_observations", "callsigns").collect()
    assert sorted(tuple(r) for r in found) == expected

    last = None
    near = [r for r in reports if r["distance_km"] is not None and r["distance_km"] <= 120 and r["on_ground"] is not None]
    for r in near:
        if r["on_ground"]:
            last = None
            continue
        if not last or last["icao24"] != r["icao24"] or r["poll_timestamp"] - last["poll_timestamp"] > 600:
            legs.append([])
        legs[-1].append(r)
        last = r
    hours = {r["poll_timestamp"] // 3600: [0, 0] for r in near}
    for leg in legs:
        down, up = (sum((sign * (r["vertical_rate"] or 0)) > 2 for r in leg) for sign in (-1, 1))
        heights = [r["baro_altitude"] for r in leg if r["baro_altitude"] is not None]
        if down >= 3 and down > up and heights and heights[-1] < 3000:
            hours[leg[-1]["poll_timestamp"] // 3600][0] += 1
        if up >= 3 and up > down and heights and heights[0] < 3000:
            hours[leg[0]["poll_timestamp"] // 3600][1] += 1
    found = flights.arrival_departure_counts(staged).selectExpr("unix_seconds(traffic_hour) div 3600", "arrivals", "departures")
    assert {r[0]: [r[1], r[2]] for r in found.collect()} == hours

"""Emergency alerts batch by batch, and reports recovered from other stores, against plain readings."""

import json
import random
import tempfile
from collections import defaultdict

from aerolens.plans import recovery
from aerolens.schemas import RAW_SCHEMA
from aerolens.sources import lake
from aerolens.streaming import alerts
from tests.rows import BASE, raw_df, ts
from tests.test_airspace import runs_of, seconds


def message(fields):
    return json.dumps({**BASE, "ingested_at": "2024-01-01T10:00:02+00:00", **fields}).encode()


def alerts_of(reports):
    """Plain alerts (icao24, code, start, end, polls, callsigns) of (icao24, code, poll, callsign) reports."""
    polls = defaultdict(lambda: defaultdict(set))
    for who, code, poll, callsign in reports:
        polls[who, code][poll].add(callsign)
    return {(*key, run[0], run[-1], len(run), tuple(sorted({c for p in run for c in own[p] if c}))) for key, own in polls.items() for run in runs_of(own)}


def test_alerts_are_raised_once_and_end_as_a_plain_reading(spark):
    draw = random.Random(5)
    # Made-up emergencies of a few aircraft, delivered late, twice and out of order.
    reports = [(draw.choice(["", "abc123", "abc124"]), draw.choice(["7500", "7700"]), 86400 * 3 + 200 * draw.randrange(-60, 60), draw.choice([None, "KQA1", "KQA2"]))
               for _ in range(90)]
    reports += reports[:20]
    batches = [reports[n:n + 28] for n in range(0, len(reports), 28)]
    run = tempfile.mkdtemp(prefix="alerts-")
    paths = alerts.AlertPaths(f"{run}/reports", f"{run}/raised", f"{run}/checkpoint")
    other = [message({"squawk": "1200"}), message({"squawk": None}), message({"icao24": None, "squawk": "7700"}),
             message({"poll_timestamp": None, "squawk": "7700"}), b"{"]

    def deliver(n):
        values = [message({"icao24": who, "squawk": f" {code}", "poll_timestamp": poll, "callsign": sign, "latitude": 95.0})
                  for who, code, poll, sign in batches[n]]
        alerts.raise_alerts(spark.createDataFrame([(v,) for v in values + other], "msg_value binary"), n, paths)

    def plain(rows):
        assert all(r.min_distance_km is None for r in rows)
        return {(r.icao24, r.code, seconds(r.alert_start), seconds(r.alert_end), r.reports, tuple(r.callsigns)) for r in rows}

    for n in range(len(batches)):
        deliver(n)
    deliver(2)  # repeated after an interruption
    assert plain(alerts.read_alerts(spark, paths).collect()) == alerts_of(reports)
    raised = spark.read.parquet(paths.raised).collect()
    for n, batch in enumerate(batches):
        earlier = {r[:3] for b in batches[:n] for r in b}
        so_far = alerts_of([r for b in batches[:n + 1] for r in b])
        new = {a for a in so_far if not any(a[:2] == (who, code) and a[2] <= poll <= a[3] for who, code, poll in earlier)}
        assert plain([r for r in raised if r.batch_id == n]) == new


def test_recovered_reports_come_from_the_first_store_that_has_them(spark):
    draw = random.Random(6)

    def rows(n):
        return [{"icao24": draw.choice([None, "", "a", "b", "c"]), "poll_timestamp": draw.choice([None, *range(40)]), "squawk": draw.choice([None, "1"]),
                 "ingested_at": ts(2024, 1, draw.randrange(1, 4), 10)} for _ in range(n)]

    raw, *stores = rows(40), rows(40), rows(60), rows(90)
    names = RAW_SCHEMA.fieldNames()
    expected, held = set(), {(r["icao24"], r["poll_timestamp"]) for r in raw}
    for name, own in zip(("lake", "topic", "responses"), stores):
        found = [r for r in own if r["icao24"] and r["poll_timestamp"] is not None and (r["icao24"], r["poll_timestamp"]) not in held]
        expected |= {(name, r["icao24"], r["poll_timestamp"], r["squawk"], r["ingested_at"].date()) for r in found}
        held |= {(r["icao24"], r["poll_timestamp"]) for r in found}
    run = tempfile.mkdtemp(prefix="recovery-")
    lake.init_raw_table(raw_df(spark, raw), f"{run}/raw")
    before = lake.read_raw(spark, f"{run}/raw")
    files, sources = set(before.inputFiles()), {n: raw_df(spark, own) for n, own in zip(("lake", "topic", "responses"), stores)}
    added = recovery.recover_missing_reports(f"{run}/raw", sources, f"{run}/found")
    assert [*added.columns] == ["source", *names, "ingested_date"]
    found = [tuple(r) for r in added.select("source", "icao24", "poll_timestamp", "squawk", "ingested_date").collect()]
    assert set(found) == expected and len(found) == len(expected)
    after = lake.read_raw(spark, f"{run}/raw")
    assert files < set(after.inputFiles()) and after.count() == len(raw) + len(expected)
    assert recovery.recover_missing_reports(f"{run}/raw", sources, f"{run}/again").count() == 0

"""Sketch queries stay within their stated error; topic reports match brute force."""

import json
import math

import pandas as pd

from aerolens.plans import jobs
from aerolens.sources.tables import read_table


def test_approx_hourly_aircraft_within_bound(spark, sf01):
    approx = jobs.approx_hourly_aircraft(spark, sf01).toPandas()
    exact = jobs.hourly_traffic(spark, sf01).select(
        "traffic_hour", "unique_aircraft_count", "total_observations").toPandas()
    both = approx.merge(exact, on="traffic_hour", how="outer", validate="one_to_one")
    assert len(both) == len(exact) == len(approx)
    assert (both.total_observations_x == both.total_observations_y).all()
    err = (both.approx_unique_aircraft - both.unique_aircraft_count).abs()
    assert (err <= both.unique_aircraft_count.mul(0.05).clip(lower=1)).all()


def test_approx_daily_country_within_bound(spark, sf01):
    approx = jobs.approx_daily_country_aircraft(spark, sf01).toPandas()
    exact = jobs.country_distribution(spark, sf01).select(
        "ingested_date", "origin_country", "unique_aircraft", "total_observations").toPandas()
    both = approx.merge(exact, on=["ingested_date", "origin_country"], how="outer")
    assert len(both) == len(exact) == len(approx)
    err = (both.approx_unique_aircraft - both.unique_aircraft).abs()
    assert (err <= both.unique_aircraft.mul(0.05).clip(lower=1)).all()


def test_altitude_quantiles_rank_within_one_percent(spark, sf01):
    got = jobs.approx_altitude_quantiles(spark, sf01).toPandas()
    staged = jobs.stage_states(spark, sf01).where(
        "distance_km <= 120 AND NOT on_ground AND baro_altitude IS NOT NULL") \
        .selectExpr("date_trunc('HOUR', ingested_at) AS traffic_hour", "baro_altitude").toPandas()
    groups = dict(tuple(staged.groupby("traffic_hour")))
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = sorted(groups[row.traffic_hour].baro_altitude)
        n = len(values)
        assert row.n == n
        for q, v in [(0.5, row.p50_altitude_m), (0.9, row.p90_altitude_m)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "not an input value"
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def _decode_value(raw: bytes):
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed_json"
    return None if isinstance(doc, dict) else "malformed_json"


def test_bad_messages_and_replays_match_brute_force(spark, odd):
    msgs = read_table(spark, odd, "state_messages").toPandas()
    want_bad = {(r.msg_partition, r.msg_offset): _decode_value(bytes(r.msg_value))
                for r in msgs.itertuples()}
    want_bad = {k: v for k, v in want_bad.items() if v is not None}
    got_bad = {(r.msg_partition, r.msg_offset): r.reason
               for r in jobs.bad_messages(spark, odd).collect()}
    assert got_bad == want_bad
    msgs["k"] = msgs.msg_key.map(bytes)
    msgs["v"] = msgs.msg_value.map(bytes)
    grouped = msgs.groupby(["msg_partition", "k", "v"]).msg_offset.agg(["min", "max", "count"])
    want = {(p, k, lo, hi, n) for (p, k, _), (lo, hi, n) in grouped.iterrows() if n > 1}
    got = {(r.msg_partition, bytes(r.msg_key), r.first_offset, r.last_offset, r.copies)
           for r in jobs.message_replays(spark, odd).collect()}
    assert got == want


def test_ingest_metrics_match_brute_force(spark, odd):
    msgs = read_table(spark, odd, "state_messages").toPandas()
    msgs["hour"] = pd.to_datetime(msgs.published_at).dt.tz_localize(None).dt.floor("h") \
        if msgs.published_at.dt.tz is None else \
        msgs.published_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h")
    msgs["key"] = msgs.msg_key.map(lambda b: bytes(b).decode("utf-8", "replace"))
    msgs["bad"] = msgs.msg_value.map(lambda b: _decode_value(bytes(b)) is not None)
    want = {}
    for hour, g in msgs.groupby("hour"):
        known = g[g.key != "unknown"]
        want[hour.to_pydatetime()] = (len(g), int(g.bad.sum()), int((g.key == "unknown").sum()),
                                      known.key.nunique())
    got = {r.publish_hour: (r.messages, r.corrupt, r.unknown_keys, r.distinct_keys)
           for r in jobs.ingest_metrics(spark, odd).collect()}
    assert got == want

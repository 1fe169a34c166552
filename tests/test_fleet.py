"""Trailing aircraft counts and the impact of a backfill against plain readings."""

import datetime as dt
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from aerolens.operators import fleet, marts
from aerolens.operators.staging import stage_states
from aerolens.plans import jobs, loads
from aerolens.sources import lake
from aerolens.sources.tables import read_table


def plain_counts(staged):
    days = defaultdict(set)
    for r in marts.within_radius(staged).select("ingested_date", "icao24").distinct().collect():
        days[r[0]].add(r[1])
    first, last = min(days), max(days)
    dates = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    return {(d, *(len(set().union(*(days.get(d - dt.timedelta(days=n), ()) for n in range(span)))) for span in (1, 7, 28))) for d in dates}


def test_trailing_counts_match_a_plain_reading_and_follow_reloaded_days(spark, odd):
    staged = stage_states(read_table(spark, odd, "raw_states"))
    odd_names = F.expr("CASE abs(hash(icao24)) % 5 WHEN 0 THEN upper(icao24) WHEN 1 THEN concat(icao24, ' x') WHEN 2 THEN '' ELSE icao24 END")
    staged = staged.withColumn("icao24", odd_names).persist()
    path = f"{tempfile.mkdtemp(prefix='fleet-')}/summaries"
    assert {tuple(r) for r in fleet.trailing_fleet(fleet.renew_fleet(staged, path)).collect()} == plain_counts(staged)
    day = staged.agg(F.min("ingested_date")).first()[0] + dt.timedelta(days=9)
    fewer = staged.where((F.col("ingested_date") != F.lit(day)) | F.col("on_ground"))
    assert {tuple(r) for r in fleet.trailing_fleet(fleet.renew_fleet(fewer, path, [day])).collect()} == plain_counts(fewer)
    assert fleet.trailing_fleet(fleet.renew_fleet(staged.limit(0), path)).count() == 0


def test_backfill_impact_counts_every_difference(spark, odd):
    found = {(r.relation, r.ingested_date): tuple(r)[2:] for r in jobs.backfill_impact(spark, odd).collect()}
    raw = read_table(spark, odd, "raw_states")
    path = f"{tempfile.mkdtemp(prefix='impact-')}/raw"
    lake.init_raw_table(raw, path)
    loads.backfill_days(read_table(spark, odd, "lake_states"), path, jobs.IMPACT_START, jobs.IMPACT_END)
    sides = [stage_states(rows) for rows in (raw, lake.read_raw(spark, path).drop("ingested_date"))]
    expected = defaultdict(lambda: [0, 0, 0])
    for name, build, keys in (("hourly_traffic", marts.hourly_traffic, ["traffic_hour"]),
                              ("country_distribution", marts.country_distribution, ["ingested_date", "origin_country"]),
                              ("holding_events", marts.holding_events, ["icao24", "callsign_clean", "origin_country", "ingested_date"])):
        old, new = ({tuple(r[k] for k in keys): r for r in build(staged).collect()} for staged in sides)
        for key in old.keys() | new.keys():
            row = new.get(key) or old.get(key)
            if old.get(key) != new.get(key):
                expected[name, row["ingested_date"]][0 if key not in old else 1 if key not in new else 2] += 1
    assert found == {k: tuple(v) for k, v in expected.items()} and found

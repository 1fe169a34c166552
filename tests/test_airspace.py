"""Holding stacks, the density map and close encounters against plain readings."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from aerolens.operators import flights
from aerolens.operators.staging import stage_states
from aerolens.sources.tables import read_table
from tests.rows import raw_df, ts


def runs_of(polls, gap=600):
    """Lists of sorted different polls, split where neighbours lie more than ``gap`` seconds apart."""
    runs = []
    for poll in sorted(set(polls)):
        if runs and poll - runs[-1][-1] <= gap:
            runs[-1].append(poll)
        else:
            runs.append([poll])
    return runs


def seconds(stamp):
    return int(stamp.replace(tzinfo=dt.timezone.utc).timestamp())


def test_holding_stack_matches_a_count_of_every_second(spark):
    draw = random.Random(3)
    holds = [(start := 86400 * 5 + draw.randrange(-2000, 2000), start + draw.choice([0, 60, 700])) for _ in range(60)]
    holds += [(86400 * 5 - 10, 86400 * 5), (86400 * 5 - 50, 86400 * 7 + 5)]
    rows = spark.createDataFrame([*holds, (None, None)], "a long, b long").selectExpr(
        "timestamp_seconds(a) AS holding_start", "timestamp_seconds(b) AS holding_end")
    found = {tuple(r) for r in flights.holding_stack(rows).selectExpr(
        "unix_date(hold_date)", "holds", "holding_seconds", "max_stack", "unix_seconds(peak_start)").collect()}
    expected = set()
    for day in range(4, 8):
        low, high = day * 86400, day * 86400 + 86400
        of_day = [(max(a, low), b) for a, b in holds if a < high and b >= low]
        stack = Counter(t for a, b in of_day for t in range(a, min(b + 1, high)))
        most = max(stack.values())
        expected.add((day, len(of_day), sum(min(b, high) - a for a, b in of_day), most, min(t for t, n in stack.items() if n == most)))
    assert found == expected


def test_density_map_matches_a_plain_reading(spark, odd):
    staged = stage_states(read_table(spark, odd, "raw_states")).persist()
    rows = staged.select("icao24", "poll_timestamp", "latitude", "longitude", "altitude_band").collect()
    polls = defaultdict(list)
    for r in rows:
        if r.poll_timestamp is not None:
            polls[r.icao24].append(r.poll_timestamp)
    flight = {(who, poll): n for who, own in polls.items() for n, run in enumerate(runs_of(own)) for poll in run}
    cells = defaultdict(lambda: [0, set(), set()])
    for r in rows:
        cell = cells[math.floor(r.latitude * 16) / 16, math.floor(r.longitude * 16) / 16, r.altitude_band]
        cell[0] += 1
        cell[1].add(r.icao24)
        if r.poll_timestamp is not None:
            cell[2].add((r.icao24, flight[r.icao24, r.poll_timestamp]))
    found = {tuple(r) for r in flights.traffic_density_map(staged).collect()}
    assert found == {(*key, n, len(aircraft), len(own)) for key, (n, aircraft, own) in cells.items()} and found


def distance(a, b):
    p, q = math.radians(a.latitude), math.radians(b.latitude)
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a.longitude - b.longitude) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1)))


def test_encounters_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    # Made-up aircraft around a field, the date line and a pole, many of them close to each other.
    centres = [(-1.3, 36.9), (0.0, 179.99), (89.97, 10.0)]
    rows = []
    for n in range(900):
        lat, lon = draw.choice(centres)
        lon += draw.uniform(-0.3, 0.3) * (500 if lat > 80 else 1)
        rows.append({"icao24": draw.choice(["", *(f"a{i:05x}" for i in range(30))]), "latitude": min(lat + draw.uniform(-0.2, 0.03), 90.0),
                     "longitude": (lon + 180) % 360 - 180, "baro_altitude": draw.choice([None, *range(2700, 3600, 100)] ) and float(draw.randrange(2700, 3600)),
                     "on_ground": draw.random() < 0.1, "poll_timestamp": draw.choice([None, *range(86000, 89000, 300)]),
                     "ingested_at": ts(2024, 1, 1, 10, 0, n % 60)})
    staged = stage_states(raw_df(spark, rows + rows[:50])).persist()
    polls, close = defaultdict(list), defaultdict(dict)
    for r in staged.collect():
        if r.icao24 and not r.on_ground and r.baro_altitude is not None and r.poll_timestamp is not None:
            polls[r.poll_timestamp].append(r)
    for poll, own in polls.items():
        for a in own:
            for b in own:
                far, gap = math.floor(distance(a, b) * 100 + 0.5) / 100, abs(a.baro_altitude - b.baro_altitude)
                if a.icao24 < b.icao24 and far < 9.26 and gap < 304.8:
                    close[a.icao24, b.icao24][poll] = far, gap
    expected = {(*pair, run[0], run[-1], len(run), min(at[p][0] for p in run), min(at[p][1] for p in run))
                for pair, at in close.items() for run in runs_of(at)}
    found = [tuple(r) for r in flights.close_encounters(staged).collect()]
    assert {(a, b, seconds(start), seconds(end), *rest) for a, b, start, end, *rest in found} == expected
    assert len(found) == len(expected) > 50

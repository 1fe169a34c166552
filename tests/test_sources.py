"""Snapshots, topic messages, the lake and day loads."""

import datetime as dt
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolens.schemas import MESSAGE_SCHEMA, TOPIC_SCHEMA
from aerolens.sources import lake, messages, snapshots
from aerolens.sources.publish import snapshot_messages

VEC = ["04c001", "TST101  ", "Kenya", 1704103198, 1704103199, 36.95, -1.4, 2100.0, False,
       95.5, 60.0, -0.5, [7, 9], 2125.0, "0421", False, 0]


def snaps(spark, payloads):
    rows = [(i + 1, 1704103200 + i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "snapshot_id bigint, poll_timestamp bigint, payload string")


def test_decode_snapshots_shapes(spark):
    payloads = [
        json.dumps({"time": 1704103190, "states": [VEC, ["04c002", "SHORT"]]}),
        json.dumps({"time": 1, "states": None}),
        json.dumps({"time": 1}),
        json.dumps({"time": 1, "states": []}),
        json.dumps({"time": 1, "states": [VEC[:16], VEC, VEC + ["extra"]]}),
        '{"time": 1, "states": [["04c0',  # a truncated payload, made up for the test
    ]
    out = snapshots.decode_snapshots(snaps(spark, payloads)).orderBy("snapshot_id", "vector_index")
    rows = out.collect()
    assert [(r.snapshot_id, r.vector_index) for r in rows] == [(1, 0), (5, 1), (5, 2)]
    r = rows[0]
    assert (r.icao24, r.callsign, r.sensors, r.squawk, r.api_time, r.poll_timestamp) == \
        ("04c001", "TST101  ", "[7,9]", "0421", 1704103190, 1704103200)
    assert r.longitude == 36.95 and r.latitude == -1.4 and r.on_ground is False
    assert snapshots.snapshot_rejects(snaps(spark, payloads)).count() == 1


def test_decode_snapshots_wrong_types_become_null(spark):
    vec = [123, "CS", "K", 12.5, 12.0, "36.9", -1.3, 100, "true", 1, 2, 3, [], 4, 421, 1, 2]
    r = snapshots.decode_snapshots(snaps(spark, [json.dumps({"time": 1, "states": [vec]})])).first()
    assert r.icao24 is None and r.time_position is None and r.last_contact == 12
    assert r.longitude is None and r.baro_altitude == 100.0 and r.on_ground is None
    assert r.sensors is None and r.squawk is None and r.spi is None and r.position_source == 2


def test_preview_snapshots(spark):
    payloads = [json.dumps({"time": 5, "states": [VEC, [None, None], VEC, VEC]}),
                json.dumps({"time": 6, "states": None}), "not json"]
    rows = snapshots.preview_snapshots(snaps(spark, payloads), 3) \
        .orderBy("snapshot_id", "position").collect()
    assert [(r.snapshot_id, r.vector_count, r.position) for r in rows] == \
        [(1, 4, 1), (1, 4, 2), (1, 4, 3), (2, 0, None)]
    assert rows[0].callsign == "TST101" and rows[1].callsign == "" and rows[1].icao24 is None
    assert rows[3].callsign is None


def test_bbox_and_keys(spark):
    inside = list(VEC)
    edge = list(VEC)
    edge[5], edge[6] = 38.5, 1.5
    outside = list(VEC)
    outside[5] = 38.5001
    blank = list(VEC)
    blank[0] = ""
    payload = json.dumps({"time": 1, "states": [inside, edge, outside, blank]})
    msgs = snapshot_messages(snaps(spark, [payload])).collect()
    assert len(msgs) == 3
    assert sorted(bytes(m.key).decode() for m in msgs) == ["04c001", "04c001", "unknown"]
    value = json.loads(bytes(msgs[0].value).decode())
    assert list(value) == MESSAGE_SCHEMA.fieldNames() and value["sensors"] == "[7,9]"
    assert "time_position" in value and value["ingested_at"].endswith("+00:00")


def topic(spark, values, keys=None):
    rows = [(0, i, (keys[i] if keys else b"k"), v, "t", dt.datetime(2025, 3, 3, 10, 0, i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_decode_messages_field_rules(spark):
    base = {c: None for c in MESSAGE_SCHEMA.fieldNames()}
    good = dict(base, icao24="a", velocity="12.5", squawk="0123", on_ground=True,
                time_position=12.0, last_contact="13", poll_timestamp=1741094943,
                ingested_at="2025-03-03T10:00:00Z")
    text_values = [
        json.dumps(good).encode(),
        json.dumps(dict(base, velocity="x", on_ground="true", category="heavy",
                        time_position=12.5)).encode(),
        b'{"velocity": NaN, "latitude": 1e3}',
        b'{"icao24": "a", "callsign": "TS',  # truncated JSON, made up for the test
        b'{"icao24": "\xff\xfe"}',  # invalid UTF-8 bytes, made up for the test
        b'[1, 2]',
    ]
    t = topic(spark, text_values)
    rows = messages.decode_messages(t, keep=["msg_offset"]).orderBy("msg_offset").collect()
    assert [r.msg_offset for r in rows] == [0, 1, 2]
    a, b, c = rows
    assert (a.velocity, a.squawk, a.on_ground, a.time_position, a.last_contact) == \
        (12.5, "0123", True, 12, 13)
    assert (b.velocity, b.on_ground, b.time_position) == (None, None, None)
    assert c.velocity is None and c.latitude == 1000.0 and c.squawk is None
    bad = {r.msg_offset: r.reason for r in messages.bad_messages(t).collect()}
    assert bad == {3: "malformed_json", 4: "invalid_utf8", 5: "malformed_json"}


state_values = st.fixed_dictionaries({
    "icao24": st.one_of(st.none(), st.text(max_size=8)),
    "callsign": st.one_of(st.none(), st.text(max_size=9)),
    "time_position": st.one_of(st.none(), st.integers(-2**53, 2**53)),
    "longitude": st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
    "on_ground": st.one_of(st.none(), st.booleans()),
    "squawk": st.one_of(st.none(), st.from_regex(r"[0-7]{4}", fullmatch=True)),
})


def test_filters_on_decoded_fields_do_not_parse_again(spark):
    rows = messages.decode_messages(topic(spark, [b"{}"])).where("icao24 != '' AND poll_timestamp > 0 AND latitude < 50")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(state_values, min_size=1, max_size=20))
def test_encode_then_decode_is_lossless(spark, values):
    names = MESSAGE_SCHEMA.fieldNames()[:-1]
    rows = [tuple(v.get(n) for n in names) for v in values]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA.fields[:-1])
    df = spark.createDataFrame(rows, schema).withColumn("rid", F.monotonically_increasing_id())
    enc = messages.encode_messages(df, "'2025-03-03T10:00:00.000000+00:00'")
    dec = messages.decode_messages(enc, "value", keep=["rid"])
    got = sorted(tuple(r) for r in dec.drop("ingested_at").collect())
    want = sorted(tuple(r) for r in df.select("rid", *names).collect())
    assert [g[1:] for g in sorted(got)] == [w[1:] for w in sorted(want)]


def test_lake_partitions_use_each_rows_time(spark):
    df = spark.createDataFrame(
        [("2025-03-03T23:59:59.5+00:00",), ("2025-03-04T00:00:01Z",), ("not-a-time",), (None,)],
        "ingested_at string")
    for c in MESSAGE_SCHEMA.fieldNames()[:-1]:
        df = df.withColumn(c, F.lit(None).cast(MESSAGE_SCHEMA[c].dataType))
    parts = [tuple(r) for r in lake.lake_partitions(df, "TIMESTAMP'2025-01-02 03:04:05'")
             .select("year", "month", "day", "hour").collect()]
    assert parts == [("2025", "03", "03", "23"), ("2025", "03", "04", "00"),
                     ("2025", "01", "02", "03"), ("2025", "01", "02", "03")]


def _lake_rows(spark, day: str, n: int, times=None):
    rows = []
    for i in range(n):
        t = times[i] if times else f"{day}T10:00:0{i}.5+00:00"
        rows.append({**{c: None for c in MESSAGE_SCHEMA.fieldNames()}, "icao24": f"a{i}",
                     "squawk": "", "poll_timestamp": i, "ingested_at": t,
                     "year": day[:4], "month": day[5:7], "day": day[8:10], "hour": "10"})
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA.fields) \
        + ", year string, month string, day string, hour string"
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def test_load_day_replaces_one_day_and_is_idempotent(spark):
    raw_path = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw")
    day = dt.date(2025, 3, 17)
    lake_rows = _lake_rows(spark, "2025-03-17", 3, ["2025-03-17T10:00:00Z", "bad",
                                                   "2025-03-17T10:00:01.25+00:00"])
    other = _lake_rows(spark, "2025-03-18", 2)
    assert lake.load_day(other, dt.date(2025, 3, 18), raw_path).rows_loaded == 2
    first = lake.load_day(lake_rows, day, raw_path, raw_path + "_q")
    assert (first.status, first.rows_loaded, first.rows_rejected) == ("loaded", 2, 1)
    again = lake.load_day(lake_rows, day, raw_path)
    assert again.rows_loaded == 2
    table = lake.read_raw(spark, raw_path)
    assert table.count() == 4 and table.where(F.col("squawk").isNull()).count() == 4
    skipped = lake.load_day(lake_rows, dt.date(2025, 3, 19), raw_path)
    assert skipped.status == "skipped_no_files" and skipped.rows_loaded == 0
    assert lake.read_raw(spark, raw_path).count() == 4


def test_raw_table_accepts_new_columns(spark):
    raw_path = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw")
    lake.load_day(_lake_rows(spark, "2025-03-17", 1), dt.date(2025, 3, 17), raw_path)
    later = lake.normalize_for_load(_lake_rows(spark, "2025-03-18", 1)) \
        .withColumn("category", F.lit("heavy"))
    lake.write_raw_days(later, raw_path)
    got = {str(r.ingested_date): r.category for r in lake.read_raw(spark, raw_path).collect()}
    assert got == {"2025-03-17": None, "2025-03-18": "heavy"}


def test_misfiled_rows(spark):
    rows = _lake_rows(spark, "2025-03-17", 2, ["2025-03-17T09:59:59Z", "2025-03-17T10:30:00Z"])
    got = [tuple(r) for r in lake.misfiled_lake_rows(rows).collect()]
    assert got == [(dt.datetime(2025, 3, 17, 10), dt.datetime(2025, 3, 17, 9), 1)]


def test_union_batches_and_day_reads(spark):
    a = spark.createDataFrame([("x", 1)], "icao24 string, n int")
    b = spark.createDataFrame([("y", 2, "heavy"), ("y", 2, "heavy")], "icao24 string, n int, category string")
    got = sorted(tuple(r) for r in lake.union_batches(a, b).collect())
    assert got == [("x", 1, None), ("y", 2, "heavy"), ("y", 2, "heavy")]
    path = os.path.join(tempfile.mkdtemp(prefix="lake-"), "lake")
    lake.write_lake(_lake_rows(spark, "2025-03-17", 2), path)
    lake.write_lake(_lake_rows(spark, "2025-03-18", 3), path)
    assert lake.read_lake_day(spark, path, dt.date(2025, 3, 18)).count() == 3
    assert lake.read_lake(spark, path).select("month").first().month == "03"

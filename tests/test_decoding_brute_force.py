"""Decoders agree with a straightforward Python reading of the same bytes."""

import json
import math

from aerolens.plans import jobs
from aerolens.schemas import MESSAGE_SCHEMA, STATE_FIELDS, VECTOR_COLUMNS
from aerolens.sources.messages import decode_messages
from aerolens.sources.tables import read_table

KINDS = {f.name: f.dataType.simpleString() for f in MESSAGE_SCHEMA.fields}


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def lenient(name, v):
    kind = KINDS[name]
    if v is None:
        return None
    if kind == "string":
        return v if isinstance(v, str) else "<other>"
    if kind == "boolean":
        return v if isinstance(v, bool) else None
    d = _number(v)
    if d is None or math.isnan(d) or math.isinf(d):
        return None
    if kind == "double":
        return d
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return int(d) if d == math.floor(d) else None


def test_message_fields_match_python(spark, odd):
    msgs = read_table(spark, odd, "state_messages")
    want = []
    for r in msgs.select("msg_partition", "msg_offset", "msg_value").collect():
        try:
            doc = json.loads(bytes(r.msg_value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        want.append((r.msg_partition, r.msg_offset,
                     *[lenient(n, doc.get(n)) for n in MESSAGE_SCHEMA.fieldNames()]))
    got = decode_messages(msgs, keep=["msg_partition", "msg_offset"]).collect()
    got_rows = {(g[0], g[1]): g for g in got}
    assert len(got_rows) == len(want)
    for w in want:
        g = got_rows[(w[0], w[1])]
        for i, name in enumerate(MESSAGE_SCHEMA.fieldNames()):
            if w[i + 2] == "<other>":
                continue
            assert g[i + 2] == w[i + 2], (name, w[:2], g[i + 2], w[i + 2])


def strict(kind, v):
    if v is None:
        return None
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "boolean":
        return v if isinstance(v, bool) else None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if kind == "double":
        return float(v)
    return int(v) if float(v).is_integer() else None


def test_snapshot_vectors_match_python(spark, sf01):
    kinds = {n: t.simpleString() for n, t in STATE_FIELDS}
    snaps = read_table(spark, sf01, "state_snapshots").collect()
    want = set()
    for s in snaps:
        try:
            doc = json.loads(s.payload)
        except ValueError:
            continue
        states = doc.get("states") if isinstance(doc, dict) else None
        if not isinstance(states, list):
            continue
        for i, vec in enumerate(states):
            if not isinstance(vec, list) or len(vec) < 17:
                continue
            fields = []
            for pos, name in enumerate(VECTOR_COLUMNS):
                v = vec[pos]
                if name == "sensors":
                    fields.append(json.dumps(v, separators=(",", ":"))
                                  if isinstance(v, list) and v else None)
                else:
                    fields.append(strict(kinds[name], v))
            want.add((s.snapshot_id, i, *fields, s.poll_timestamp))
    got = {tuple(r)[:-1] for r in jobs.decode_snapshots(spark, sf01).collect()}
    assert got == want


def test_preview_matches_python(spark, sf01):
    snaps = read_table(spark, sf01, "state_snapshots").collect()
    want = set()
    for s in snaps:
        try:
            doc = json.loads(s.payload)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        states = doc.get("states")
        states = states if isinstance(states, list) else []
        if not states:
            want.add((s.snapshot_id, doc.get("time"), 0, None))
        for pos, vec in enumerate(states[:3], start=1):
            want.add((s.snapshot_id, doc.get("time"), len(states), pos))
    got = {(r.snapshot_id, r.api_time, r.vector_count, r.position)
           for r in jobs.preview_snapshots(spark, sf01).collect()}
    assert got == want


def test_published_messages_round_trip(spark, sf01):
    from aerolens.sources.snapshots import decode_snapshots, filter_bbox

    published = jobs.poll_to_messages(spark, sf01)
    fields = [c for c in MESSAGE_SCHEMA.fieldNames() if c != "ingested_at"]
    got = sorted(map(repr, (tuple(r) for r in published.select("snapshot_id", *fields).collect())))
    vectors = filter_bbox(decode_snapshots(read_table(spark, sf01, "state_snapshots")))
    want = sorted(map(repr, (tuple(r) for r in vectors.select("snapshot_id", *fields).collect())))
    assert got == want
    keys = {(r.msg_key, r.icao24) for r in published.select("msg_key", "icao24").collect()}
    assert all(k == (i if i else "unknown") for k, i in keys)
    assert published.select("ingested_at").distinct().count() == 1

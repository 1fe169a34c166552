"""Versions of published marts, refreshes by changed day and violations kept per partition."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerolens.operators.quality import Check, count_failures, declared_checks
from aerolens.plans import  jobs
from aerolens.plans.violations import recount
from aerolens.sources import lake, messages
from aerolens.sources.notes import read_note, write_note
from aerolens.sources.tables import read_table
from aerolens.streaming import live
from tests.oracle import rows_of

AS_OF = "2025-04-28 00:00:00"


def same(a, b):
    cols = list(a.columns)
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_a_note_is_replaced_whole(spark):
    path = f"{tempfile.mkdtemp(prefix='note-')}/n"
    assert read_note(spark, path) is None
    for value in ({"a": 1}, {"b": ["é"]}):
        write_note(spark, path, value)
        assert read_note(spark, path) == value
    assert [f for f in os.listdir(os.path.dirname(path)) if not f.startswith(".")] == ["n"]


def test_kept_violations_equal_a_full_count_whatever_days_change(spark):
    checks = [Check(1, "t", "v", "not_null"), Check(2, "t", "v", "accepted_values", ("a", "b")), Check(3, "t", "v", "unique")]
    day = [dt.date(2025, 1, n) for n in range(1, 5)]
    steps = [([(day[0], "a"), (day[0], None), (day[1], "b"), (day[1], "c")], None),
             ([(day[0], "a"), (day[1], "a"), (day[1], "c"), (day[2], "c")], [day[0], day[1], day[2]]),
             ([(day[0], "a"), (day[1], "a"), (day[1], "c"), (day[2], None), (day[2], None)], [day[2]]),
             ([(day[0], "a"), (day[2], None), (day[2], None)], [day[1], day[3]]), ([(day[0], "a"), (day[2], None), (day[2], None)], []),
             ([], [day[0], day[2]])]
    counts, store = {}, tempfile.mkdtemp(prefix="values-")
    for rows, changed in steps:
        table = spark.createDataFrame(rows, "ingested_date date, v string")
        for _ in range(2):  # a repeated refresh changes nothing
            assert recount(table, checks, changed, counts, store) == count_failures(table, checks)
    assert recount(table, [Check(2, "t", "v", "accepted_values", ())], [], counts, store) == {2: 0}


def live_paths(name):
    run = tempfile.mkdtemp(prefix=name)
    return live.LivePaths(*(f"{run}/{n}" for n in ["lake", "raw", "marts", "bad", "work", "ckpt"]))


def test_a_failed_live_run_raises(spark, monkeypatch):
    stream = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    with pytest.raises(Exception, match="value"):  # no columns of a topic
        live.run_live(stream, live_paths("fails-"), [], interval_seconds=1, ticks=60)


def test_only_a_fields_own_json_type_and_decimal_notation_count(spark):
    texts = ['{"on_ground": true, "x": {"on_ground": "y"}, "velocity": "0x1p3", "latitude": " 1e1 "}', '{"on_ground": "true", "spi": false}',
             '{"x": {"on_ground": true}, "latitude": "+.5", "poll_timestamp": "7."}']
    rows = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "v binary")
    found = [tuple(r) for r in messages.decode_messages(rows, "v").select("on_ground", "spi", "velocity", "latitude", "poll_timestamp").collect()]
    assert found == [(True, None, None, 10.0, None), (None, False, None, None, None), (None, None, None, 0.5, 7)]


def test_a_repaired_lake_keeps_added_fields(spark, odd):
    rows = read_table(spark, odd, "lake_states").withColumn("category", F.lit(4))
    run = tempfile.mkdtemp(prefix="repair-")
    rows.write.parquet(f"{run}/lake_states.parquet")
    fixed = jobs.repair_lake(spark, run)
    assert fixed.where("category = 4").count() == rows.count() and "file_name" not in fixed.columns


@pytest.mark.parametrize("job", ["live_refresh", "incremental_holding_refresh", "incremental_hourly_refresh", "drain_report", "repair_lake"])
def test_jobs_on_empty_tables_return_no_rows(spark, odd, job):
    run = tempfile.mkdtemp(prefix="empty-")
    for name in ("state_messages", "raw_states", "lake_states"):
        read_table(spark, odd, name).limit(0).write.parquet(f"{run}/{name}.parquet")
    read_table(spark, odd, "declared_checks").write.parquet(f"{run}/declared_checks.parquet")
    assert getattr(jobs, job)(spark, run).count() == 0

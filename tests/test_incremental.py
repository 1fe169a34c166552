"""Refreshing marts after a day reload equals a full rebuild, rewriting only changed days."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from aerolens.operators import marts
from aerolens.operators.staging import stage_states
from aerolens.sources import lake
from tests.oracle import rows_of

DAY = dt.date(2025, 3, 17)


def same(a, b):
    cols = list(a.columns)
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_emptied_day_partition_is_cleared(spark):
    from aerolens.streaming.tables import replace_partitions

    path = tempfile.mkdtemp(prefix="parts-") + "/t"
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)],
                               "d date, v int")
    df.write.partitionBy("d").parquet(path)
    replace_partitions(df.where(F.col("v") == 99), path, ["d"], [(dt.date(2024, 1, 1),)])
    got = [r.v for r in spark.read.parquet(path).collect()]
    assert got == [2]

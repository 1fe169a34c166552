"""Violation counts kept per partition, so that a refresh checks only what changed.

not_null and accepted_values break within a row, so their counts add up over days.
A value can repeat on another day; for unique checks the values of each day are
therefore kept with their counts, in buckets by value, and only buckets that hold a
value of a changed day are counted again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.operators.quality import Check, violation_sql
from aerolens.schemas import columns
from aerolens.streaming.tables import finish_replacements, read_table_or_empty, replace_partitions

BUCKETS = 64
VALUES = columns("value string, ingested_date date, n bigint, bucket int")

Counts = dict[str, dict[str, int]]


def _name(check: Check) -> str:
    """Names a check by all it says, so that a changed declaration is counted anew."""
    return repr((check.check_id, check.column_name, check.check_kind, check.accepted_values))


def _of_days(rows: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    return rows if days is None else rows.where(F.col("ingested_date").isin(list(days)))


def _count_repeats(rows: DataFrame, check: Check, days: Sequence[dt.date] | None, path: str, known: dict[str, int]) -> dict[str, int]:
    """Repeated rows per bucket of values, once the rows of ``days`` replaced the stored ones."""
    spark = rows.sparkSession
    finish_replacements(spark, path)
    fresh = (_of_days(rows, days).where(F.col(check.column_name).isNotNull())
             .groupBy(F.col(check.column_name).cast("string").alias("value"), "ingested_date").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("bucket", F.expr(f"CAST(pmod(xxhash64(value), {BUCKETS}) AS INT)")).persist())
    stored = read_table_or_empty(spark, path, VALUES).select(*VALUES.fieldNames())
    stale = _of_days(stored, days)
    touched = [r["bucket"] for r in fresh.select("bucket").union(stale.select("bucket")).distinct().collect()]
    changed = [r["bucket"] for r in fresh.exceptAll(stale).union(stale.exceptAll(fresh)).select("bucket").distinct().collect()]
    if changed:
        rest = stored.where(F.lit(days is not None) & ~F.col("ingested_date").isin(list(days or [])))
        replace_partitions(rest.unionByName(fresh).where(F.col("bucket").isin(changed)), path, ["bucket"], [(b,) for b in changed])
    fresh.unpersist()
    repeats = (read_table_or_empty(spark, path, VALUES).where(F.col("bucket").isin(touched))
               .groupBy("bucket", "value").agg(F.sum("n").alias("n")).where("n > 1").groupBy("bucket").agg(F.sum("n").alias("n")))
    kept = {bucket: n for bucket, n in known.items() if int(bucket) not in touched}
    return kept | {str(r["bucket"]): r["n"] for r in repeats.collect()}


def recount(rows: DataFrame, checks: Sequence[Check], days: Sequence[dt.date] | None, counts: Counts, store: str) -> dict[int, int]:
    """Violations of every check over a whole relation with an ``ingested_date``, by check id.

    Only the rows of ``days`` have changed since ``counts`` was filled (None: all may have), and only those are
    read.  ``counts`` holds {check: {day or bucket: violations}} without zeros and is updated; the
    values of unique checks are kept in tables below ``store``.
    """
    new = [c for c in checks if _name(c) not in counts]
    for some, scope in ((new, None), ([c for c in checks if c not in new], days)):
        by_row = [c for c in some if c.check_kind != "unique"]
        if by_row and scope != []:
            found = _of_days(rows, scope).groupBy("ingested_date").agg(
                *(F.expr(f"{violation_sql(c)} AS c{c.check_id}") for c in by_row)).collect()
            again = None if scope is None else {str(d) for d in scope}
            for c in by_row:
                kept = {} if again is None else {d: n for d, n in counts[_name(c)].items() if d not in again}
                counts[_name(c)] = kept | {str(r["ingested_date"]): r[f"c{c.check_id}"] for r in found if r[f"c{c.check_id}"]}
        for c in some:
            if c.check_kind == "unique" and scope != []:
                known = {} if scope is None else counts[_name(c)]
                counts[_name(c)] = _count_repeats(rows, c, scope, f"{store}/{c.relation}-{c.column_name}", known)
    return {c.check_id: sum(counts[_name(c)].values()) for c in checks}

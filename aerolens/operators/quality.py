"""Declared data-quality checks: not_null, unique and accepted_values.

Each check counts its violations; a check passes when the count is 0.  All
not_null and accepted_values checks of one relation run in a single
aggregation pass; a unique check needs its own grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    check_id: int
    relation: str
    column_name: str
    check_kind: str
    accepted_values: tuple[str, ...] | None = None


def declared_checks(checks: DataFrame) -> list[Check]:
    """The check declarations (a small, fixed configuration table), in id order."""
    rows = checks.orderBy("check_id").collect()
    return [Check(int(r["check_id"]), r["relation"], r["column_name"], r["check_kind"],
                  tuple(r["accepted_values"]) if r["accepted_values"] is not None else None)
            for r in rows]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Violations of not_null: rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Violations of unique: non-null values occurring more than once, with counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Violations of accepted_values: non-null values outside the list, with counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")))


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def violation_sql(check: Check) -> str:
    """The number of violations among the rows of a group, for checks that break within a row."""
    c = f"`{check.column_name}`"
    if check.check_kind == "not_null":
        return f"count_if({c} IS NULL)"
    if check.check_kind == "accepted_values":
        values = ", ".join(_quote(v) for v in (check.accepted_values or ()))
        inside = f"{c} IN ({values})" if values else "false"
        return f"count_if({c} IS NOT NULL AND NOT ({inside}))"
    raise ValueError(f"unsupported check kind {check.check_kind!r}")


def count_failures(df: DataFrame, checks: Sequence[Check]) -> dict[int, int]:
    """Violation counts of the checks of one relation, keyed by check id."""
    out: dict[int, int] = {}
    simple = [c for c in checks if c.check_kind != "unique"]
    if simple:
        row = df.agg(*[F.expr(f"{violation_sql(c)} AS c{c.check_id}") for c in simple]).first()
        for c in simple:
            out[c.check_id] = int(row[f"c{c.check_id}"])
    for c in checks:
        if c.check_kind == "unique":
            dup = check_unique(df, c.column_name).agg(F.sum("n").alias("rows")).first()
            out[c.check_id] = int(dup["rows"] or 0)
    return out


def set_aside(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """Splits rows into those that keep to all checks of their relation and those that break one."""
    tests = []
    for check in checks:
        column = F.col(check.column_name)
        if check.check_kind == "not_null":
            tests.append(column.isNull())
        elif check.check_kind == "accepted_values":
            tests.append(column.isNotNull() & ~column.isin(list(check.accepted_values or ())))
        else:
            mark = f"_repeated_{check.check_id}"
            df = df.join(check_unique(df, check.column_name).select(F.col(check.column_name).alias(mark)),
                         column == F.col(mark), "left")
            tests.append(F.col(mark).isNotNull())
    broken = F.lit(False)
    for test in tests:
        broken = broken | test
    marked = df.withColumn("_broken", broken)
    helpers = [c for c in marked.columns if c == "_broken" or c.startswith("_repeated_")]
    return marked.where(~F.col("_broken")).drop(*helpers), marked.where("_broken").drop(*helpers)

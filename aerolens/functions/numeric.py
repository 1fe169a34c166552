"""Rounding and exact averaging as Spark SQL expressions.

Every reported measure is rounded half away from zero.  Spark's ``round``
rounds the decimal text of a double while other engines round its binary
value, so the two disagree on a fraction of inputs; the floor-based form below
rounds the binary value the same way everywhere.  Averages of already rounded
inputs often sit on a rounding tie, where summation order would decide the
last digit, so means are computed from exact integer or decimal sums.

Each builder takes SQL text (a column name or an expression) and returns SQL
text; the same-named functions without ``_sql`` wrap it in a ``Column``.
Building whole projections as text lets Spark parse them in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _finite_sql(x: str) -> str:
    return f"(NOT isnan({x}) AND abs({x}) != double('Infinity'))"


def round_half_away_sql(x: str, scale: int) -> str:
    """``x`` rounded to ``scale`` places, halves away from zero; NULL, NaN and
    infinities pass through."""
    f = f"{float(10**scale)!r}D"
    return (f"(CASE WHEN {_finite_sql(x)} THEN signum({x}) * "
            f"(CAST(floor(abs({x}) * {f} + 0.5D) AS DOUBLE) / {f}) ELSE {x} END)")


def round_half_away(x: str, scale: int) -> Column:
    return F.expr(round_half_away_sql(x, scale))


def quantize_sql(x: str, places: int) -> str:
    """A double as a whole number of ``10**-places`` units (NULL for NULL/NaN)."""
    scaled = f"({x}) * {float(10**places)!r}D"
    return f"(CASE WHEN {_finite_sql(x)} THEN CAST({round_half_away_sql(scaled, 0)} AS BIGINT) END)"


def rounded_quotient_sql(num: str, den: str) -> str:
    """``num / den`` for integers, rounded half away from zero to a whole number.

    Both operands are exact integers, so the one double division is correctly
    rounded and ties are detected exactly.  NULL when ``den`` is NULL or 0.
    """
    q = f"(CAST(abs({num}) AS DOUBLE) / CAST(abs({den}) AS DOUBLE))"
    return (f"(CASE WHEN {den} != 0 THEN signum({num}) * signum({den}) * "
            f"CAST(floor({q} + 0.5D) AS DOUBLE) END)")


def rounded_ratio_sql(num: str, den: str, scale: int) -> str:
    """``num / den`` for integer expressions, rounded half away from zero to ``scale`` places."""
    factor = 10**scale
    return f"({rounded_quotient_sql(f'({num}) * {factor}', den)} / {float(factor)!r}D)"


def rounded_ratio(num: str, den: str, scale: int) -> Column:
    return F.expr(rounded_ratio_sql(num, den, scale))


class ExactMean:
    """Mean of a column, rounded half away from zero, whatever the order of its rows.

    Inputs that are already rounded to ``quantum`` places are summed as whole
    ``10**-quantum`` units and divided once.  Without ``quantum`` they are averaged
    unrounded, as decimals.  ``parts_sql`` are the aggregate expressions for a
    ``groupBy().agg``; ``result_sql`` is the rounded mean over their output (NULL when
    every input is NULL or not finite).  ``quantum`` must be at least ``scale``.
    """

    def __init__(self, value: str, name: str, scale: int, quantum: int | None = None):
        if quantum is not None and quantum < scale:
            raise ValueError("quantum must be at least scale")
        self.value, self.name, self.scale, self.quantum = value, name, scale, quantum
        self._mean, self._sum, self._count = f"__{name}_mean", f"__{name}_sum", f"__{name}_n"

    def parts_sql(self) -> list[str]:
        if self.quantum is None:
            return [f"avg(try_cast({self.value} AS DECIMAL(30, 15))) AS {self._mean}"]
        q = quantize_sql(self.value, self.quantum)
        return [f"sum({q}) AS {self._sum}", f"count({q}) AS {self._count}"]

    def result_sql(self) -> str:
        if self.quantum is None:
            return f"CAST(round({self._mean}, {self.scale}) AS DOUBLE) AS {self.name}"
        den = f"{self._count} * {10 ** (self.quantum - self.scale)}"
        return (f"({rounded_quotient_sql(self._sum, den)} / {float(10**self.scale)!r}D) "
                f"AS {self.name}")


def ms_to_knots_sql(x: str, factor: float = 1.94384) -> str:
    """Ground speed in knots from m/s, one decimal place; NULL stays NULL."""
    return round_half_away_sql(f"({x}) * {factor!r}D", 1)


def ms_to_knots(x: str, factor: float = 1.94384) -> Column:
    return F.expr(ms_to_knots_sql(x, factor))


def meters_to_feet_sql(x: str, factor: float = 3.28084) -> str:
    """Altitude in feet from metres, rounded to a whole number, still a double."""
    return round_half_away_sql(f"({x}) * {factor!r}D", 0)


def meters_to_feet(x: str, factor: float = 3.28084) -> Column:
    return F.expr(meters_to_feet_sql(x, factor))

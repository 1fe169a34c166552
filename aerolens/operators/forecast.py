"""Forecasts of hourly aircraft counts for a week from the whole weeks before it.

Traffic repeats by the hour of the week, but a few weeks give each such hour only a few counts.  A linear
model therefore weighs the mean of the hour itself against those of its neighbours, of the
same time on other days and of its day.  It learns the weights from history by forecasting every hour
from all others.  The model is stored, so that later weeks can be forecast without history of before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.operators.marts import timestamp_sql, within_radius

FEATURES = ["same_hour", "neighbours", "same_time", "same_day"]


def hourly_counts(staged: DataFrame, start: dt.datetime, weeks: int, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Different aircraft near the airport in every hour of some weeks from ``start``, 0 where there are none.

    Returns traffic_hour, aircraft, and ``slot``, the hour within its week.
    """
    hours = staged.sparkSession.range(168 * weeks).selectExpr(
        f"{timestamp_sql(start)} + make_dt_interval(0, CAST(id AS INT)) AS traffic_hour", "id % 168 AS slot")
    until = start + dt.timedelta(weeks=weeks)
    counts = (within_radius(staged, cfg).where(f"ingested_at >= {timestamp_sql(start)} AND ingested_at < {timestamp_sql(until)}")
              .groupBy(F.expr("date_trunc('HOUR', ingested_at)").alias("traffic_hour"))
              .agg(F.expr("count(DISTINCT icao24) AS aircraft")))
    return hours.join(counts, "traffic_hour", "left").selectExpr("traffic_hour", "coalesce(aircraft, 0L) AS aircraft", "slot")


def slot_features(history: DataFrame, weeks: int, leave_out: bool) -> DataFrame:
    """The means that a forecast is made from, for every hour of a week.

    With ``leave_out`` there is one row per hour of ``history`` instead, whose own count is in none of its means.
    """
    own, less = ("aircraft", 1) if leave_out else ("0", 0)
    slots = history.groupBy("slot").agg(F.sum("aircraft").alias("total")).selectExpr(
        "slot", "total",
        # The week is a circle: its last hour comes before its first.
        "coalesce(lag(total) OVER (ORDER BY slot), last_value(total) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS before",
        "coalesce(lead(total) OVER (ORDER BY slot), first_value(total) OVER (ORDER BY slot)) AS after",
        "sum(total) OVER (PARTITION BY slot % 24) AS of_time", "sum(total) OVER (PARTITION BY slot div 24) AS of_day")
    rows = history.join(slots, "slot") if leave_out else slots
    return rows.selectExpr(
        *(["traffic_hour", "CAST(aircraft AS DOUBLE) AS aircraft"] if leave_out else []), "slot",
        f"(total - {own}) / {float(weeks - less)}D AS same_hour", f"(before + after) / {2.0 * weeks}D AS neighbours",
        f"(of_time - {own}) / {7.0 * weeks - less}D AS same_time", f"(of_day - {own}) / {24.0 * weeks - less}D AS same_day")


def train_forecast(history: DataFrame, weeks: int, path: str) -> PipelineModel:
    """Learns from at least two whole weeks of hourly counts and stores the model at ``path``."""
    if weeks < 2:
        raise ValueError("a forecast needs two whole weeks of history")
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             LinearRegression(featuresCol="features", labelCol="aircraft", predictionCol="predicted", regParam=0.1, solver="normal")]
    model = Pipeline(stages=steps).fit(slot_features(history, weeks, leave_out=True))
    model.save(path)
    return model


def forecast_week(history: DataFrame, weeks: int, path: str) -> DataFrame:
    """The week after ``history`` by the model stored at ``path``: slot, the plain mean of that hour, and the forecast."""
    return PipelineModel.load(path).transform(slot_features(history, weeks, leave_out=False)).selectExpr(
        "slot", "same_hour AS baseline_aircraft", "greatest(predicted, 0.0D) AS predicted_aircraft")

"""Forecasts of hourly counts: their baseline, their error on later weeks, and independence of those."""

import datetime as dt
import math
import random
import tempfile

import pytest

from aerolens.operators import forecast
from aerolens.plans import jobs


def test_forecast_beats_the_mean_of_few_weeks(spark):
    draw = random.Random(7)
    start = dt.datetime(2024, 1, 1)

    def count(hour):  # made-up traffic: busy middays, quiet weekends, noise
        return round(max(0, (20 + 15 * math.sin((hour % 24 - 6) / 12 * math.pi)) * (0.6 if hour % 168 >= 120 else 1) + draw.gauss(0, 4)))

    counts = [count(hour) for hour in range(168 * 5)]
    rows = [(start + dt.timedelta(hours=h), n, h % 168) for h, n in enumerate(counts[:168 * 4])]
    history = spark.createDataFrame(rows, "traffic_hour timestamp, aircraft long, slot long")
    path = f"{tempfile.mkdtemp(prefix='forecast-')}/model"
    forecast.train_forecast(history, 4, path)
    found = {r.slot: r for r in forecast.forecast_week(history, 4, path).collect()}
    assert sorted(found) == list(range(168))
    errors = [0.0, 0.0]
    for slot, came in enumerate(counts[168 * 4:]):
        assert found[slot].baseline_aircraft == pytest.approx(sum(counts[slot:168 * 4:168]) / 4)
        errors[0] += (found[slot].baseline_aircraft - came) ** 2
        errors[1] += (found[slot].predicted_aircraft - came) ** 2
    assert errors[1] < errors[0]


def test_forecast_of_silence_is_zero(spark):
    history = spark.range(336).selectExpr("timestamp_seconds(id * 3600) AS traffic_hour", "0L AS aircraft", "id % 168 AS slot")
    path = f"{tempfile.mkdtemp(prefix='forecast-')}/model"
    forecast.train_forecast(history, 2, path)
    assert {r.predicted_aircraft for r in forecast.forecast_week(history, 2, path).collect()} == {0.0}


def test_forecast_job_is_near_what_came(spark, sf01):
    rows = jobs.traffic_forecast(spark, sf01).collect()
    error = {c: sum((r[c] - r.actual_aircraft) ** 2 for r in rows) for c in ("baseline_aircraft", "predicted_aircraft")}
    assert len(rows) == 168 and error["predicted_aircraft"] <= 1.05 * error["baseline_aircraft"]

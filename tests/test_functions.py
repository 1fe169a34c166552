import pytest
from aerolens.functions import (
    altitude_band,
    clean_callsign,
    distance_km,
    elapsed_minutes,
    elapsed_seconds,
    hold_classification,
    is_peak_hour,
    meters_to_feet,
    ms_to_knots,
    round_half_away,
    rounded_ratio,
    traffic_period,
    trim_text_sql,
    vertical_trend,
    week_start,
)
from aerolens.functions.timeparts import day_of_week


def one(spark, col, schema="x double", values=None):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_round_half_away(spark):
    # Ties are decided on the double's binary value: 1.005 is stored just below
    # the tie and rounds down, 0.125 is exact and rounds away from zero.
    vals = [1.005, 2.5, -2.5, 0.125, -0.125, None, 1.0, 0.0049]
    got = one(spark, round_half_away("x", 2), values=vals)
    assert got == [1.0, 2.5, -2.5, 0.13, -0.13, None, 1.0, 0.0]
    assert one(spark, round_half_away("x", 0), values=[0.5, -0.5, 1.49]) == [1.0, -1.0, 1.0]


def test_rounded_ratio_is_exact_on_ties(spark):
    df = spark.createDataFrame([(1, 8), (3, 40), (2, 3), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n * 100", "d", 1)).collect()]
    assert got == [12.5, 7.5, 66.7, 0.0]


def test_knots_and_feet(spark):
    assert one(spark, ms_to_knots("x"), values=[100.0, None]) == [194.4, None]
    assert one(spark, meters_to_feet("x"), values=[1000.0, None]) == [3281.0, None]


def test_distance(spark):
    df = spark.createDataFrame([(-1.319167, 36.9275), (-0.319167, 36.9275), (None, 36.9)],
                               "lat double, lon double")
    d2 = [r[0] for r in df.select(distance_km("lat", "lon", -1.319167, 36.9275)).collect()]
    d3 = [r[0] for r in df.select(distance_km("lat", "lon", -1.319167, 36.9275,
                                              scale=3)).collect()]
    assert d2 == [0.0, 111.2, None]
    assert d3 == [0.0, 111.195, None]


def test_altitude_band(spark):
    df = spark.createDataFrame(
        [(False, -10.0), (False, 299.0), (False, 300.0), (False, 3000.0), (False, 7500.0),
         (False, None), (True, None), (None, 500.0)], "g boolean, a double")
    got = [r[0] for r in df.select(altitude_band("g", "a")).collect()]
    assert got == ["approach_departure", "approach_departure", "low_altitude", "mid_altitude",
                   "cruise", "unknown", "ground", "low_altitude"]


def test_periods_and_peak(spark):
    hours = [3, 4, 10, 11, 13, 14, 22, 23]
    got = one(spark, traffic_period("x"), "x long", hours)
    assert got == ["off_peak", "morning_peak", "morning_peak", "off_peak", "off_peak",
                   "evening_peak", "evening_peak", "off_peak"]
    assert one(spark, is_peak_hour("x"), "x long", hours + [None]) == \
        [False, True, True, False, False, True, True, False, None]


def test_vertical_trend_and_hold_class(spark):
    assert one(spark, vertical_trend("x"), values=[2.0, 2.01, -2.0, -2.01, None]) == \
        ["level", "climbing", "level", "descending", "level"]
    assert one(spark, hold_classification("x"), "x long", [4, 5, 19, 20, 59, 60]) == \
        ["brief_hold", "standard_hold", "standard_hold", "extended_hold", "extended_hold",
         "significant_delay_proxy"]


def test_trim_and_callsign(spark):
    vals = ["TST1  ", "   ", " \tAB C ", None, "　x "]
    got = one(spark, clean_callsign(trim_text_sql("x")), "x string", vals)
    assert got == ["TST1", None, "AB C", None, "x"]


def test_time_parts(spark):
    df = spark.sql("SELECT timestamp'2024-01-07 12:00:00' AS t, "
                   "timestamp'2024-01-01 00:00:59' AS a, timestamp'2024-01-01 00:05:58' AS b, "
                   "date'2024-01-07' AS d, date'2024-01-08' AS m")
    r = df.select(day_of_week("t"), elapsed_minutes("a", "b"), elapsed_seconds("b", "a"),
                  week_start("d"), week_start("m")).first()
    assert r[0] == 1
    assert r[1] == 4
    assert r[2] == -299
    assert str(r[3]) == "2024-01-01" and str(r[4]) == "2024-01-08"


@pytest.mark.parametrize("x,expected", [(float("nan"), None), (float("inf"), float("inf"))])
def test_round_guards(spark, x, expected):
    got = one(spark, round_half_away("x", 1), values=[x])[0]
    if expected is None:
        assert got != got
    else:
        assert got == expected

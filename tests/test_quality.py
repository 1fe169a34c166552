"""Declared checks and the quality gate."""

import os
import tempfile

from aerolens.operators.quality import Check, count_failures

CHECKS = [
    Check(10, "raw", "icao24", "not_null"),
    Check(20, "staging", "icao24", "not_null"),
    Check(60, "staging", "altitude_band", "accepted_values",
          ("ground", "unknown", "approach_departure", "low_altitude", "mid_altitude", "cruise")),
    Check(70, "hourly_traffic", "traffic_hour", "not_null"),
    Check(140, "holding_events", "hold_classification", "accepted_values",
          ("brief_hold", "standard_hold", "extended_hold", "significant_delay_proxy")),
    Check(160, "active_aircraft", "icao24", "unique"),
]


def test_nulls_pass_unique_and_accepted_values(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("a", "x"), ("a", "ok"), ("b", "ok")],
                               "k string, v string")
    got = count_failures(df, [Check(1, "r", "k", "unique"),
                              Check(2, "r", "v", "accepted_values", ("ok",)),
                              Check(3, "r", "k", "not_null")])
    assert got == {1: 2, 2: 1, 3: 2}

"""Every query with a SQL statement matches it on the smallest and the odd tables."""

import os

import pytest

from aerolens.operators import marts_sql, reports_sql
from aerolens.sources import sources_sql
from aerolens.plans import jobs
from tests.oracle import assert_same

CASES = {
    "stage_states": marts_sql.STAGE_STATES_SQL,
    "hourly_traffic": marts_sql.HOURLY_TRAFFIC_SQL,
    "country_distribution": marts_sql.COUNTRY_DISTRIBUTION_SQL,
    "holding_events": marts_sql.HOLDING_EVENTS_SQL,
    "active_aircraft": marts_sql.ACTIVE_AIRCRAFT_SQL,
}
CASES.update({name: getattr(reports_sql, name.upper() + "_SQL") for name in [
    "daily_traffic_summary", "weekday_hour_profile", "hourly_band_counts",
    "traffic_period_summary", "holding_daily_summary", "hourly_holding_pressure",
    "holding_share_by_country", "aircraft_daily_activity", "top_aircraft_daily",
    "last_known_positions", "new_aircraft_daily", "rejected_rows_report",
    "duplicate_poll_report", "ingest_lag_report", "active_count_by_hour",
    "active_holding_aircraft", "staged_units", "weekly_country_share",
    "hourly_country_traffic", "aircraft_holding_history"]})
CASES["message_replays"] = sources_sql.MESSAGE_REPLAYS_SQL
CASES["misfiled_lake_rows"] = sources_sql.MISFILED_LAKE_ROWS_SQL


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name])

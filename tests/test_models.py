"""Boundary cases of staging and the marts on rows built here."""

import contextlib
import io

from aerolens.operators import marts, reports
from aerolens.operators.staging import stage_states
from tests.rows import raw_df, ts

AS_OF = "2024-01-01 12:00:00"


def test_newer_valid_row_wins_and_invalid_newer_loses(spark):
    rows = [
        {"icao24": "a1", "ingested_at": ts(2024, 1, 1, 10, 0, 2), "velocity": 1.0},
        {"icao24": "a1", "ingested_at": ts(2024, 1, 1, 10, 0, 9), "velocity": 2.0},
        {"icao24": "b2", "ingested_at": ts(2024, 1, 1, 10, 0, 2), "velocity": 3.0},
        {"icao24": "b2", "ingested_at": ts(2024, 1, 1, 10, 0, 9), "velocity": 4.0,
         "longitude": 180.0001},
    ]
    got = {r.icao24: r.velocity for r in stage_states(raw_df(spark, rows)).collect()}
    assert got == {"a1": 2.0, "b2": 3.0}


def test_ties_break_on_last_contact_then_columns(spark):
    t = ts(2024, 1, 1, 10, 0, 2)
    rows = [
        {"icao24": "a1", "ingested_at": t, "last_contact": 5, "velocity": 1.0},
        {"icao24": "a1", "ingested_at": t, "last_contact": 7, "velocity": 2.0},
        {"icao24": "c3", "ingested_at": t, "callsign": None, "velocity": 5.0},
        {"icao24": "c3", "ingested_at": t, "callsign": "AAA", "velocity": 6.0},
    ]
    got = {r.icao24: r.velocity for r in stage_states(raw_df(spark, rows)).collect()}
    assert got == {"a1": 2.0, "c3": 6.0}


def test_null_poll_timestamps_collapse_and_validation(spark):
    rows = [
        {"poll_timestamp": None, "ingested_at": ts(2024, 1, 1, 10, 0, 2)},
        {"poll_timestamp": None, "ingested_at": ts(2024, 1, 1, 10, 1, 2)},
        {"icao24": None},
        {"icao24": "lon180", "longitude": 180.0},
        {"icao24": "lat-91", "latitude": -91.0},
        {"icao24": "nolat", "latitude": None},
        {"icao24": "lat-90", "latitude": -90.0},
    ]
    staged = stage_states(raw_df(spark, rows))
    assert sorted(r.icao24 for r in staged.collect()) == ["abc123", "lat-90", "lon180"]


def test_staging_columns(spark):
    rows = [{"callsign": "   ", "origin_country": " Ethiopia ",
             "ingested_at": ts(2024, 1, 7, 23, 59, 59)}]
    r = stage_states(raw_df(spark, rows)).selectExpr("*", "string(polled_at_ts) AS polled").first()
    assert r.callsign == "" and r.callsign_clean is None and r.origin_country == "Ethiopia"
    assert r.day_of_week == 1 and r.hour_utc == 23 and str(r.ingested_date) == "2024-01-07"
    assert r.distance_km == 0.0 and r.velocity_knots == 194.4
    assert r.polled == "2024-01-01 10:00:00"


def test_hourly_counts_ground_and_airborne_observations(spark):
    rows = [{"icao24": "g1", "on_ground": True, "baro_altitude": None},
            {"icao24": "g2", "on_ground": False},
            {"icao24": "g3", "on_ground": None}]
    h = marts.hourly_traffic(stage_states(raw_df(spark, rows))).first()
    assert (h.total_observations, h.ground_aircraft_count, h.airborne_aircraft_count) == (3, 1, 1)
    assert h.unique_aircraft_count == 3 and h.pct_ground == 33.3


def _hold_rows(times, **extra):
    return [{"icao24": "h1", "poll_timestamp": i, "ingested_at": t, "vertical_rate": None,
             "velocity": None, **extra} for i, t in enumerate(times)]


def test_holding_groups_are_whole_days(spark):
    two = _hold_rows([ts(2024, 1, 2, 6, 0, 0), ts(2024, 1, 2, 6, 1, 0)])
    assert marts.holding_events(stage_states(raw_df(spark, two))).count() == 0
    three = _hold_rows([ts(2024, 1, 2, 6, 0, 0), ts(2024, 1, 2, 6, 1, 0), ts(2024, 1, 2, 18, 0, 0)])
    h = marts.holding_events(stage_states(raw_df(spark, three))).first()
    assert h.holding_duration_minutes == 720 and h.observation_count == 3
    assert h.hold_classification == "significant_delay_proxy"
    assert h.avg_abs_vertical_rate == 0.0 and h.avg_velocity_knots is None
    split = _hold_rows([ts(2024, 1, 2, 23, 58, 0), ts(2024, 1, 2, 23, 59, 0),
                        ts(2024, 1, 3, 0, 0, 30), ts(2024, 1, 3, 0, 1, 0)])
    assert marts.holding_events(stage_states(raw_df(spark, split))).count() == 0


def test_holding_envelope(spark):
    base = [ts(2024, 1, 2, 6, m, 0) for m in range(3)]
    cases = {"mid": {"baro_altitude": 3000.0}, "low": {"baro_altitude": 999.0},
             "fast": {"velocity": 250.0 / 1.94384}, "climb": {"vertical_rate": 2.0},
             "ground": {"on_ground": None}}
    for name, extra in cases.items():
        rows = [{**r, **extra} for r in _hold_rows(base)]
        assert marts.holding_events(stage_states(raw_df(spark, rows))).count() == 0, name
    ok = [{**r, "baro_altitude": 2999.0, "vertical_rate": -1.99, "velocity": 128.0}
          for r in _hold_rows(base)]
    assert marts.holding_events(stage_states(raw_df(spark, ok))).count() == 1


def test_means_round_only_their_result(spark):
    measured = zip(_hold_rows([ts(2024, 1, 2, 6, m, 0) for m in range(3)]),
                   [2000.0494, 2000.0494, 2000.0512], [0.0004, -0.0004, 0.0007])
    rows = [{**r, "baro_altitude": a, "vertical_rate": v} for r, a, v in measured]
    h = marts.holding_events(stage_states(raw_df(spark, rows))).first()
    assert (h.avg_altitude_m, h.avg_abs_vertical_rate) == (2000.1, 0.001)


def test_country_rank_and_share(spark):
    rows = []
    for country, n in [("A", 3), ("B", 3), ("C", 2)]:
        rows += [{"icao24": f"{country}{i}", "origin_country": country} for i in range(n)]
    rows.append({"icao24": "x", "origin_country": None})
    got = {r.origin_country: (r.country_rank_by_aircraft, r.pct_of_daily_traffic)
           for r in marts.country_distribution(stage_states(raw_df(spark, rows))).collect()}
    assert got == {"A": (1, 37.5), "B": (1, 37.5), "C": (3, 25.0)}


def test_rolling_average_within_weekday(spark):
    rows = []
    # Monday 2024-01-01 23:00 has 2 aircraft, Tuesday 00:00 has 9, next Monday 00:00 has 4.
    for i in range(2):
        rows.append({"icao24": f"m{i}", "ingested_at": ts(2024, 1, 1, 23, 0, 0)})
    for i in range(9):
        rows.append({"icao24": f"t{i}", "ingested_at": ts(2024, 1, 2, 0, 0, 0)})
    for i in range(4):
        rows.append({"icao24": f"n{i}", "ingested_at": ts(2024, 1, 8, 0, 0, 0)})
    h = marts.hourly_traffic(stage_states(raw_df(spark, rows))).orderBy("traffic_hour").collect()
    assert [r.rolling_5h_avg_aircraft for r in h] == [3.0, 9.0, 3.0]


def test_active_aircraft_window_and_staleness(spark):
    rows = [
        {"icao24": "far", "latitude": 0.5, "ingested_at": ts(2024, 1, 1, 11, 55, 0)},
        {"icao24": "edge", "ingested_at": ts(2024, 1, 1, 11, 50, 0)},
        {"icao24": "old", "ingested_at": ts(2024, 1, 1, 11, 49, 59)},
        {"icao24": "future", "ingested_at": ts(2024, 1, 1, 12, 0, 5)},
    ]
    got = {r.icao24: r.staleness_seconds
           for r in marts.active_aircraft(stage_states(raw_df(spark, rows)), AS_OF).collect()}
    assert got == {"far": 300, "edge": 600, "future": -5}


def test_active_count_by_hour_routes_rows_to_one_mark(spark):
    rows = [{"icao24": "a", "ingested_at": ts(2024, 1, 1, 10, 50, 0)},
            {"icao24": "b", "ingested_at": ts(2024, 1, 1, 11, 0, 0), "on_ground": True},
            {"icao24": "c", "ingested_at": ts(2024, 1, 1, 10, 49, 0)}]
    got = reports.active_count_by_hour(stage_states(raw_df(spark, rows)), "2024-01-01 10:00:00",
                                       "2024-01-01 12:00:00").orderBy("as_of").collect()
    assert [(r.active_aircraft, r.airborne_aircraft) for r in got] == [(0, 0), (2, 1), (0, 0)]


def test_top_aircraft_daily_limits_to_ten(spark):
    rows = [{"icao24": f"a{i:02d}", "poll_timestamp": j} for i in range(12) for j in range(i + 1)]
    top = reports.top_aircraft_daily(stage_states(raw_df(spark, rows))).orderBy("rank").collect()
    assert len(top) == 10 and top[0].icao24 == "a11" and top[0].observations == 12


def test_duplicate_and_rejected_reports(spark):
    rows = [{}, {}, {"last_contact": 1}, {"icao24": None, "latitude": None}]
    d = reports.duplicate_poll_report(raw_df(spark, rows)).first()
    assert (d.rows, d.distinct_rows, d.distinct_keys, d.exact_repeats, d.repeated_keys) == \
        (4, 3, 2, 1, 2)
    r = reports.rejected_rows_report(raw_df(spark, rows)).first()
    assert (r.null_icao24, r.bad_latitude, r.rejected, r.kept) == (1, 1, 1, 3)


def test_no_python_evaluation_in_plans(spark, sf001):
    from aerolens.plans import jobs

    for name in ["stage_states", "hourly_traffic", "holding_events", "active_aircraft",
                 "daily_traffic_summary", "decode_snapshots", "bad_messages"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_active_aircraft_filters_before_shuffle(spark, sf001):
    from aerolens.plans import jobs

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.active_aircraft(spark, sf001).explain(mode="formatted")
    pushed = buf.getvalue().split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(ingested_at" in pushed


BATCH_JOBS = [
    "stage_states", "hourly_traffic", "country_distribution", "holding_events",
    "active_aircraft", "daily_traffic_summary", "weekday_hour_profile", "hourly_band_counts",
    "traffic_period_summary", "holding_daily_summary", "hourly_holding_pressure",
    "holding_share_by_country", "aircraft_daily_activity", "top_aircraft_daily",
    "last_known_positions", "new_aircraft_daily", "rejected_rows_report",
    "duplicate_poll_report", "ingest_lag_report", "active_count_by_hour",
    "active_holding_aircraft", "staged_units", "weekly_country_share", "hourly_country_traffic",
    "aircraft_holding_history", "approx_hourly_aircraft", "approx_daily_country_aircraft",
    "approx_altitude_quantiles", "decode_snapshots", "preview_snapshots", "bad_messages",
    "message_replays", "ingest_metrics", "misfiled_lake_rows"]


def test_every_batch_plan_stays_in_the_jvm(spark, sf001):
    from aerolens.plans import jobs

    for name in BATCH_JOBS:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_deduplication_reduces_before_the_shuffle(spark, sf001):
    from aerolens.plans import jobs

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.stage_states(spark, sf001).explain()
    plan = buf.getvalue()
    partial = plan.index("row_number(), 1, Partial")
    exchange = plan.index("Exchange hashpartitioning(icao24")
    assert exchange < partial  # the partial top-1 sits below (before) the shuffle

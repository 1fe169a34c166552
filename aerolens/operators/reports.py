"""Reports derived from staging and the marts: daily summaries, profiles,
drill-downs, ingest health and per-aircraft histories.

All of them are aggregates whose size is bounded by days, hours, countries or
aircraft, never by the number of observations; each groups with partial
(map-side) aggregation first, so a hot aircraft is reduced inside every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.functions import (
    great_circle_km_sql,
    hour_floor_sql,
    is_peak_hour_sql,
    meters_to_feet_sql,
    round_half_away_sql,
    traffic_period_sql,
    week_start_sql,
)
from aerolens.operators.marts import (
    holding_test_sql,
    latest_positions,
    timestamp_sql,
    within_radius,
)
from aerolens.operators.staging import STAGED_TIE_ORDER, latest_per_key


def _agg(df: DataFrame, keys: list[str], exprs: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(e) for e in exprs])


def daily_traffic_summary(staged: DataFrame, holds: DataFrame,
                          cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One line per ingest day near the airport, with its hold count and busiest hour."""
    near = within_radius(staged, cfg)
    daily = _agg(near, ["ingested_date"], [
        "count(DISTINCT icao24) AS unique_aircraft", "count(1) AS total_observations",
        "count_if(on_ground) AS ground_observations",
        "count_if(NOT on_ground) AS airborne_observations",
        "CAST(size(collect_set(origin_country)) AS BIGINT) AS unique_countries"])
    # Busiest hour: most distinct aircraft, the earliest hour on a tie.
    per_hour = _agg(near, ["ingested_date", "hour_utc"], ["count(DISTINCT icao24) AS n"])
    busiest = _agg(per_hour, ["ingested_date"], [
        "max(named_struct('n', n, 'neg_hour', -hour_utc)) AS best"]) \
        .selectExpr("ingested_date", "CAST(-best.neg_hour AS BIGINT) AS busiest_hour")
    hold_days = _agg(holds, ["ingested_date"], ["count(1) AS holding_events"])
    return (daily.join(hold_days, "ingested_date", "left").join(busiest, "ingested_date", "left")
            .selectExpr("ingested_date", "unique_aircraft", "total_observations",
                        "ground_observations", "airborne_observations", "unique_countries",
                        "CAST(coalesce(holding_events, 0) AS BIGINT) AS holding_events",
                        "busiest_hour"))


def weekday_hour_profile(hourly: DataFrame) -> DataFrame:
    """Typical traffic per weekday and hour over the hourly mart (empty hours are absent)."""
    return _agg(hourly, ["day_of_week", "hour_utc"], [
        "count(1) AS hours_observed",
        "avg(CAST(unique_aircraft_count AS DOUBLE)) AS avg_unique_aircraft",
        "max(unique_aircraft_count) AS max_unique_aircraft",
        "avg(CAST(total_observations AS DOUBLE)) AS avg_total_observations"])


def hourly_band_counts(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Observations and aircraft per hour and altitude band near the airport."""
    near = within_radius(staged, cfg).selectExpr(
        "*", hour_floor_sql("ingested_at") + " AS traffic_hour")
    return _agg(near, ["traffic_hour", "altitude_band"], [
        "count(1) AS observations", "count(DISTINCT icao24) AS unique_aircraft"])


def traffic_period_summary(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily traffic split into morning peak, evening peak and off-peak."""
    near = within_radius(staged, cfg).selectExpr(
        "*", traffic_period_sql("hour_utc", cfg) + " AS traffic_period")
    return _agg(near, ["ingested_date", "traffic_period"], [
        "CAST(size(collect_set(hour_utc)) AS BIGINT) AS active_hours", "count(1) AS observations",
        "count(DISTINCT icao24) AS unique_aircraft"])


def holding_daily_summary(holds: DataFrame) -> DataFrame:
    """Count and duration of holds per day and class."""
    return _agg(holds, ["ingested_date", "hold_classification"], [
        "count(1) AS events", "count(DISTINCT icao24) AS aircraft",
        "CAST(sum(holding_duration_minutes) AS BIGINT) AS total_minutes",
        "avg(CAST(holding_duration_minutes AS DOUBLE)) AS avg_minutes",
        "max(holding_duration_minutes) AS max_minutes"])


def hourly_holding_pressure(hourly: DataFrame, holds: DataFrame) -> DataFrame:
    """Holds started per traffic hour and their ratio to the aircraft present."""
    started = _agg(holds.selectExpr(hour_floor_sql("holding_start") + " AS traffic_hour"),
                   ["traffic_hour"], ["count(1) AS holds_started"])
    return (hourly.select("traffic_hour", "unique_aircraft_count")
            .join(started, "traffic_hour", "left")
            .selectExpr("traffic_hour", "unique_aircraft_count",
                        "CAST(coalesce(holds_started, 0) AS BIGINT) AS holds_started",
                        "CAST(coalesce(holds_started, 0) AS DOUBLE) / unique_aircraft_count "
                        "AS hold_ratio"))


def holding_share_by_country(countries: DataFrame, holds: DataFrame) -> DataFrame:
    """Share of each country's daily aircraft that held (exact country match)."""
    holding = _agg(holds.where("origin_country IS NOT NULL"), ["ingested_date", "origin_country"],
                   ["count(DISTINCT icao24) AS holding_aircraft"])
    return (countries.select("ingested_date", "origin_country", "unique_aircraft")
            .join(holding, ["ingested_date", "origin_country"], "left")
            .selectExpr("ingested_date", "origin_country", "unique_aircraft",
                        "CAST(coalesce(holding_aircraft, 0) AS BIGINT) AS holding_aircraft",
                        "CAST(coalesce(holding_aircraft, 0) AS DOUBLE) * 100.0D / unique_aircraft "
                        "AS holding_share"))


def aircraft_daily_activity(staged: DataFrame) -> DataFrame:
    """Per aircraft and day, at any distance: sightings, closest approach, bands, callsigns.

    The band and callsign sets are bounded by the distinct values of an
    aircraft-day (six bands, a handful of callsigns), not by its rows.
    """
    return _agg(staged, ["icao24", "ingested_date"], [
        "count(1) AS observations", "min(ingested_at) AS first_seen",
        "max(ingested_at) AS last_seen", "min(distance_km) AS min_distance_km",
        "max(baro_altitude) AS max_baro_altitude",
        "sort_array(collect_set(altitude_band)) AS bands",
        "sort_array(collect_set(callsign_clean)) AS callsigns"])


def top_aircraft_daily(staged: DataFrame, n: int = 10,
                       cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``n`` most observed aircraft near the airport each day (ties by address)."""
    counts = _agg(within_radius(staged, cfg), ["ingested_date", "icao24"],
                  ["count(1) AS observations"])
    return (counts.selectExpr(
        "*", "CAST(row_number() OVER (PARTITION BY ingested_date "
             "ORDER BY observations DESC, icao24 ASC) AS BIGINT) AS rank")
        .where(f"rank <= {int(n)}")
        .select("ingested_date", "rank", "icao24", "observations"))


def last_known_positions(staged: DataFrame) -> DataFrame:
    """Each aircraft's latest staged report, however old."""
    return latest_positions(staged).selectExpr(
        "icao24", "callsign_clean AS callsign", "origin_country", "latitude", "longitude",
        "baro_altitude", "on_ground", "velocity_knots", "altitude_band", "distance_km",
        "poll_timestamp", "ingested_at AS last_seen_at")


def new_aircraft_daily(staged: DataFrame) -> DataFrame:
    """Aircraft seen per day and how many of them are seen for the first time."""
    pairs = staged.select("icao24", "ingested_date").distinct()
    seen = _agg(pairs, ["ingested_date"], ["count(1) AS seen_aircraft"])
    first = _agg(_agg(pairs, ["icao24"], ["min(ingested_date) AS ingested_date"]),
                 ["ingested_date"], ["count(1) AS new_aircraft"])
    return (seen.join(first, "ingested_date", "left")
            .selectExpr("ingested_date", "seen_aircraft",
                        "CAST(coalesce(new_aircraft, 0) AS BIGINT) AS new_aircraft"))


_BAD_ICAO = "icao24 IS NULL"
_BAD_LON = "(longitude IS NULL OR NOT longitude BETWEEN -180.0D AND 180.0D)"
_BAD_LAT = "(latitude IS NULL OR NOT latitude BETWEEN -90.0D AND 90.0D)"


def rejected_rows_report(raw: DataFrame) -> DataFrame:
    """Per ingest day: raw rows staging would reject, by reason."""
    g = _agg(raw.selectExpr("*", "to_date(ingested_at) AS ingest_date"), ["ingest_date"], [
        "count(1) AS rows", f"count_if({_BAD_ICAO}) AS null_icao24",
        f"count_if({_BAD_LON}) AS bad_longitude", f"count_if({_BAD_LAT}) AS bad_latitude",
        f"count_if({_BAD_ICAO} OR {_BAD_LON} OR {_BAD_LAT}) AS rejected"])
    return g.selectExpr("*", "rows - rejected AS kept")


def duplicate_poll_report(raw: DataFrame) -> DataFrame:
    """Per ingest day: exact repeated rows and repeated aircraft-poll keys."""
    dated = raw.selectExpr("*", "to_date(ingested_at) AS ingest_date")
    rows = _agg(_agg(dated, ["ingest_date", *raw.columns], ["count(1) AS n"]), ["ingest_date"],
                ["sum(n) AS rows", "count(1) AS distinct_rows"])
    keys = _agg(_agg(dated, ["ingest_date", "icao24", "poll_timestamp"], ["count(1) AS n"]),
                ["ingest_date"], ["count(1) AS distinct_keys"])
    return rows.join(keys, "ingest_date").selectExpr(
        "ingest_date", "CAST(rows AS BIGINT) AS rows", "distinct_rows", "distinct_keys",
        "CAST(rows - distinct_rows AS BIGINT) AS exact_repeats",
        "CAST(rows - distinct_keys AS BIGINT) AS repeated_keys")


def ingest_lag_report(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per ingest day: delay between poll and ingestion, and rows over an hour late."""
    lag = raw.where("poll_timestamp IS NOT NULL").selectExpr(
        "to_date(ingested_at) AS ingest_date",
        "unix_micros(ingested_at) - poll_timestamp * 1000000 AS lag_us")
    g = _agg(lag, ["ingest_date"], [
        "count(1) AS rows", "sum(lag_us) AS sum_us", "max(lag_us) AS max_us",
        f"count_if(lag_us > {int(late_after_seconds) * 1_000_000}) AS late_rows"])
    return g.selectExpr("ingest_date", "rows",
                        "CAST(sum_us AS DOUBLE) / rows / 1e6D AS avg_lag_seconds",
                        "CAST(max_us AS DOUBLE) / 1e6D AS max_lag_seconds", "late_rows")


def active_count_by_hour(staged: DataFrame, start: str | dt.datetime, end: str | dt.datetime,
                         cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replay of the live map: active and airborne aircraft at every hour mark.

    The window of a mark h is [h - active window, h].  The window is shorter
    than an hour, so each row belongs to at most one mark: the first hour mark
    at or after its ingest time.  Rows are routed to that mark, reduced to the
    latest row per mark and aircraft, and counted; a calendar of marks adds
    the zero hours.  No row is compared with more than one mark.
    """
    window_us = int(cfg.active_window_minutes) * 60 * 1_000_000
    floor_h = hour_floor_sql("ingested_at")
    routed = staged.selectExpr(
        *STAGED_TIE_ORDER,
        f"CASE WHEN ingested_at = {floor_h} THEN {floor_h} "
        f"ELSE {floor_h} + INTERVAL 1 HOUR END AS as_of") \
        .where(f"unix_micros(as_of) - unix_micros(ingested_at) <= {window_us}")
    latest = latest_per_key(routed, ["as_of", "icao24"], STAGED_TIE_ORDER)
    counts = _agg(latest, ["as_of"], ["count(1) AS active_aircraft",
                                      "count_if(NOT on_ground) AS airborne_aircraft"])
    marks = staged.sparkSession.range(1).selectExpr(
        f"explode(sequence({timestamp_sql(start)}, {timestamp_sql(end)}, INTERVAL 1 HOUR)) AS as_of")
    return (marks.join(counts, "as_of", "left")
            .selectExpr("as_of",
                        "CAST(coalesce(active_aircraft, 0) AS BIGINT) AS active_aircraft",
                        "CAST(coalesce(airborne_aircraft, 0) AS BIGINT) AS airborne_aircraft"))


def active_holding_aircraft(active: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active aircraft whose latest report meets the holding test."""
    return (active.where(holding_test_sql(cfg))
            .select("icao24", "callsign", "baro_altitude", "velocity_knots", "distance_km",
                    "last_seen_at"))


def staged_units(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unit helpers per staged row: feet, peak-hour flag and three-place distance."""
    d = great_circle_km_sql("latitude", "longitude", cfg.airport_lat, cfg.airport_lon,
                            cfg.earth_radius_km)
    return (staged.selectExpr("icao24", "poll_timestamp", "baro_altitude", "hour_utc",
                              f"{d} AS __distance")
            .selectExpr("icao24", "poll_timestamp",
                        meters_to_feet_sql("baro_altitude", cfg.feet_per_metre) + " AS altitude_ft",
                        is_peak_hour_sql("hour_utc", cfg) + " AS is_peak_hour",
                        round_half_away_sql("__distance", 3) + " AS distance_km_3"))


def weekly_country_share(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly (Monday-based) share of distinct aircraft by origin country near the airport."""
    near = within_radius(staged, cfg).where("origin_country IS NOT NULL") \
        .selectExpr("*", week_start_sql("ingested_date") + " AS week_start")
    g = _agg(near, ["week_start", "origin_country"], ["count(DISTINCT icao24) AS unique_aircraft"])
    return g.selectExpr("*", "CAST(unique_aircraft AS DOUBLE) * 100.0D / "
                             "sum(unique_aircraft) OVER (PARTITION BY week_start) AS share")


def hourly_country_traffic(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct aircraft and observations per hour and origin country near the airport."""
    near = within_radius(staged, cfg).where("origin_country IS NOT NULL") \
        .selectExpr("*", hour_floor_sql("ingested_at") + " AS traffic_hour")
    return _agg(near, ["traffic_hour", "origin_country"], [
        "count(DISTINCT icao24) AS unique_aircraft", "count(1) AS observations"])


def aircraft_holding_history(holds: DataFrame) -> DataFrame:
    """Per aircraft over the whole period: hold days, holds, total and longest minutes."""
    return _agg(holds, ["icao24"], [
        "count(DISTINCT ingested_date) AS hold_days", "count(1) AS holds",
        "CAST(sum(holding_duration_minutes) AS BIGINT) AS total_minutes",
        "max(holding_duration_minutes) AS longest_minutes", "max(holding_end) AS last_hold_end"])


def approx_hourly_aircraft(staged: DataFrame, rsd: float = 0.01,
                           cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """HyperLogLog++ hourly distinct aircraft (relative standard deviation ``rsd``)."""
    near = within_radius(staged, cfg).selectExpr(
        "*", hour_floor_sql("ingested_at") + " AS traffic_hour")
    return _agg(near, ["traffic_hour"], [
        f"approx_count_distinct(icao24, {rsd!r}D) AS approx_unique_aircraft",
        "count(1) AS total_observations"])


def approx_daily_country_aircraft(staged: DataFrame, rsd: float = 0.01,
                                  cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """HyperLogLog++ daily distinct aircraft per origin country near the airport."""
    near = within_radius(staged, cfg).where("origin_country IS NOT NULL")
    return _agg(near, ["ingested_date", "origin_country"], [
        f"approx_count_distinct(icao24, {rsd!r}D) AS approx_unique_aircraft",
        "count(1) AS total_observations"])


def approx_altitude_quantiles(staged: DataFrame, accuracy: int = 10000,
                              cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate hourly median and 90th percentile of airborne altitude near the airport.

    ``percentile_approx`` keeps a bounded quantile sketch per group, with rank
    error at most ``n / accuracy``, and returns input values.
    """
    near = within_radius(staged, cfg).where("NOT on_ground AND baro_altitude IS NOT NULL") \
        .selectExpr("*", hour_floor_sql("ingested_at") + " AS traffic_hour")
    g = _agg(near, ["traffic_hour"], [
        "count(1) AS n",
        f"percentile_approx(baro_altitude, array(0.5D, 0.9D), {int(accuracy)}) AS q"])
    return g.selectExpr("traffic_hour", "n", "q[0] AS p50_altitude_m", "q[1] AS p90_altitude_m")

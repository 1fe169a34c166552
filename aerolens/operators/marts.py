"""The four marts built on staging: hourly traffic, country mix, holds, live map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.functions import (
    ExactMean,
    day_of_week_sql,
    elapsed_minutes_sql,
    elapsed_seconds_sql,
    hold_classification_sql,
    hour_floor_sql,
    hour_of_day_sql,
    rounded_ratio_sql,
    traffic_period_sql,
    vertical_trend_sql,
)
from aerolens.operators.staging import STAGED_TIE_ORDER, latest_per_key


def timestamp_sql(value: str | dt.datetime | None) -> str:
    """A UTC timestamp literal as SQL; ``None`` means the current time."""
    if value is None:
        return "current_timestamp()"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return f"TIMESTAMP '{value}'"


def timestamp_literal(value: str | dt.datetime | None):
    return F.expr(timestamp_sql(value))


def within_radius(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose rounded distance is within the proximity radius."""
    return staged.where(f"distance_km <= {cfg.radius_km!r}D")


def _means(prefix_alt: str, cfg: AirportConfig) -> list[ExactMean]:
    return [ExactMean("baro_altitude", prefix_alt, 1),
            ExactMean("velocity_knots", "avg_velocity_knots", 1, quantum=1),
            ExactMean("distance_km", "avg_distance_km", 2, quantum=2)]


def _agg(grouped, exprs: list[str]) -> DataFrame:
    return grouped.agg(*[F.expr(e) for e in exprs])


def hourly_aggregates(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The hourly mart without its rolling average: every column that depends
    only on the rows of its own hour."""
    means = _means("avg_baro_altitude_m", cfg)
    near = within_radius(staged, cfg).selectExpr(
        "*", hour_floor_sql("ingested_at") + " AS traffic_hour")
    g = _agg(near.groupBy("traffic_hour"), [
        "count(DISTINCT icao24) AS unique_aircraft_count",
        "count(1) AS total_observations",
        "count_if(on_ground) AS ground_aircraft_count",
        "count_if(NOT on_ground) AS airborne_aircraft_count",
        *[p for m in means for p in m.parts_sql()],
        "min(distance_km) AS min_distance_km",
        # Countries form a small bounded set, so a set size is exact and keeps
        # this aggregate to one distinct count (no row expansion).
        "CAST(size(collect_set(origin_country)) AS BIGINT) AS unique_countries_count",
        "count_if(altitude_band = 'approach_departure') AS __n_ad",
        "count_if(altitude_band = 'cruise') AS __n_cruise",
        "count_if(altitude_band = 'ground') AS __n_ground"])
    hour = hour_of_day_sql("traffic_hour")
    return g.selectExpr(
        "traffic_hour", "to_date(traffic_hour) AS ingested_date", f"{hour} AS hour_utc",
        day_of_week_sql("traffic_hour") + " AS day_of_week",
        "unique_aircraft_count", "total_observations", "ground_aircraft_count",
        "airborne_aircraft_count", *[m.result_sql() for m in means],
        "min_distance_km", "unique_countries_count",
        rounded_ratio_sql("__n_ad * 100", "total_observations", 1) + " AS pct_approach_departure",
        rounded_ratio_sql("__n_cruise * 100", "total_observations", 1) + " AS pct_cruise",
        rounded_ratio_sql("__n_ground * 100", "total_observations", 1) + " AS pct_ground",
        traffic_period_sql(hour, cfg) + " AS traffic_period")


def add_rolling_average(hourly: DataFrame) -> DataFrame:
    """``rolling_5h_avg_aircraft``: centred five-row mean of aircraft counts among
    hours of the same weekday ordered by time (empty hours are skipped).

    The window runs over the hourly rows, whose number is bounded by the hours
    of the span, not by the observations.
    """
    return hourly.selectExpr(
        "*", "avg(CAST(unique_aircraft_count AS DOUBLE)) OVER (PARTITION BY day_of_week "
             "ORDER BY traffic_hour ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) "
             "AS rolling_5h_avg_aircraft")


def hourly_traffic(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per non-empty UTC hour of ingest near the airport.

    Counts, exact rounded averages, band shares, the peak period and a centred
    five-row mean of aircraft counts among hours of the same weekday (which
    skips empty hours and reaches into neighbouring weeks).
    """
    return add_rolling_average(hourly_aggregates(staged, cfg))


def country_distribution(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day and origin country near the airport, ranked, with daily share."""
    means = _means("avg_altitude_m", cfg)
    near = within_radius(staged, cfg).where("origin_country IS NOT NULL")
    g = _agg(near.groupBy("ingested_date", "origin_country"), [
        "count(DISTINCT icao24) AS unique_aircraft",
        "count(1) AS total_observations",
        *[p for m in means for p in m.parts_sql()],
        "count_if(on_ground) AS ground_observations",
        "count_if(NOT on_ground) AS airborne_observations"])
    return g.selectExpr(
        "ingested_date", "origin_country", "unique_aircraft", "total_observations",
        *[m.result_sql() for m in means], "ground_observations", "airborne_observations",
        "CAST(rank() OVER (PARTITION BY ingested_date ORDER BY unique_aircraft DESC) AS BIGINT) "
        "AS country_rank_by_aircraft",
        rounded_ratio_sql("unique_aircraft * 100",
                          "sum(unique_aircraft) OVER (PARTITION BY ingested_date)", 2)
        + " AS pct_of_daily_traffic")


def holding_test_sql(cfg: AirportConfig = DEFAULT_CONFIG) -> str:
    """The holding envelope: airborne, slow, level, low and near.

    The band test rejects mid altitudes, so the effective altitude range is
    [hold_alt_min_m, band_low_m).  NULL speed and NULL vertical rate qualify.
    """
    return (f"NOT on_ground AND baro_altitude BETWEEN {cfg.hold_alt_min_m!r}D "
            f"AND {cfg.hold_alt_max_m!r}D "
            f"AND (velocity_knots IS NULL OR velocity_knots < {cfg.hold_max_knots!r}D) "
            f"AND distance_km <= {cfg.radius_km!r}D "
            f"AND abs(coalesce(vertical_rate, 0.0D)) < {cfg.hold_max_abs_vertical_rate!r}D "
            "AND altitude_band IN ('low_altitude', 'approach_departure')")


def holding_candidates(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows in the holding envelope, with ``abs_vertical_rate`` (NULL counts as 0)."""
    return (staged.where(holding_test_sql(cfg))
            .selectExpr("*", "abs(coalesce(vertical_rate, 0.0D)) AS abs_vertical_rate"))


def holding_events(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily holds per aircraft, callsign and country (a group is a whole day)."""
    means = _means("avg_altitude_m", cfg) + [ExactMean("abs_vertical_rate",
                                                       "avg_abs_vertical_rate", 3)]
    g = _agg(holding_candidates(staged, cfg)
             .groupBy("icao24", "callsign_clean", "origin_country", "ingested_date"), [
        "min(ingested_at) AS holding_start", "max(ingested_at) AS holding_end",
        "count(1) AS observation_count", *[p for m in means for p in m.parts_sql()]])
    minutes = elapsed_minutes_sql("holding_start", "holding_end")
    return (g.where(f"observation_count >= {int(cfg.hold_min_observations)}")
            .selectExpr("icao24", "callsign_clean", "origin_country", "ingested_date",
                        "holding_start", "holding_end",
                        f"{minutes} AS holding_duration_minutes", "observation_count",
                        *[m.result_sql() for m in means],
                        hold_classification_sql(minutes, cfg) + " AS hold_classification"))


def seen_since_sql(as_of: str | dt.datetime | None, cfg: AirportConfig = DEFAULT_CONFIG) -> str:
    """``ingested_at`` no older than the active window before ``as_of`` (no upper bound)."""
    return (f"ingested_at >= {timestamp_sql(as_of)} - "
            f"INTERVAL {int(cfg.active_window_minutes)} MINUTES")


def seen_since(as_of: str | dt.datetime | None, cfg: AirportConfig = DEFAULT_CONFIG):
    return F.expr(seen_since_sql(as_of, cfg))


def latest_positions(staged: DataFrame) -> DataFrame:
    """Each aircraft's staged row with the latest ingest (ties as in staging)."""
    return latest_per_key(staged, ["icao24"], STAGED_TIE_ORDER)


def active_aircraft(staged: DataFrame, as_of: str | dt.datetime | None = None,
                    cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest position of every aircraft seen in the window before ``as_of``.

    No radius filter: the live map shows everything the box delivers.
    """
    latest = latest_positions(staged.where(seen_since_sql(as_of, cfg)))
    return latest.selectExpr(
        "icao24", "callsign_clean AS callsign", "origin_country", "latitude", "longitude",
        "baro_altitude", "geo_altitude", "velocity_knots", "true_track", "vertical_rate",
        "on_ground", "altitude_band", "distance_km", "squawk", "ingested_at AS last_seen_at",
        elapsed_seconds_sql("ingested_at", timestamp_sql(as_of)) + " AS staleness_seconds",
        vertical_trend_sql("vertical_rate", cfg) + " AS vertical_trend")

"""Categorical labels derived from measures; ordered cases, first match wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.config import DEFAULT_CONFIG, AirportConfig

# Altitude band labels, lowest first, as reported in staging.
ALTITUDE_BANDS = ["ground", "unknown", "approach_departure", "low_altitude", "mid_altitude", "cruise"]
# Traffic periods of an hour of the day.
TRAFFIC_PERIODS = ["morning_peak", "evening_peak", "off_peak"]
# Hold classes by duration, shortest first.
HOLD_CLASSES = ["brief_hold", "standard_hold", "extended_hold", "significant_delay_proxy"]
# Vertical trends of the live map.
VERTICAL_TRENDS = ["climbing", "descending", "level"]


def altitude_band_sql(on_ground: str, alt: str, cfg: AirportConfig = DEFAULT_CONFIG) -> str:
    """ground / unknown / approach_departure / low_altitude / mid_altitude / cruise."""
    return (f"(CASE WHEN {on_ground} THEN 'ground' WHEN {alt} IS NULL THEN 'unknown' "
            f"WHEN {alt} < {cfg.band_approach_m!r}D THEN 'approach_departure' "
            f"WHEN {alt} < {cfg.band_low_m!r}D THEN 'low_altitude' "
            f"WHEN {alt} < {cfg.band_mid_m!r}D THEN 'mid_altitude' ELSE 'cruise' END)")


def altitude_band(on_ground: str, alt: str, cfg: AirportConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(altitude_band_sql(on_ground, alt, cfg))


def is_peak_hour_sql(hour: str, cfg: AirportConfig = DEFAULT_CONFIG) -> str:
    """True in either peak range (inclusive); NULL for a NULL hour."""
    (m0, m1), (e0, e1) = cfg.morning_peak, cfg.evening_peak
    return f"({hour} BETWEEN {m0} AND {m1} OR {hour} BETWEEN {e0} AND {e1})"


def is_peak_hour(hour: str, cfg: AirportConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(is_peak_hour_sql(hour, cfg))


def traffic_period_sql(hour: str, cfg: AirportConfig = DEFAULT_CONFIG) -> str:
    """morning_peak, evening_peak or off_peak for an hour of the day."""
    (m0, m1), (e0, e1) = cfg.morning_peak, cfg.evening_peak
    return (f"(CASE WHEN {hour} BETWEEN {m0} AND {m1} THEN 'morning_peak' "
            f"WHEN {hour} BETWEEN {e0} AND {e1} THEN 'evening_peak' ELSE 'off_peak' END)")


def traffic_period(hour: str, cfg: AirportConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(traffic_period_sql(hour, cfg))


def vertical_trend_sql(rate: str, cfg: AirportConfig = DEFAULT_CONFIG) -> str:
    """climbing above the threshold, descending below its negative, else level (NULL too)."""
    t = cfg.trend_threshold
    return (f"(CASE WHEN {rate} > {t!r}D THEN 'climbing' WHEN {rate} < {-t!r}D "
            f"THEN 'descending' ELSE 'level' END)")


def vertical_trend(rate: str, cfg: AirportConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(vertical_trend_sql(rate, cfg))


def hold_classification_sql(minutes: str, cfg: AirportConfig = DEFAULT_CONFIG) -> str:
    """Class of a hold by its duration in whole minutes."""
    return (f"(CASE WHEN {minutes} < {cfg.hold_brief_min} THEN 'brief_hold' "
            f"WHEN {minutes} < {cfg.hold_standard_min} THEN 'standard_hold' "
            f"WHEN {minutes} < {cfg.hold_extended_min} THEN 'extended_hold' "
            f"ELSE 'significant_delay_proxy' END)")


def hold_classification(minutes: str, cfg: AirportConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(hold_classification_sql(minutes, cfg))

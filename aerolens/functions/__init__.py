"""Scalar functions: rounding, distance, labels, text and time parts.

Each ``name_sql`` builder returns Spark SQL text over column names or other
expressions; ``name`` returns the same as a ``Column``.
"""

from aerolens.functions.geo import (
    distance_km,
    distance_km_sql,
    great_circle_km_sql,
    in_box_sql,
    valid_position_sql,
)
from aerolens.functions.labels import (
    ALTITUDE_BANDS,
    HOLD_CLASSES,
    TRAFFIC_PERIODS,
    altitude_band,
    altitude_band_sql,
    hold_classification,
    hold_classification_sql,
    is_peak_hour,
    is_peak_hour_sql,
    traffic_period,
    traffic_period_sql,
    vertical_trend,
    vertical_trend_sql,
)
from aerolens.functions.numeric import (
    ExactMean,
    meters_to_feet,
    meters_to_feet_sql,
    ms_to_knots,
    ms_to_knots_sql,
    quantize_sql,
    round_half_away,
    round_half_away_sql,
    rounded_quotient_sql,
    rounded_ratio,
    rounded_ratio_sql,
)
from aerolens.functions.text import (
    clean_callsign,
    clean_callsign_sql,
    empty_to_null_sql,
    trim_text_sql,
)
from aerolens.functions.timeparts import (
    day_of_week,
    day_of_week_sql,
    elapsed_minutes,
    elapsed_minutes_sql,
    elapsed_seconds,
    elapsed_seconds_sql,
    hour_floor_sql,
    hour_of_day_sql,
    week_start,
    week_start_sql,
)

__all__ = [n for n in dir() if not n.startswith("_")]

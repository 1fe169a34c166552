"""Independent DuckDB statements of staging and the marts, used as test oracles.

Each constant is one self-contained query over the input tables registered as
views under their own names (``raw_states``).  They restate the rules of
``staging.py`` and ``marts.py`` in plain SQL: window ``row_number`` for
deduplication, haversine distance, floor-based rounding half away from zero and
means from integer sums.
"""

from __future__ import annotations

# Unicode White_Space characters as DuckDB chr() codes, in code point order.
_WS_CODES = [9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
             8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]
_WS = " || ".join(f"chr({c})" for c in _WS_CODES)


def _round(expr: str, places: int) -> str:
    f = 10**places
    return f"(sign({expr}) * floor(abs({expr}) * {f} + 0.5) / {f})"


def _quotient(num: str, den: str) -> str:
    # An integer quotient rounded half away from zero, from one exact division.
    return f"(sign({num}) * floor(abs({num}) / ({den}) + 0.5))"


def _mean(expr: str, quantum: int, places: int) -> str:
    q = 10**quantum
    s = f"sum(CAST({_round(f'({expr}) * {q}', 0)} AS BIGINT))"
    n = f"count({expr})"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE "
            f"{_quotient(s, f'{n} * {10 ** (quantum - places)}')} / {10**places} END)")


def _pct(num: str, den: str, places: int) -> str:
    return f"({_quotient(f'CAST({num} AS BIGINT) * {100 * 10**places}', den)} / {10**places})"


_TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in [
        "ingested_at", "last_contact", "icao24", "callsign", "origin_country", "time_position",
        "longitude", "latitude", "baro_altitude", "on_ground", "velocity", "true_track",
        "vertical_rate", "sensors", "geo_altitude", "squawk", "spi", "position_source",
        "poll_timestamp"])

_HAVERSINE = (
    "2 * 6371.0088 * asin(sqrt(least("
    "pow(sin(radians(latitude - (-1.319167)) / 2), 2) + "
    "cos(radians(latitude)) * cos(radians(-1.319167)) * "
    "pow(sin(radians(longitude - 36.9275) / 2), 2), 1)))")

STAGED_CTE = f"""
valid_rows AS (
    SELECT * FROM raw_states
    WHERE ingested_at IS NOT NULL AND icao24 IS NOT NULL
      AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_timestamp ORDER BY {_TIE_ORDER}) AS rn
    FROM valid_rows
),
deduped AS (SELECT * FROM ranked WHERE rn = 1),
staged AS (
    SELECT
        icao24,
        trim(callsign, {_WS}) AS callsign,
        trim(origin_country, {_WS}) AS origin_country,
        time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity,
        true_track, vertical_rate, geo_altitude, squawk, spi, position_source, poll_timestamp,
        timezone('UTC', ingested_at) AS ingested_at,
        CAST(timezone('UTC', ingested_at) AS DATE) AS ingested_date,
        make_timestamp(poll_timestamp * 1000000) AS polled_at_ts,
        nullif(trim(callsign, {_WS}), '') AS callsign_clean,
        CASE WHEN on_ground THEN 'ground'
             WHEN baro_altitude IS NULL THEN 'unknown'
             WHEN baro_altitude < 300 THEN 'approach_departure'
             WHEN baro_altitude < 3000 THEN 'low_altitude'
             WHEN baro_altitude < 7500 THEN 'mid_altitude'
             ELSE 'cruise' END AS altitude_band,
        {_round(_HAVERSINE, 2)} AS distance_km,
        {_round('velocity * 1.94384', 1)} AS velocity_knots,
        CAST(hour(timezone('UTC', ingested_at)) AS BIGINT) AS hour_utc,
        CAST(dayofweek(timezone('UTC', ingested_at)) + 1 AS BIGINT) AS day_of_week
    FROM deduped
)"""

STAGE_STATES_SQL = f"WITH {STAGED_CTE}\nSELECT * FROM staged"

HOURLY_TRAFFIC_SQL = f"""WITH {STAGED_CTE},
near AS (SELECT *, date_trunc('hour', ingested_at) AS traffic_hour FROM staged WHERE distance_km <= 120),
agg AS (
    SELECT traffic_hour,
        count(DISTINCT icao24) AS unique_aircraft_count,
        count(*) AS total_observations,
        count(*) FILTER (WHERE on_ground) AS ground_aircraft_count,
        count(*) FILTER (WHERE NOT on_ground) AS airborne_aircraft_count,
        {_mean('baro_altitude', 6, 1)} AS avg_baro_altitude_m,
        {_mean('velocity_knots', 1, 1)} AS avg_velocity_knots,
        {_mean('distance_km', 2, 2)} AS avg_distance_km,
        min(distance_km) AS min_distance_km,
        count(DISTINCT origin_country) AS unique_countries_count,
        {_pct("count(*) FILTER (WHERE altitude_band = 'approach_departure')", 'count(*)', 1)} AS pct_approach_departure,
        {_pct("count(*) FILTER (WHERE altitude_band = 'cruise')", 'count(*)', 1)} AS pct_cruise,
        {_pct("count(*) FILTER (WHERE altitude_band = 'ground')", 'count(*)', 1)} AS pct_ground
    FROM near GROUP BY traffic_hour
)
SELECT traffic_hour, CAST(traffic_hour AS DATE) AS ingested_date,
    CAST(hour(traffic_hour) AS BIGINT) AS hour_utc,
    CAST(dayofweek(traffic_hour) + 1 AS BIGINT) AS day_of_week,
    unique_aircraft_count, total_observations, ground_aircraft_count, airborne_aircraft_count,
    avg_baro_altitude_m, avg_velocity_knots, avg_distance_km, min_distance_km,
    unique_countries_count, pct_approach_departure, pct_cruise, pct_ground,
    CASE WHEN hour(traffic_hour) BETWEEN 4 AND 10 THEN 'morning_peak'
         WHEN hour(traffic_hour) BETWEEN 14 AND 22 THEN 'evening_peak'
         ELSE 'off_peak' END AS traffic_period,
    avg(unique_aircraft_count) OVER (PARTITION BY dayofweek(traffic_hour) ORDER BY traffic_hour
        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS rolling_5h_avg_aircraft
FROM agg"""

COUNTRY_DISTRIBUTION_SQL = f"""WITH {STAGED_CTE},
agg AS (
    SELECT ingested_date, origin_country,
        count(DISTINCT icao24) AS unique_aircraft,
        count(*) AS total_observations,
        {_mean('baro_altitude', 6, 1)} AS avg_altitude_m,
        {_mean('velocity_knots', 1, 1)} AS avg_velocity_knots,
        {_mean('distance_km', 2, 2)} AS avg_distance_km,
        count(*) FILTER (WHERE on_ground) AS ground_observations,
        count(*) FILTER (WHERE NOT on_ground) AS airborne_observations
    FROM staged WHERE distance_km <= 120 AND origin_country IS NOT NULL
    GROUP BY ingested_date, origin_country
)
SELECT *,
    CAST(rank() OVER (PARTITION BY ingested_date ORDER BY unique_aircraft DESC) AS BIGINT)
        AS country_rank_by_aircraft,
    {_pct('unique_aircraft', 'sum(unique_aircraft) OVER (PARTITION BY ingested_date)', 2)}
        AS pct_of_daily_traffic
FROM agg"""

_HOLD_FILTER = """NOT on_ground AND baro_altitude BETWEEN 1000 AND 4500
      AND (velocity_knots IS NULL OR velocity_knots < 250) AND distance_km <= 120
      AND abs(coalesce(vertical_rate, 0)) < 2.0
      AND altitude_band IN ('low_altitude', 'approach_departure')"""

HOLDING_EVENTS_SQL = f"""WITH {STAGED_CTE},
cand AS (SELECT *, abs(coalesce(vertical_rate, 0)) AS abs_vertical_rate FROM staged
    WHERE {_HOLD_FILTER}),
agg AS (
    SELECT icao24, callsign_clean, origin_country, ingested_date,
        min(ingested_at) AS holding_start, max(ingested_at) AS holding_end,
        CAST(floor(epoch_us(max(ingested_at) - min(ingested_at)) / 60000000) AS BIGINT)
            AS holding_duration_minutes,
        count(*) AS observation_count,
        {_mean('baro_altitude', 6, 1)} AS avg_altitude_m,
        {_mean('velocity_knots', 1, 1)} AS avg_velocity_knots,
        {_mean('distance_km', 2, 2)} AS avg_distance_km,
        {_mean('abs_vertical_rate', 6, 3)} AS avg_abs_vertical_rate
    FROM cand GROUP BY icao24, callsign_clean, origin_country, ingested_date
    HAVING count(*) >= 3
)
SELECT *, CASE WHEN holding_duration_minutes < 5 THEN 'brief_hold'
               WHEN holding_duration_minutes < 20 THEN 'standard_hold'
               WHEN holding_duration_minutes < 60 THEN 'extended_hold'
               ELSE 'significant_delay_proxy' END AS hold_classification
FROM agg"""

_STAGED_TIE = ", ".join(
    f"{c} DESC NULLS LAST" for c in [
        "ingested_at", "last_contact", "icao24", "callsign", "origin_country", "time_position",
        "longitude", "latitude", "baro_altitude", "on_ground", "velocity", "true_track",
        "vertical_rate", "geo_altitude", "squawk", "spi", "position_source", "poll_timestamp"])

ACTIVE_AIRCRAFT_SQL = f"""WITH {STAGED_CTE},
recent AS (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY {_STAGED_TIE}) AS rn2
    FROM staged WHERE ingested_at >= TIMESTAMP '2025-04-27 23:50:00'
)
SELECT icao24, callsign_clean AS callsign, origin_country, latitude, longitude, baro_altitude,
    geo_altitude, velocity_knots, true_track, vertical_rate, on_ground, altitude_band,
    distance_km, squawk, ingested_at AS last_seen_at,
    CAST(trunc(epoch_us(TIMESTAMP '2025-04-28 00:00:00' - ingested_at) / 1000000) AS BIGINT)
        AS staleness_seconds,
    CASE WHEN vertical_rate > 2 THEN 'climbing' WHEN vertical_rate < -2 THEN 'descending'
         ELSE 'level' END AS vertical_trend
FROM recent WHERE rn2 = 1"""

"""Independent DuckDB statements of the derived reports, used as test oracles.

Each statement reads the input tables registered as views under their own
names and restates the report on top of the staging and mart statements of
``marts_sql``.
"""

from __future__ import annotations

from aerolens.operators.marts_sql import (
    ACTIVE_AIRCRAFT_SQL,
    COUNTRY_DISTRIBUTION_SQL,
    HOLDING_EVENTS_SQL,
    HOURLY_TRAFFIC_SQL,
    STAGED_CTE,
    _STAGED_TIE,
    _round,
)

_NEAR = "near AS (SELECT * FROM staged WHERE distance_km <= 120)"

DAILY_TRAFFIC_SUMMARY_SQL = f"""WITH {STAGED_CTE}, {_NEAR},
holds AS ({HOLDING_EVENTS_SQL}),
daily AS (
    SELECT ingested_date, count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_observations,
        count(*) FILTER (WHERE on_ground) AS ground_observations,
        count(*) FILTER (WHERE NOT on_ground) AS airborne_observations,
        count(DISTINCT origin_country) AS unique_countries
    FROM near GROUP BY ingested_date),
per_hour AS (SELECT ingested_date, hour_utc, count(DISTINCT icao24) AS n FROM near
    GROUP BY ingested_date, hour_utc),
busiest AS (SELECT ingested_date, hour_utc AS busiest_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY ingested_date ORDER BY n DESC, hour_utc) AS r
    FROM per_hour) WHERE r = 1),
hold_days AS (SELECT ingested_date, count(*) AS holding_events FROM holds GROUP BY ingested_date)
SELECT d.ingested_date, unique_aircraft, total_observations, ground_observations,
    airborne_observations, unique_countries,
    CAST(coalesce(h.holding_events, 0) AS BIGINT) AS holding_events,
    CAST(b.busiest_hour AS BIGINT) AS busiest_hour
FROM daily d LEFT JOIN hold_days h USING (ingested_date) LEFT JOIN busiest b USING (ingested_date)"""

WEEKDAY_HOUR_PROFILE_SQL = f"""WITH hourly AS ({HOURLY_TRAFFIC_SQL})
SELECT day_of_week, hour_utc, count(*) AS hours_observed,
    avg(unique_aircraft_count) AS avg_unique_aircraft,
    max(unique_aircraft_count) AS max_unique_aircraft,
    avg(total_observations) AS avg_total_observations
FROM hourly GROUP BY day_of_week, hour_utc"""

HOURLY_BAND_COUNTS_SQL = f"""WITH {STAGED_CTE}, {_NEAR}
SELECT date_trunc('hour', ingested_at) AS traffic_hour, altitude_band,
    count(*) AS observations, count(DISTINCT icao24) AS unique_aircraft
FROM near GROUP BY 1, 2"""

TRAFFIC_PERIOD_SUMMARY_SQL = f"""WITH {STAGED_CTE}, {_NEAR}
SELECT ingested_date,
    CASE WHEN hour_utc BETWEEN 4 AND 10 THEN 'morning_peak'
         WHEN hour_utc BETWEEN 14 AND 22 THEN 'evening_peak' ELSE 'off_peak' END AS traffic_period,
    count(DISTINCT hour_utc) AS active_hours, count(*) AS observations,
    count(DISTINCT icao24) AS unique_aircraft
FROM near GROUP BY 1, 2"""

HOLDING_DAILY_SUMMARY_SQL = f"""WITH holds AS ({HOLDING_EVENTS_SQL})
SELECT ingested_date, hold_classification, count(*) AS events, count(DISTINCT icao24) AS aircraft,
    CAST(sum(holding_duration_minutes) AS BIGINT) AS total_minutes,
    avg(holding_duration_minutes) AS avg_minutes, max(holding_duration_minutes) AS max_minutes
FROM holds GROUP BY 1, 2"""

HOURLY_HOLDING_PRESSURE_SQL = f"""WITH hourly AS ({HOURLY_TRAFFIC_SQL}),
holds AS ({HOLDING_EVENTS_SQL}),
started AS (SELECT date_trunc('hour', holding_start) AS traffic_hour, count(*) AS n FROM holds
    GROUP BY 1)
SELECT h.traffic_hour, h.unique_aircraft_count, CAST(coalesce(s.n, 0) AS BIGINT) AS holds_started,
    coalesce(s.n, 0) / h.unique_aircraft_count AS hold_ratio
FROM hourly h LEFT JOIN started s USING (traffic_hour)"""

HOLDING_SHARE_BY_COUNTRY_SQL = f"""WITH countries AS ({COUNTRY_DISTRIBUTION_SQL}),
holds AS ({HOLDING_EVENTS_SQL}),
holding AS (SELECT ingested_date, origin_country, count(DISTINCT icao24) AS n FROM holds
    WHERE origin_country IS NOT NULL GROUP BY 1, 2)
SELECT c.ingested_date, c.origin_country, c.unique_aircraft,
    CAST(coalesce(h.n, 0) AS BIGINT) AS holding_aircraft,
    coalesce(h.n, 0) * 100.0e0 / c.unique_aircraft AS holding_share
FROM countries c LEFT JOIN holding h USING (ingested_date, origin_country)"""

AIRCRAFT_DAILY_ACTIVITY_SQL = f"""WITH {STAGED_CTE}
SELECT icao24, ingested_date, count(*) AS observations, min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen, min(distance_km) AS min_distance_km,
    max(baro_altitude) AS max_baro_altitude,
    list_sort(list(DISTINCT altitude_band)) AS bands,
    coalesce(list_sort(list(DISTINCT callsign_clean) FILTER (WHERE callsign_clean IS NOT NULL)),
             []) AS callsigns
FROM staged GROUP BY icao24, ingested_date"""

TOP_AIRCRAFT_DAILY_SQL = f"""WITH {STAGED_CTE}, {_NEAR},
c AS (SELECT ingested_date, icao24, count(*) AS observations FROM near GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ingested_date
    ORDER BY observations DESC, icao24) AS BIGINT) AS rank FROM c)
SELECT ingested_date, rank, icao24, observations FROM r WHERE rank <= 10"""

LAST_KNOWN_POSITIONS_SQL = f"""WITH {STAGED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY {_STAGED_TIE}) AS rn2 FROM staged)
SELECT icao24, callsign_clean AS callsign, origin_country, latitude, longitude, baro_altitude,
    on_ground, velocity_knots, altitude_band, distance_km, poll_timestamp,
    ingested_at AS last_seen_at
FROM r WHERE rn2 = 1"""

NEW_AIRCRAFT_DAILY_SQL = f"""WITH {STAGED_CTE},
firsts AS (SELECT icao24, min(ingested_date) AS d FROM staged GROUP BY icao24),
seen AS (SELECT ingested_date, count(DISTINCT icao24) AS seen_aircraft FROM staged GROUP BY 1),
fresh AS (SELECT d AS ingested_date, count(*) AS n FROM firsts GROUP BY 1)
SELECT s.ingested_date, s.seen_aircraft, CAST(coalesce(f.n, 0) AS BIGINT) AS new_aircraft
FROM seen s LEFT JOIN fresh f USING (ingested_date)"""

_RAW_DAY = "CAST(timezone('UTC', ingested_at) AS DATE)"

REJECTED_ROWS_REPORT_SQL = f"""WITH flags AS (
    SELECT {_RAW_DAY} AS ingest_date,
        icao24 IS NULL AS bad_icao,
        (longitude IS NULL OR longitude NOT BETWEEN -180 AND 180) AS bad_lon,
        (latitude IS NULL OR latitude NOT BETWEEN -90 AND 90) AS bad_lat
    FROM raw_states)
SELECT ingest_date, count(*) AS rows,
    count(*) FILTER (WHERE bad_icao) AS null_icao24,
    count(*) FILTER (WHERE bad_lon) AS bad_longitude,
    count(*) FILTER (WHERE bad_lat) AS bad_latitude,
    count(*) FILTER (WHERE bad_icao OR bad_lon OR bad_lat) AS rejected,
    count(*) - count(*) FILTER (WHERE bad_icao OR bad_lon OR bad_lat) AS kept
FROM flags GROUP BY ingest_date"""

DUPLICATE_POLL_REPORT_SQL = f"""WITH r AS (SELECT *, {_RAW_DAY} AS ingest_date FROM raw_states),
totals AS (SELECT ingest_date, count(*) AS rows FROM r GROUP BY 1),
drows AS (SELECT ingest_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY 1),
dkeys AS (SELECT ingest_date, count(*) AS distinct_keys FROM
    (SELECT DISTINCT ingest_date, icao24, poll_timestamp FROM r) GROUP BY 1)
SELECT ingest_date, rows, distinct_rows, distinct_keys, rows - distinct_rows AS exact_repeats,
    rows - distinct_keys AS repeated_keys
FROM totals JOIN drows USING (ingest_date) JOIN dkeys USING (ingest_date)"""

INGEST_LAG_REPORT_SQL = f"""WITH l AS (
    SELECT {_RAW_DAY} AS ingest_date,
        epoch_us(ingested_at) - poll_timestamp * 1000000 AS lag_us
    FROM raw_states WHERE poll_timestamp IS NOT NULL)
SELECT ingest_date, count(*) AS rows, CAST(sum(lag_us) AS DOUBLE) / count(*) / 1e6 AS avg_lag_seconds,
    max(lag_us) / 1e6 AS max_lag_seconds,
    count(*) FILTER (WHERE lag_us > 3600000000) AS late_rows
FROM l GROUP BY ingest_date"""

ACTIVE_COUNT_BY_HOUR_SQL = f"""WITH {STAGED_CTE},
marks AS (SELECT unnest(generate_series(TIMESTAMP '2025-03-03 01:00:00',
    TIMESTAMP '2025-04-28 00:00:00', INTERVAL 1 HOUR)) AS as_of),
windowed AS (
    SELECT m.as_of, s.*, row_number() OVER (PARTITION BY m.as_of, s.icao24 ORDER BY {_STAGED_TIE}) AS rn3
    FROM marks m JOIN staged s
      ON s.ingested_at >= m.as_of - INTERVAL 10 MINUTE AND s.ingested_at <= m.as_of),
counts AS (SELECT as_of, count(*) AS active_aircraft,
    count(*) FILTER (WHERE NOT on_ground) AS airborne_aircraft
    FROM windowed WHERE rn3 = 1 GROUP BY as_of)
SELECT m.as_of, CAST(coalesce(c.active_aircraft, 0) AS BIGINT) AS active_aircraft,
    CAST(coalesce(c.airborne_aircraft, 0) AS BIGINT) AS airborne_aircraft
FROM marks m LEFT JOIN counts c USING (as_of)"""

ACTIVE_HOLDING_AIRCRAFT_SQL = f"""WITH active AS ({ACTIVE_AIRCRAFT_SQL})
SELECT icao24, callsign, baro_altitude, velocity_knots, distance_km, last_seen_at FROM active
WHERE NOT on_ground AND baro_altitude BETWEEN 1000 AND 4500
  AND (velocity_knots IS NULL OR velocity_knots < 250) AND distance_km <= 120
  AND altitude_band IN ('low_altitude', 'approach_departure')
  AND abs(coalesce(vertical_rate, 0)) < 2.0"""

_HAVERSINE_RAW = (
    "2 * 6371.0088 * asin(sqrt(least("
    "pow(sin(radians(latitude - (-1.319167)) / 2), 2) + "
    "cos(radians(latitude)) * cos(radians(-1.319167)) * "
    "pow(sin(radians(longitude - 36.9275) / 2), 2), 1)))")

STAGED_UNITS_SQL = f"""WITH {STAGED_CTE}
SELECT icao24, poll_timestamp, {_round('baro_altitude * 3.28084', 0)} AS altitude_ft,
    (hour_utc BETWEEN 4 AND 10 OR hour_utc BETWEEN 14 AND 22) AS is_peak_hour,
    {_round(_HAVERSINE_RAW, 3)} AS distance_km_3
FROM staged"""

WEEKLY_COUNTRY_SHARE_SQL = f"""WITH {STAGED_CTE}, {_NEAR},
w AS (SELECT CAST(date_trunc('week', ingested_date) AS DATE) AS week_start, origin_country,
    count(DISTINCT icao24) AS unique_aircraft
    FROM near WHERE origin_country IS NOT NULL GROUP BY 1, 2)
SELECT *, unique_aircraft * 100.0e0 / sum(unique_aircraft) OVER (PARTITION BY week_start) AS share
FROM w"""

HOURLY_COUNTRY_TRAFFIC_SQL = f"""WITH {STAGED_CTE}, {_NEAR}
SELECT date_trunc('hour', ingested_at) AS traffic_hour, origin_country,
    count(DISTINCT icao24) AS unique_aircraft, count(*) AS observations
FROM near WHERE origin_country IS NOT NULL GROUP BY 1, 2"""

AIRCRAFT_HOLDING_HISTORY_SQL = f"""WITH holds AS ({HOLDING_EVENTS_SQL})
SELECT icao24, count(DISTINCT ingested_date) AS hold_days, count(*) AS holds,
    CAST(sum(holding_duration_minutes) AS BIGINT) AS total_minutes,
    max(holding_duration_minutes) AS longest_minutes, max(holding_end) AS last_hold_end
FROM holds GROUP BY icao24"""

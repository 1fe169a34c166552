"""Fixed schemas of the state-vector forms and the published marts."""

from __future__ import annotations

from pyspark.sql import types as T

# State-vector columns in their canonical order (snapshot vector positions 0-16,
# then the poll time).
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.StringType()),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.LongType()),
    ("poll_timestamp", T.LongType()),
]

STATE_COLUMNS = [n for n, _ in STATE_FIELDS]
# The 17 fields a snapshot vector carries by position.
VECTOR_COLUMNS = STATE_COLUMNS[:17]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_SIMPLE_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
                 "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
                 "timestamp": T.TimestampType(), "binary": T.BinaryType()}


def columns(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` (simple types only).

    Unlike ``StructType.fromDDL`` this needs no running Spark session, so
    schemas can be module constants.
    """
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ], True))
    return T.StructType(fields)


# A landed message batch: the state fields plus the ISO-8601 ingest time.
MESSAGE_SCHEMA = _struct(STATE_FIELDS + [("ingested_at", T.StringType())])
LAKE_PARTITIONS = ["year", "month", "day", "hour"]
LAKE_SCHEMA = _struct(STATE_FIELDS + [("ingested_at", T.StringType())]
                      + [(p, T.StringType()) for p in LAKE_PARTITIONS])
# The warehouse (raw) table: ingest time as a timestamp, partitioned by its date.
RAW_SCHEMA = _struct(STATE_FIELDS + [("ingested_at", T.TimestampType())])
RAW_PARTITIONED_SCHEMA = _struct(STATE_FIELDS + [("ingested_at", T.TimestampType()),
                                                 ("ingested_date", T.DateType())])

# Message log of the state topic.
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

STAGING_COLUMNS = [
    "icao24", "callsign", "origin_country", "time_position", "last_contact", "longitude",
    "latitude", "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate",
    "geo_altitude", "squawk", "spi", "position_source", "poll_timestamp", "ingested_at",
    "ingested_date", "polled_at_ts", "callsign_clean", "altitude_band", "distance_km",
    "velocity_knots", "hour_utc", "day_of_week",
]

HOURLY_TRAFFIC_SCHEMA = columns(
    "traffic_hour timestamp, ingested_date date, hour_utc bigint, day_of_week bigint, "
    "unique_aircraft_count bigint, total_observations bigint, ground_aircraft_count bigint, "
    "airborne_aircraft_count bigint, avg_baro_altitude_m double, avg_velocity_knots double, "
    "avg_distance_km double, min_distance_km double, unique_countries_count bigint, "
    "pct_approach_departure double, pct_cruise double, pct_ground double, traffic_period string, "
    "rolling_5h_avg_aircraft double")
COUNTRY_DISTRIBUTION_SCHEMA = columns(
    "ingested_date date, origin_country string, unique_aircraft bigint, total_observations bigint, "
    "avg_altitude_m double, avg_velocity_knots double, avg_distance_km double, "
    "ground_observations bigint, airborne_observations bigint, country_rank_by_aircraft bigint, "
    "pct_of_daily_traffic double")
HOLDING_EVENTS_SCHEMA = columns(
    "icao24 string, callsign_clean string, origin_country string, ingested_date date, "
    "holding_start timestamp, holding_end timestamp, holding_duration_minutes bigint, "
    "observation_count bigint, avg_altitude_m double, avg_velocity_knots double, "
    "avg_distance_km double, avg_abs_vertical_rate double, hold_classification string")
ACTIVE_AIRCRAFT_SCHEMA = columns(
    "icao24 string, callsign string, origin_country string, latitude double, longitude double, "
    "baro_altitude double, geo_altitude double, velocity_knots double, true_track double, "
    "vertical_rate double, on_ground boolean, altitude_band string, distance_km double, "
    "squawk string, last_seen_at timestamp, staleness_seconds bigint, vertical_trend string")
CHECK_REPORT_SCHEMA = columns(
    "check_id bigint, relation string, column_name string, check_kind string, "
    "failures bigint, status string")

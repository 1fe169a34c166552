"""Helpers that build small raw-state tables for boundary tests."""

from __future__ import annotations

import datetime as dt

from aerolens.schemas import RAW_SCHEMA

UTC = dt.timezone.utc
BASE = {
    "icao24": "abc123", "callsign": "TST1  ", "origin_country": "Kenya",
    "time_position": 1704103198, "last_contact": 1704103199,
    "longitude": 36.9275, "latitude": -1.319167, "baro_altitude": 2000.0, "on_ground": False,
    "velocity": 100.0, "true_track": 90.0, "vertical_rate": 0.0, "sensors": None,
    "geo_altitude": 2025.0, "squawk": "0421", "spi": False, "position_source": 0,
    "poll_timestamp": 1704103200,
    "ingested_at": dt.datetime(2024, 1, 1, 10, 0, 2, tzinfo=UTC),
}


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def raw_df(spark, rows: list[dict]):
    full = [tuple({**BASE, **r}[f] for f in RAW_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)

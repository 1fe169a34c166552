"""Staging: validate, deduplicate and enrich raw state vectors.

One staged row per aircraft and poll.  Validation comes before deduplication,
so an older valid report beats a newer invalid one.  Deduplication keeps the
latest ``ingested_at`` and breaks ties deterministically on every other column
(greatest first, NULLs last), which makes reruns reproducible.

Projections are written as Spark SQL text so each one is a single call into
the JVM, however many expressions it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.functions import (
    altitude_band_sql,
    clean_callsign_sql,
    day_of_week_sql,
    great_circle_km_sql,
    hour_of_day_sql,
    ms_to_knots_sql,
    round_half_away_sql,
    trim_text_sql,
    valid_position_sql,
)
from aerolens.schemas import STAGING_COLUMNS, STATE_COLUMNS

RAW_COLUMNS = STATE_COLUMNS + ["ingested_at"]
# Deduplication order of raw rows: newest ingest first, then the greatest
# last_contact, then every other raw column in table order.
RAW_TIE_ORDER = ["ingested_at", "last_contact"] + [
    c for c in STATE_COLUMNS if c != "last_contact"]
# The same order over staged rows (sensors is gone, callsign is trimmed).
STAGED_TIE_ORDER = [c for c in RAW_TIE_ORDER if c != "sensors"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (descending, NULLs last).

    A ``row_number() = 1`` filter over a window.  Spark plans it as a partial
    top-1 (``WindowGroupLimit``) inside every map task, one shuffle on the key
    and a final top-1, so a hot key (one aircraft with a third of all rows)
    reaches its reducer as one row per map task, not as all of its rows.
    """
    order_sql = ", ".join(f"`{c}` DESC NULLS LAST" for c in order)
    keys_sql = ", ".join(f"`{k}`" for k in keys)
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {keys_sql} ORDER BY {order_sql}) AS __rank")
    return ranked.where("__rank = 1").drop("__rank")


def filter_valid(raw: DataFrame) -> DataFrame:
    """Rows with an ingest time, an address and a position on the globe."""
    return raw.where("ingested_at IS NOT NULL AND icao24 IS NOT NULL AND "
                     + valid_position_sql("latitude", "longitude"))


def dedupe_polls(df: DataFrame) -> DataFrame:
    """One row per ``(icao24, poll_timestamp)`` (a NULL poll time is one value)."""
    return latest_per_key(df, ["icao24", "poll_timestamp"], RAW_TIE_ORDER)


def enrich(deduped: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trimmed text, time parts, altitude band, distance and knots; 26 columns.

    The unrounded distance is its own projection, so the rounding (which reads
    its input several times) does not repeat the trigonometry.
    """
    with_distance = deduped.selectExpr(
        *STATE_COLUMNS, "ingested_at",
        great_circle_km_sql("latitude", "longitude", cfg.airport_lat, cfg.airport_lon,
                            cfg.earth_radius_km) + " AS __distance",
        trim_text_sql("callsign") + " AS __callsign")
    exprs = {
        "callsign": "__callsign",
        "origin_country": trim_text_sql("origin_country"),
        "ingested_date": "to_date(ingested_at)",
        "polled_at_ts": "timestamp_seconds(poll_timestamp)",
        "callsign_clean": clean_callsign_sql("__callsign"),
        "altitude_band": altitude_band_sql("on_ground", "baro_altitude", cfg),
        "distance_km": round_half_away_sql("__distance", 2),
        "velocity_knots": ms_to_knots_sql("velocity", cfg.knots_per_ms),
        "hour_utc": hour_of_day_sql("ingested_at"),
        "day_of_week": day_of_week_sql("ingested_at"),
    }
    return with_distance.selectExpr(*[f"{exprs[c]} AS {c}" if c in exprs else c
                                      for c in STAGING_COLUMNS])


def stage_states(raw: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG,
                 prefilter: str | None = None) -> DataFrame:
    """The staging relation every mart reads.

    ``prefilter`` is an optional extra row filter (SQL) applied with
    validation, before deduplication.  It is only correct for filters under
    which the winner of a key never depends on filtered-out rows, such as a
    lower bound on ``ingested_at`` (the latest row of a key passes whenever
    any does).
    """
    valid = filter_valid(raw.select(*RAW_COLUMNS))
    if prefilter is not None:
        valid = valid.where(prefilter)
    return enrich(dedupe_polls(valid), cfg)

"""Flights and airborne legs: runs of an aircraft's reports without a gap in contact.

Runs are built per aircraft and day first and then joined across midnight, so an
aircraft that reports very often is spread over many tasks and only its few runs
meet in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.functions import great_circle_km_sql, hold_classification_sql, round_half_away_sql
from aerolens.operators.marts import holding_test_sql, within_radius


def contact_runs(rows: DataFrame, measures: dict[str, tuple[str, str]], gap_seconds: int,
                 kind: str = "false", keys: Sequence[str] = ("icao24",)) -> DataFrame:
    """Longest runs per aircraft (or other ``keys``) of one ``kind`` whose neighbours lie at most ``gap_seconds`` apart.

    ``measures`` maps a column to its SQL aggregate over reports and the one over partial runs.
    Returns the keys, kind, first_poll, last_poll and the measures.
    """
    who = ", ".join(keys)

    def number(df: DataFrame, keys: str, first: str, last: str) -> DataFrame:
        window = f"(PARTITION BY {keys} ORDER BY {first})"
        fresh = f"{first} - lag({last}) OVER {window} > {gap_seconds} OR kind != lag(kind) OVER {window}"
        return (df.selectExpr("*", f"CAST(coalesce({fresh}, false) AS INT) AS fresh")
                .selectExpr("*", f"sum(fresh) OVER {window} AS run"))

    days = rows.where("poll_timestamp IS NOT NULL").selectExpr("*", f"{kind} AS kind", "poll_timestamp div 86400 AS poll_day")
    partial = (number(days, f"{who}, poll_day", "poll_timestamp", "poll_timestamp")
               .groupBy(*keys, "poll_day", "run", "kind")
               .agg(F.min("poll_timestamp").alias("first_poll"), F.max("poll_timestamp").alias("last_poll"),
                    *(F.expr(own).alias(name) for name, (own, _) in measures.items())).drop("run"))
    return (number(partial, who, "first_poll", "last_poll").groupBy(*keys, "run", "kind")
            .agg(F.min("first_poll").alias("first_poll"), F.max("last_poll").alias("last_poll"),
                 *(F.expr(joined).alias(name) for name, (_, joined) in measures.items())).drop("run"))


def flight_segments(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per flight, split where contact was lost for longer than the live map's window.

    A hold is inferred per flight, so two passes hours apart are two flights with holds of their own.
    """
    hold = holding_test_sql(cfg)
    runs = contact_runs(staged, {
        "observations": ("count(1)", "sum(observations)"),
        "callsigns": ("collect_set(callsign_clean)", "array_sort(array_distinct(flatten(collect_list(callsigns))))"),
        "holding_observations": (f"count_if({hold})", "sum(holding_observations)"),
        "hold_first": (f"min(CASE WHEN {hold} THEN poll_timestamp END)", "min(hold_first)"),
        "hold_last": (f"max(CASE WHEN {hold} THEN poll_timestamp END)", "max(hold_last)"),
    }, cfg.active_window_minutes * 60)
    held = f"CASE WHEN holding_observations >= {int(cfg.hold_min_observations)} THEN"
    minutes = "((hold_last - hold_first) div 60)"
    return runs.selectExpr(
        "icao24", "timestamp_seconds(first_poll) AS segment_start", "timestamp_seconds(last_poll) AS segment_end",
        "observations", "callsigns", "holding_observations",
        f"{held} timestamp_seconds(hold_first) END AS holding_start",
        f"{held} timestamp_seconds(hold_last) END AS holding_end",
        f"{held} {minutes} END AS holding_duration_minutes",
        f"{held} {hold_classification_sql(minutes, cfg)} END AS hold_classification")


def arrival_departure_counts(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG, rate: float = 2.0,
                             low_m: float = 3000.0, reports: int = 3) -> DataFrame:
    """Arrivals and departures per hour, from airborne legs near the airport.

    A leg that mostly descends and ends below ``low_m`` arrives in the hour of its last report; one
    that mostly climbs and starts below it departs in the hour of its first.
    """
    near = within_radius(staged, cfg).where("poll_timestamp IS NOT NULL AND on_ground IS NOT NULL")
    at = "CASE WHEN baro_altitude IS NOT NULL THEN poll_timestamp END"
    legs = contact_runs(near, {
        "descending": (f"count_if(vertical_rate < {-rate!r}D)", "sum(descending)"),
        "climbing": (f"count_if(vertical_rate > {rate!r}D)", "sum(climbing)"),
        "lowest_start": (f"min_by(baro_altitude, {at})", "min_by(lowest_start, CASE WHEN lowest_start IS NOT NULL THEN first_poll END)"),
        "lowest_end": (f"max_by(baro_altitude, {at})", "max_by(lowest_end, CASE WHEN lowest_end IS NOT NULL THEN last_poll END)"),
    }, cfg.active_window_minutes * 60, kind="on_ground").where("NOT kind")
    arrival = f"descending >= {reports} AND descending > climbing AND lowest_end < {low_m!r}D"
    departure = f"climbing >= {reports} AND climbing > descending AND lowest_start < {low_m!r}D"
    events = near.selectExpr("poll_timestamp AS at", "0 AS arrived", "0 AS departed").unionByName(
        legs.where(arrival).selectExpr("last_poll AS at", "1 AS arrived", "0 AS departed")).unionByName(
        legs.where(departure).selectExpr("first_poll AS at", "0 AS arrived", "1 AS departed"))
    return (events.groupBy(F.expr("date_trunc('HOUR', timestamp_seconds(at))").alias("traffic_hour"))
            .agg(F.sum("arrived").alias("arrivals"), F.sum("departed").alias("departures")))


def holding_stack(segments: DataFrame) -> DataFrame:
    """For every date with a hold in progress: its holds, their seconds, and the most at one instant with the first such instant.

    ``segments`` are flights with ``holding_start`` and ``holding_end``, whole seconds that both belong to the
    hold.  Starts and ends are summed per second before they are put in order, so a date never
    needs more than its 86,400 seconds, however many aircraft hold.
    """
    days = (segments.where("holding_start IS NOT NULL")
            .selectExpr("unix_seconds(holding_start) AS start", "unix_seconds(holding_end) AS end")
            .selectExpr("*", "explode(sequence(start div 86400 * 86400, end, 86400L)) AS midnight")
            .selectExpr("midnight", "greatest(start, midnight) AS start", "end", "least(end, midnight + 86400) AS until"))
    steps = days.selectExpr("midnight", "until - start AS seconds",
                            "explode(array(struct(start AS at, 1 AS step), struct(end + 1 AS at, -1 AS step))) AS event")
    seconds = steps.where("event.at < midnight + 86400").groupBy("midnight", "event.at").agg(
        F.expr("sum(event.step) AS step"), F.expr("count_if(event.step > 0) AS holds"),
        F.expr("coalesce(sum(seconds) FILTER (WHERE event.step > 0), 0) AS seconds"))
    stacks = seconds.selectExpr("*", "sum(step) OVER (PARTITION BY midnight ORDER BY at) AS stack")
    return stacks.groupBy("midnight").agg(
        F.expr("sum(holds) AS holds"), F.expr("sum(seconds) AS holding_seconds"),
        F.expr("max(struct(stack, -at AS before)) AS peak")).selectExpr(
        "to_date(timestamp_seconds(midnight)) AS hold_date", "holds", "holding_seconds", "peak.stack AS max_stack",
        "timestamp_seconds(-peak.before) AS peak_start")


def traffic_density_map(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG, cell: float = 0.0625) -> DataFrame:
    """Reports, aircraft and flights per map cell of ``cell`` degrees and altitude band.

    A flight counts once in every cell and band it reported from, however slowly it crossed.  Its cells
    are gathered as a set, which the map's size bounds; reports without a poll time belong to no flight.
    """
    place = ["cell_latitude", "cell_longitude", "altitude_band"]
    edges = [f"floor({c} / {cell!r}D) * {cell!r}D AS cell_{c}" for c in ("latitude", "longitude")]
    rows = staged.selectExpr("icao24", "poll_timestamp", "altitude_band", *edges)
    seen = rows.groupBy(*place).agg(F.expr("count(1) AS observations"), F.expr("count(DISTINCT icao24) AS unique_aircraft"))
    flights = contact_runs(rows, {"places": (f"collect_set(struct({', '.join(place)}))", "array_distinct(flatten(collect_list(places)))")},
                           cfg.active_window_minutes * 60)
    crossed = flights.selectExpr("inline(places)").groupBy(*place).agg(F.expr("count(1) AS flights"))
    both = seen.withColumn("flights", F.lit(0)).unionByName(crossed.selectExpr("*", "0 AS observations", "0 AS unique_aircraft"))
    return both.groupBy(*place).agg(*(F.sum(c).alias(c) for c in ("observations", "unique_aircraft", "flights")))


def close_encounters(staged: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG, distance_km: float = 9.26,
                     altitude_m: float = 304.8) -> DataFrame:
    """Pairs of airborne aircraft that came closer than both minima, one row per encounter.

    Aircraft of one poll meet in blocks of space, ten minima wide; the second of a pair is also
    sent to the blocks it lies closer to than a minimum.  So no poll is compared all with all,
    and neither the poles nor the date line need a rule of their own.
    """
    air = staged.where("NOT on_ground AND icao24 != '' AND baro_altitude IS NOT NULL AND poll_timestamp IS NOT NULL")
    # Straight lines through the globe are shorter than those along it, so blocks lose no pair.
    east, north = "radians(longitude)", "radians(latitude)"
    radius = f"{cfg.earth_radius_km!r}D"
    axes = {"x": (f"{radius} * cos({north}) * cos({east})", distance_km), "y": (f"{radius} * cos({north}) * sin({east})", distance_km),
            "z": (f"{radius} * sin({north})", distance_km), "h": ("baro_altitude", altitude_m)}
    rows = air.selectExpr("poll_timestamp", "icao24", "latitude", "longitude", "baro_altitude",
                          *(f"{value} AS {axis}" for axis, (value, _) in axes.items()))
    own = rows.selectExpr("poll_timestamp", *(f"{c} AS {c}_a" for c in ("icao24", "latitude", "longitude", "baro_altitude")),
                          *(f"floor({axis} / {10 * least!r}D) AS {axis}" for axis, (_, least) in axes.items()))
    reached = rows.selectExpr("poll_timestamp", *(f"{c} AS {c}_b" for c in ("icao24", "latitude", "longitude", "baro_altitude")), *axes)
    for axis, (_, least) in axes.items():
        low, high = (f"floor(({axis} {sign} {1.01 * least!r}D) / {10 * least!r}D)" for sign in "-+")
        reached = reached.withColumn(axis, F.expr(f"explode(sequence({low}, {high}))"))
    apart = round_half_away_sql("distance_km", 2)
    pairs = (own.join(reached, ["poll_timestamp", *axes]).where("icao24_a < icao24_b")
             .selectExpr("icao24_a", "icao24_b", "poll_timestamp", "abs(baro_altitude_a - baro_altitude_b) AS gap",
                         great_circle_km_sql("latitude_a", "longitude_a", "latitude_b", "longitude_b", cfg.earth_radius_km) + " AS distance_km")
             .selectExpr("icao24_a", "icao24_b", "poll_timestamp", f"{apart} AS distance_km", f"{round_half_away_sql('gap', 2)} AS gap")
             .where(f"distance_km < {distance_km!r}D AND gap < {altitude_m!r}D"))
    runs = contact_runs(pairs, {"close_polls": ("count(1)", "sum(close_polls)"), "min_distance_km": ("min(distance_km)", "min(min_distance_km)"),
                                "min_altitude_gap_m": ("min(gap)", "min(min_altitude_gap_m)")},
                        cfg.active_window_minutes * 60, keys=("icao24_a", "icao24_b"))
    return runs.selectExpr("icao24_a", "icao24_b", "timestamp_seconds(first_poll) AS encounter_start",
                           "timestamp_seconds(last_poll) AS encounter_end", "close_polls", "min_distance_km", "min_altitude_gap_m")

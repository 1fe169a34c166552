"""Airport and threshold parameters shared by every model."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AirportConfig:
    """All tunable numbers of the build in one immutable object.

    The defaults describe the airport the pipeline was designed around and the
    thresholds of its traffic and holding models.  Pass a modified copy
    (``dataclasses.replace``) to run the same models for another airport.
    """

    # Airport reference point (WGS-84 degrees).
    airport_lat: float = -1.319167
    airport_lon: float = 36.9275
    # Mean Earth radius used for great-circle distances.
    earth_radius_km: float = 6371.0088
    # Rows farther than this from the airport are outside the traffic marts.
    radius_km: float = 120.0

    # Polling box: the area whose state vectors are published.
    box_lat_min: float = -2.5
    box_lat_max: float = 1.5
    box_lon_min: float = 35.5
    box_lon_max: float = 38.5

    # Altitude band limits in metres: approach/departure, low, mid; above is cruise.
    band_approach_m: float = 300.0
    band_low_m: float = 3000.0
    band_mid_m: float = 7500.0

    # Holding envelope.
    hold_alt_min_m: float = 1000.0
    hold_alt_max_m: float = 4500.0
    hold_max_knots: float = 250.0
    hold_max_abs_vertical_rate: float = 2.0
    hold_min_observations: int = 3
    # Hold class limits in minutes: brief below the first, standard below the
    # second, extended below the third, otherwise a significant delay proxy.
    hold_brief_min: int = 5
    hold_standard_min: int = 20
    hold_extended_min: int = 60

    # Peak periods, UTC hours, inclusive.
    morning_peak: tuple[int, int] = (4, 10)
    evening_peak: tuple[int, int] = (14, 22)

    # Live map: rows seen within this many minutes of the reference time.
    active_window_minutes: int = 10
    # Vertical rate (m/s) beyond which an aircraft is climbing or descending.
    trend_threshold: float = 2.0

    # Unit conversions.
    knots_per_ms: float = 1.94384
    feet_per_metre: float = 3.28084


DEFAULT_CONFIG = AirportConfig()

"""Stored poll responses (``{"time": ..., "states": [[...], ...]}``) and their vectors.

A response is kept as text with the client's poll time.  It is parsed once into
a ``VARIANT``, which keeps the JSON type of every vector element, so the
positional fields can be typed strictly: a value of the wrong JSON type
becomes NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.functions import in_box_sql, trim_text_sql
from aerolens.functions.jsonvalues import (
    variant_bool_sql,
    variant_double_sql,
    variant_list_json_sql,
    variant_long_sql,
    variant_string_sql,
)
from aerolens.schemas import STATE_FIELDS, VECTOR_COLUMNS

_TYPED = {"string": variant_string_sql, "double": variant_double_sql,
          "bigint": variant_long_sql, "boolean": variant_bool_sql}
_IS_OBJECT = "(__doc IS NOT NULL AND startswith(schema_of_variant(__doc), 'OBJECT'))"
_STATES = "try_variant_get(__doc, '$.states', 'array<variant>')"
_API_TIME = "try_variant_get(__doc, '$.time', 'bigint') AS api_time"


def _parsed(df: DataFrame) -> DataFrame:
    # As the only element of an array, a document may have nothing before or after it.
    only = "try_variant_get(try_parse_json(concat('[', payload, ']')), '$', 'array<variant>')"
    # Taken out of an array of one, it is parsed once, whatever later filters read.
    return df.selectExpr("*", f"explode(array({only})) AS __docs") \
        .selectExpr("* EXCEPT (__docs)", "CASE WHEN size(__docs) = 1 THEN __docs[0] END AS __doc")


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Stored responses whose payload is not a JSON object (quarantined, counted)."""
    return (_parsed(snapshots).where(f"NOT coalesce({_IS_OBJECT}, false)")
            .selectExpr("snapshot_id", "poll_timestamp",
                        "CASE WHEN __doc IS NULL THEN 'unparseable_json' "
                        "ELSE 'not_an_object' END AS reason"))


def _vector_fields_sql(arr: str) -> list[str]:
    """The 17 typed state fields from a vector (an array of variants)."""
    types = dict(STATE_FIELDS)
    out = []
    for i, name in enumerate(VECTOR_COLUMNS):
        elem = f"get({arr}, {i})"
        sql = variant_list_json_sql(elem) if name == "sensors" else \
            _TYPED[types[name].simpleString()](elem)
        out.append(f"{sql} AS {name}")
    return out


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """One typed state row per vector of at least 17 elements.

    Unparseable payloads and null, absent or empty ``states`` give no rows;
    shorter vectors are dropped and elements past the 17th ignored.
    ``vector_index`` is the 0-based position in ``states``; ``api_time`` is
    the server time of the response.
    """
    exploded = _parsed(snapshots).selectExpr(
        "snapshot_id", "poll_timestamp", _API_TIME, f"explode(array({_STATES})) AS __states").selectExpr(
        "snapshot_id", "poll_timestamp", "api_time", "posexplode(__states) AS (vector_index, __vec)")
    arrays = exploded.selectExpr(
        "snapshot_id", "poll_timestamp", "api_time", "vector_index",
        "explode(array(try_variant_get(__vec, '$', 'array<variant>'))) AS __arr") \
        .where(f"size(__arr) >= {len(VECTOR_COLUMNS)}")
    return arrays.selectExpr("snapshot_id", "CAST(vector_index AS BIGINT) AS vector_index",
                             *_vector_fields_sql("__arr"), "poll_timestamp", "api_time")


def filter_bbox(df: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Vectors inside the polling box, edges included; NULL positions drop."""
    return df.where(in_box_sql("latitude", "longitude", cfg.box_lat_min, cfg.box_lat_max,
                               cfg.box_lon_min, cfg.box_lon_max))


def preview_snapshots(snapshots: DataFrame, n: int = 3) -> DataFrame:
    """Diagnostic preview: server time, vector count and the first ``n`` aircraft.

    One row per listed element (``position`` 1 to n); a snapshot without
    vectors gives one row with ``position`` and the aircraft columns NULL.
    Payloads that are not JSON objects give no rows.
    """
    rows = _parsed(snapshots).where(_IS_OBJECT).selectExpr(
        "snapshot_id", _API_TIME,
        f"CAST(coalesce(size({_STATES}), 0) AS BIGINT) AS vector_count",
        f"posexplode_outer(slice({_STATES}, 1, {int(n)})) AS (__pos, __vec)")
    arrays = rows.selectExpr("*", "try_variant_get(__vec, '$', 'array<variant>') AS __arr")

    def at(i: int) -> str:
        return f"get(__arr, {i})"

    callsign = f"coalesce({trim_text_sql(variant_string_sql(at(1)))}, '')"
    return arrays.selectExpr(
        "snapshot_id", "api_time", "vector_count", "CAST(__pos + 1 AS BIGINT) AS position",
        f"{variant_string_sql(at(0))} AS icao24",
        f"CASE WHEN __pos IS NOT NULL THEN {callsign} END AS callsign",
        f"{variant_string_sql(at(2))} AS origin_country",
        f"{variant_double_sql(at(5))} AS longitude",
        f"{variant_double_sql(at(6))} AS latitude",
        f"{variant_double_sql(at(7))} AS baro_altitude",
        f"{variant_double_sql(at(9))} AS velocity")

"""Typed values out of JSON, as Spark SQL expressions.

Snapshot vectors are parsed into ``VARIANT`` values, whose JSON type is known,
so a value of the wrong JSON type can be set to NULL.  Message values are
parsed with an all-string schema, so dirty numerics (quoted numbers, "x", NaN)
never make a whole record unreadable; they are coerced field by field here.
"""

from __future__ import annotations

_NUMERIC_TYPE = "'^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)'"

_DECIMAL = r"^[ \\t\\r\\n]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \\t\\r\\n]*$"


def variant_string_sql(v: str) -> str:
    """A JSON string as text; any other JSON type gives NULL."""
    return f"(CASE WHEN schema_of_variant({v}) = 'STRING' THEN try_variant_get({v}, '$', 'string') END)"


def variant_double_sql(v: str) -> str:
    """A JSON number as a double; any other JSON type gives NULL."""
    return (f"(CASE WHEN schema_of_variant({v}) RLIKE {_NUMERIC_TYPE} "
            f"THEN try_variant_get({v}, '$', 'double') END)")


def variant_long_sql(v: str) -> str:
    """A JSON number with an integral value as a long; anything else gives NULL."""
    d = f"try_variant_get({v}, '$', 'double')"
    return (f"(CASE WHEN schema_of_variant({v}) RLIKE {_NUMERIC_TYPE} AND {d} = floor({d}) "
            f"THEN try_variant_get({v}, '$', 'bigint') END)")


def variant_bool_sql(v: str) -> str:
    """A JSON true/false; any other JSON type gives NULL."""
    return (f"(CASE WHEN schema_of_variant({v}) = 'BOOLEAN' "
            f"THEN try_variant_get({v}, '$', 'boolean') END)")


def variant_list_json_sql(v: str) -> str:
    """Compact JSON text of a non-empty JSON list; anything else gives NULL."""
    return (f"(CASE WHEN startswith(schema_of_variant({v}), 'ARRAY') "
            f"AND size(try_variant_get({v}, '$', 'array<variant>')) > 0 THEN to_json({v}) END)")


def text_double_sql(s: str) -> str:
    """Numeric text to a finite double; NaN, infinities and non-numbers give NULL.

    Only decimal notation counts: a cast would also read Java's type suffixes ("1.5d") and
    hexadecimal numbers ("0x1p3").
    """
    d = f"try_cast({s} AS DOUBLE)"
    return f"(CASE WHEN {s} RLIKE '{_DECIMAL}' AND abs({d}) != double('Infinity') THEN {d} END)"


def text_long_sql(s: str) -> str:
    """Text of an integral value (``12``, ``"12"``, ``12.0``) to a long; else NULL."""
    d = text_double_sql(s)
    return (f"coalesce(try_cast({s} AS BIGINT), CASE WHEN {d} = floor({d}) "
            f"AND abs({d}) < 9.2e18D THEN CAST({d} AS BIGINT) END)")


def text_bool_sql(s: str) -> str:
    """'true' / 'false' to a boolean; anything else gives NULL."""
    return f"(CASE WHEN {s} = 'true' THEN true WHEN {s} = 'false' THEN false END)"

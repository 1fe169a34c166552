"""The state topic: keyed JSON messages, their encoding, decoding and quarantine.

A message key is the aircraft address (``unknown`` when it is missing) and the
value is a JSON object of the 19 lake fields with NULLs written out.  Decoding
is lenient per field and strict per message: a value that is not valid UTF-8
or not a complete JSON object is quarantined with a reason instead of failing
the run, while odd field values (quoted or non-numeric numbers, NaN, missing
or extra fields) only null the field concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.functions.jsonvalues import text_bool_sql, text_double_sql, text_long_sql, variant_bool_sql
from aerolens.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()


def message_key_sql(icao24: str) -> str:
    """Topic key: the address, or ``unknown`` when it is NULL or ''."""
    return f"coalesce(nullif({icao24}, ''), 'unknown')"


def encode_messages(df: DataFrame, ingested_at_sql: str) -> DataFrame:
    """Keyed messages of state rows, stamped with one ISO-8601 ingest time.

    Returns ``key`` and ``value`` as UTF-8 bytes (the Kafka sink's columns)
    next to the input's other columns; NULL fields are written out as null.
    """
    fields = ", ".join(f"'{c}', {c}" for c in MESSAGE_COLUMNS[:-1])
    value = (f"to_json(named_struct({fields}, 'ingested_at', {ingested_at_sql}), "
             "map('ignoreNullFields', 'false'))")
    return df.selectExpr("*", f"encode({message_key_sql('icao24')}, 'UTF-8') AS key",
                         f"encode({value}, 'UTF-8') AS value")


def iso_utc_sql(ts: str) -> str:
    """ISO-8601 UTC text with microseconds and a +00:00 offset."""
    return f"date_format({ts}, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx\")"


_OPTIONS_SQL = "map('mode', 'PERMISSIVE', 'allowSingleQuotes', 'false')"
_REASON_SQL = (
    "CASE WHEN NOT is_valid_utf8(__text) THEN 'invalid_utf8' "
    "WHEN __doc IS NULL THEN 'malformed_json' END")


def classify_messages(df: DataFrame, value_col: str, fields: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Adds the value as text (``__text``), its all-string parse (``__doc``) and
    the quarantine reason (``__reason``, NULL for decodable messages)."""
    # Every field is parsed as text, so no field value can make the record unreadable.
    ddl = ", ".join(f"`{n}`: STRING" for n in fields.fieldNames())
    # As the only element of an array, an object may have nothing before or after it.
    # Taken out of arrays of one, text and parse are computed once a message: a filter on some
    # fields would otherwise be moved before the parse and repeat it for every field it reads.
    parsed = df.selectExpr("*", f"explode(array(CAST({value_col} AS STRING))) AS __text") \
        .selectExpr("*", f"explode(array(from_json(concat('[', __text, ']'), 'array<struct<{ddl}>>', {_OPTIONS_SQL}))) AS __docs") \
        .selectExpr("* EXCEPT (__docs)", "CASE WHEN size(__docs) = 1 THEN __docs[0] END AS __doc")
    return parsed.selectExpr("*", f"{_REASON_SQL} AS __reason")


def _typed_fields_sql(fields: T.StructType) -> list[str]:
    out = []
    for f in fields.fields:
        raw = f"__doc.`{f.name}`"
        if isinstance(f.dataType, T.StringType):
            sql = raw
        elif isinstance(f.dataType, T.LongType):
            sql = text_long_sql(raw)
        elif isinstance(f.dataType, T.DoubleType):
            sql = text_double_sql(raw)
        else:
            # Booleans count only as JSON true/false: a quoted "true" is text.
            # Only where some field of this name holds a string is the text parsed
            # again with its types; it may be a nested one.
            quoted = f"__text RLIKE '\"{f.name}\"[ \\t\\r\\n]*:[ \\t\\r\\n]*\"'"
            own = f"try_variant_get(try_parse_json(__text), '$.{f.name}', 'variant')"
            sql = f"CASE WHEN {quoted} THEN {variant_bool_sql(own)} ELSE {text_bool_sql(raw)} END"
        out.append(f"{sql} AS {f.name}")
    return out


def decode_messages(messages: DataFrame, value_col: str = "msg_value",
                    keep: list[str] | None = None, added: T.StructType = T.StructType()) -> DataFrame:
    """Decodable messages as 19 typed lake fields (plus the ``keep`` columns).

    ``added`` declares further message fields to decode, by the same rules of their types.
    """
    fields = T.StructType(MESSAGE_SCHEMA.fields + added.fields)
    c = classify_messages(messages, value_col, fields)
    return c.where("__reason IS NULL").selectExpr(*(keep or []), *_typed_fields_sql(fields))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Quarantine: messages that are not valid UTF-8 or not a complete JSON object."""
    return (classify_messages(messages, "msg_value").where("__reason IS NOT NULL")
            .selectExpr("msg_partition", "msg_offset", "CAST(msg_key AS STRING) AS msg_key",
                        "__reason AS reason"))


def message_replays(messages: DataFrame) -> DataFrame:
    """Messages published more than once: same partition, key and value bytes (compared by SHA-256)."""
    return (messages.groupBy("msg_partition", "msg_key", F.sha2("msg_value", 256).alias("digest"))
            .agg(F.expr("min(msg_offset) AS first_offset"), F.expr("max(msg_offset) AS last_offset"),
                 F.expr("count(1) AS copies"))
            .where("copies > 1")
            .select("msg_partition", "msg_key", "first_offset", "last_offset", "copies"))


def ingest_metrics(messages: DataFrame) -> DataFrame:
    """Per publish hour: messages, undecodable ones, unknown keys and distinct aircraft keys."""
    c = classify_messages(messages.select("msg_key", "msg_value", "published_at"), "msg_value") \
        .selectExpr("date_trunc('HOUR', published_at) AS publish_hour",
                    "CAST(msg_key AS STRING) AS k", "__reason")
    return c.groupBy("publish_hour").agg(
        F.expr("count(1) AS messages"), F.expr("count_if(__reason IS NOT NULL) AS corrupt"),
        F.expr("count_if(k = 'unknown') AS unknown_keys"),
        F.expr("count(DISTINCT CASE WHEN k != 'unknown' THEN k END) AS distinct_keys"))

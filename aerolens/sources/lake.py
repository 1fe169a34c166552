"""The hour-partitioned Parquet lake and the day-partitioned raw table.

Lake rows are landed message batches: the 19 lake fields with ``ingested_at``
as ISO-8601 text, under ``year=YYYY/month=MM/day=DD/hour=HH`` folders taken
from each row's own ingest time.  The raw table holds the same rows with
``ingested_at`` parsed, partitioned by its UTC date, and is replaced one day at
a time so that reloads are idempotent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.functions import empty_to_null_sql
from aerolens.schemas import (
    LAKE_PARTITIONS,
    LAKE_SCHEMA,
    RAW_PARTITIONED_SCHEMA,
    RAW_SCHEMA,
)
from aerolens.sources.notes import read_note, write_note
from aerolens.streaming.tables import path_exists, replace_partitions

# ISO-8601 date-time with a Z or +hh:mm offset, with or without a fraction.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?"
               r"(Z|[+-][0-9]{2}:[0-9]{2})$")
RAW_COLUMNS = RAW_SCHEMA.fieldNames()
SCHEMA_NOTE = "_schema"
# How a lake row was stored, not what the message said.
STORAGE_COLUMNS = ("file_name", "batch_id", "msg_partition", "msg_offset")


def parse_instant_sql(text: str) -> str:
    """ISO-8601 text with an offset (or Z) to a timestamp; anything else is NULL."""
    return f"(CASE WHEN {text} RLIKE '{ISO_INSTANT}' THEN try_cast({text} AS TIMESTAMP) END)"


def parse_instant(text: str) -> Column:
    return F.expr(parse_instant_sql(text))


def lake_partitions(df: DataFrame, clock_sql: str = "current_timestamp()") -> DataFrame:
    """Adds zero-padded ``year``, ``month``, ``day``, ``hour`` of each row's ingest time.

    A missing or unparseable ``ingested_at`` falls back to ``clock_sql`` (the
    run time by default), so such rows still land and can be counted.  Other
    columns (an added field, the message's offset) are carried along.
    """
    ts = f"coalesce({parse_instant_sql('ingested_at')}, {clock_sql})"
    return df.selectExpr("*", f"{ts} AS __ts") \
        .selectExpr("* EXCEPT (__ts)", "date_format(__ts, 'yyyy') AS year",
                    "date_format(__ts, 'MM') AS month", "date_format(__ts, 'dd') AS day",
                    "date_format(__ts, 'HH') AS hour")


def write_lake(df: DataFrame, path: str) -> None:
    """Append rows as Snappy Parquet under their hour folders, with any field added to the messages."""
    (df.drop(*STORAGE_COLUMNS).hint("rebalance", *LAKE_PARTITIONS).write.mode("append")
     .partitionBy(*LAKE_PARTITIONS).option("compression", "snappy").parquet(path))


def read_lake(spark: SparkSession, path: str, added: T.StructType = T.StructType()) -> DataFrame:
    """The lake with its fixed schema (partition values stay zero-padded strings).

    ``added`` declares fields that later messages gained; they are NULL in earlier rows.  A lake in which
    nothing has landed is empty.
    """
    schema = T.StructType(LAKE_SCHEMA.fields + added.fields)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
            .option("basePath", path).parquet(path).select(*schema.fieldNames()))


def day_folder(lake: DataFrame, day: dt.date) -> DataFrame:
    """Rows stored under one day's folders (a partition filter on the lake)."""
    return lake.where(f"year = '{day.year:04d}' AND month = '{day.month:02d}' "
                      f"AND day = '{day.day:02d}'")


def read_lake_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """The ``.parquet`` files of one day's folders (a pruned partition scan)."""
    return day_folder(read_lake(spark, path), day)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union of batches aligned by column name; duplicates stay.

    A batch may carry columns the others lack (a field added later); those
    are NULL in the other batches' rows.
    """
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


FOLDER_DATE_SQL = "make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))"


def to_raw_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """Decoded lake fields as raw-table columns (plus ``keep`` SQL): parsed ingest
    time, '' squawk and sensors to NULL.  A time that does not parse becomes NULL."""
    cols = []
    for name in RAW_COLUMNS:
        if name == "ingested_at":
            cols.append(parse_instant_sql("ingested_at") + " AS ingested_at")
        elif name in ("squawk", "sensors"):
            cols.append(empty_to_null_sql(name) + f" AS {name}")
        else:
            cols.append(name)
    return rows.selectExpr(*cols, *keep)


def normalize_for_load(lake_rows: DataFrame) -> DataFrame:
    """Lake rows as raw rows with ``ingested_date`` taken from the folder day.

    Columns the lake gained (a new message field) are carried through.

    Rows whose time does not parse get a NULL ``ingested_at`` here; loaders
    split them off into quarantine.
    """
    known = {*LAKE_SCHEMA.fieldNames(), *STORAGE_COLUMNS}
    added = [f"`{c}`" for c in lake_rows.columns if c not in known]
    return to_raw_rows(lake_rows, *added, f"{FOLDER_DATE_SQL} AS ingested_date")


def misfiled_lake_rows(lake: DataFrame) -> DataFrame:
    """Rows stored under an hour folder other than their own ingest hour."""
    hours = lake.selectExpr(
        "make_timestamp(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), "
        "CAST(hour AS INT), 0, 0) AS folder_hour",
        f"date_trunc('HOUR', {parse_instant_sql('ingested_at')}) AS own_hour")
    return (hours.where("own_hour IS NOT NULL AND folder_hour != own_hour")
            .groupBy("folder_hour", "own_hour").agg(F.expr("count(1) AS rows")))


def refile(lake: DataFrame) -> DataFrame:
    """Lake rows with the folder of their own ingest hour; rows without a readable time keep theirs.

    Fields that later messages gained are kept.
    """
    own = parse_instant_sql("ingested_at")
    parts = zip(LAKE_PARTITIONS, ("yyyy", "MM", "dd", "HH"))
    sent = [f"`{c}`" for c in lake.columns if c not in (*LAKE_PARTITIONS, *STORAGE_COLUMNS)]
    return lake.selectExpr(*sent,
                           *(f"coalesce(date_format({own}, '{form}'), {name}) AS {name}" for name, form in parts))


@dataclass(frozen=True)
class LoadResult:
    """Outcome of loading lake days into the raw table."""

    status: str
    rows_loaded: int
    rows_rejected: int = 0
    by_day: dict[dt.date, int] = field(default_factory=dict)


def _remember_columns(rows: DataFrame, raw_path: str) -> None:
    """Notes the table's schema beside it, so that readers needn't merge those of all files."""
    spark, path = rows.sparkSession, f"{raw_path}/{SCHEMA_NOTE}"
    noted = read_note(spark, path)
    known = T.StructType.fromJson(noted) if noted else RAW_PARTITIONED_SCHEMA
    added = [f for f in rows.schema.fields if f.name not in known.fieldNames()]
    if added or not noted:
        if not noted and path_exists(spark, raw_path):  # a table that began without a note
            known = spark.read.option("mergeSchema", "true").parquet(raw_path).schema
            added = [f for f in rows.schema.fields if f.name not in known.fieldNames()]
        write_note(spark, path, T.StructType(known.fields + added).jsonValue())


def write_raw_days(rows: DataFrame, raw_path: str) -> None:
    """Replace exactly the ``ingested_date`` partitions present in ``rows``."""
    _remember_columns(rows, raw_path)
    (rows.hint("rebalance", "ingested_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingested_date").parquet(raw_path))


def append_raw_rows(rows: DataFrame, raw_path: str) -> None:
    """Add rows to their ``ingested_date`` partitions and leave the files there as they are."""
    _remember_columns(rows, raw_path)
    rows.hint("rebalance", "ingested_date").write.mode("append").partitionBy("ingested_date").parquet(raw_path)


def init_raw_table(raw: DataFrame, raw_path: str) -> None:
    """Write a raw table partitioned by the UTC date of ``ingested_at``."""
    write_raw_days(raw.selectExpr(*RAW_COLUMNS, "to_date(ingested_at) AS ingested_date"),
                   raw_path)


def read_raw(spark: SparkSession, raw_path: str, added: T.StructType | None = None) -> DataFrame:
    """The raw table, empty if nothing was loaded yet.

    Loads may have added columns: ``added`` declares them, else all that loads have noted are read.
    """
    if added is not None:
        schema = T.StructType(RAW_PARTITIONED_SCHEMA.fields + added.fields)
    elif noted := read_note(spark, f"{raw_path}/{SCHEMA_NOTE}"):
        schema = T.StructType.fromJson(noted)
    elif path_exists(spark, raw_path):
        return spark.read.option("mergeSchema", "true").parquet(raw_path)
    else:
        schema = RAW_PARTITIONED_SCHEMA
    if not path_exists(spark, raw_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(raw_path).select(*schema.fieldNames())


def load_days(lake_rows: DataFrame, raw_path: str, quarantine_path: str | None = None) -> LoadResult:
    """Load lake rows (already restricted to whole day folders) into the raw table.

    Each day present replaces its raw partition, even when none of its rows is
    left, so a rerun gives the same table.  Rows whose ingest time does not
    parse are counted and, when ``quarantine_path`` is given, replace that day's
    quarantine.  With no input rows nothing is touched and the status is
    ``skipped_no_files``.
    """
    counts = (lake_rows.selectExpr(f"{FOLDER_DATE_SQL} AS day", f"{parse_instant_sql('ingested_at')} AS ts")
              .groupBy("day").agg(F.expr("count(ts) AS loaded"), F.expr("count_if(ts IS NULL) AS rejected")).collect())
    if not counts:
        return LoadResult("skipped_no_files", 0, 0)
    days = [(r["day"],) for r in counts]
    normalized = normalize_for_load(lake_rows)
    _remember_columns(normalized, raw_path)
    replace_partitions(normalized.where("ingested_at IS NOT NULL"), raw_path, ["ingested_date"], days)
    if quarantine_path is not None:
        rejected = (lake_rows.where(f"{parse_instant_sql('ingested_at')} IS NULL")
                    .selectExpr("*", f"{FOLDER_DATE_SQL} AS ingested_date"))
        replace_partitions(rejected, quarantine_path, ["ingested_date"], days)
    return LoadResult("loaded", sum(r["loaded"] for r in counts), sum(r["rejected"] for r in counts),
                      {r["day"]: r["loaded"] for r in counts})


def load_day(lake: DataFrame, day: dt.date, raw_path: str,
             quarantine_path: str | None = None) -> LoadResult:
    """Replace one day of the raw table with that day's lake folders."""
    return load_days(day_folder(lake, day), raw_path, quarantine_path)

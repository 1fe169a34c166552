"""Loading lake days into the raw table: single days and backfilled ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from aerolens.sources.lake import FOLDER_DATE_SQL, load_days


def backfill_days(lake: DataFrame, raw_path: str, start: dt.date, end: dt.date,
                  quarantine_path: str | None = None) -> DataFrame:
    """Reload every day of ``[start, end]`` that has lake folders, in one pass.

    The days that have files are replaced, those without keep their raw
    partition.  Returns one row per calendar day: ``loaded`` or
    ``skipped_no_files`` and the number of rows whose ingest time parsed.
    """
    in_range = lake.where(f"{FOLDER_DATE_SQL} BETWEEN DATE'{start}' AND DATE'{end}'")
    loaded = load_days(in_range, raw_path, quarantine_path).by_day
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    return lake.sparkSession.createDataFrame(
        [(d, "loaded" if d in loaded else "skipped_no_files", loaded.get(d, 0)) for d in days],
        "day date, status string, rows_loaded bigint")

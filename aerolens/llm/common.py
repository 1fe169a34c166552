"""Small helpers the corpus operators share: words, written tables and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.session import new_run_dir

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The space-separated words of a text; none for a null, empty or blank one."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back.

    Cuts the lineage: later steps read the files again after a lost executor
    instead of recomputing, and Spark knows the table's size when it plans joins.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """``name``, with underscores at its end as long as ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def numbered(df: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``df`` with a whole number that no other row has, and the name of that column.

    It is the key itself where keys are unique whole numbers.  If some are repeated or null, the table is first
    stored with numbers of its own, so that every later step reads the same ones.
    """
    row = unused("row_number", df)
    rows = df.withColumn(row, F.col(key).try_cast("long"))
    if rows.groupBy(row).agg(F.count("*").alias("n")).where(F.col(row).isNull() | (F.col("n") > 1)).isEmpty():
        return rows, row
    return written(df.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _towards_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step on edges (a > b): neighbours of a node move to its smallest neighbour.

    With ``larger`` each node hands its larger neighbours on, else its smaller
    ones and itself.  Minima are aggregated before the shuffle and joined back,
    so a node with very many neighbours is never gathered in one task.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = both.where("b > a").join(lowest, "a")
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.unionByName(edges.select("a", F.col("a").alias("b"))).join(lowest, "a")
    return joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b) between integer ids.

    Returns (a, b): every id that is not the smallest of its component, with
    that smallest id.  Alternates large-star and small-star steps; the number
    of rounds grows with the logarithm of the longest path.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            return edges
        state = now
        edges = written(_towards_minimum(_towards_minimum(edges, larger=True), larger=False), "links")


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values the place of its smallest one, the leftmost if several are equal."""
    least, place, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        left = least[:-step] <= least[step:]
        least, place = np.where(left, least[:-step], least[step:]), np.where(left, place[:-step], place[step:])
        span += step
    return place

"""Mixing sources to target weights by balanced (cube-method) sampling.

Every document of a source is due the same number of copies, target over size.
The whole part is taken outright; the fraction is an inclusion probability.
The cube method moves the probabilities of three documents at a time along the direction that changes
neither the number of documents nor the number of words taken, until at most two per
group are still undecided.  Those go on to the next, wider groups, and the last
dozen of each source are rounded together to the nearest word total.
"""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.common import written

GROUP = 4000
LANDING = 12


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Adds target to (source, total): shares of the grand total by weight.

    Weights repeat over the sources by code point, null last.  A target stops at ``most`` times
    its source's total and the excess goes to the others by weight, so
    targets are the lower of that bound and weight times one common level.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    ranked = ranked.withColumn("bound", F.col("total") * F.lit(float(most)))
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("bound").over(by_bound.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_bound.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", (F.sum("total").over(everything) - filled) / left)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.col("level"))).over(everything)
    return (ranked.withColumn("target", F.least("bound", F.coalesce(common, F.lit(0.0)) * F.col("weight")))
            .drop("weight", "bound", "level"))


def flight(chances: list[float], sizes: list[int], draw: random.Random, held: frozenset[int] = frozenset()) -> list[float]:
    """Moves the chances, but for those held, until at most two lie strictly between 0 and 1.

    Their sum and their sum weighted by size stay as they were, and each
    chance keeps its value on average.
    """
    chances = list(chances)
    waiting = iter([i for i, p in enumerate(chances) if 0 < p < 1 and i not in held])
    active = list(itertools.islice(waiting, 3))
    while len(active) == 3:
        a, b, c = (sizes[i] for i in active)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        ahead = min((1 - chances[i] if w > 0 else chances[i]) / abs(w) for i, w in zip(active, way) if w)
        back = min((chances[i] if w > 0 else 1 - chances[i]) / abs(w) for i, w in zip(active, way) if w)
        step = ahead if draw.random() * (ahead + back) < back else -back
        for i, w in zip(active, way):
            p = chances[i] + step * w
            chances[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        active = [i for i in active if 0 < chances[i] < 1]
        active += itertools.islice(waiting, 3 - len(active))
    return chances


def landing(chances: list[float], sizes: list[int]) -> list[float]:
    """The chances with the open ones rounded so that their number and then their words stay closest."""
    still = [i for i, p in enumerate(chances) if 0 < p < 1]
    if not still:
        return chances
    takes = np.array(list(itertools.product((0.0, 1.0), repeat=len(still))))
    open_chances, open_sizes = np.array([chances[i] for i in still]), np.array([sizes[i] for i in still], dtype=float)
    off = np.abs(takes.sum(axis=1) - open_chances.sum())
    words = np.abs(takes @ open_sizes - open_chances @ open_sizes)
    best = takes[np.lexsort((words, off > 1))[0]]
    return [best[still.index(i)] if i in still else p for i, p in enumerate(chances)]


def _settle(last: bool, seed: int):
    """The flight over one group; in the last round the rest is rounded to the nearest total."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id"], ascending=[False, True], ignore_index=True)
        first = rows.iloc[0]
        draw = random.Random(zlib.crc32(f"{seed} {first['source']} {first['bucket']} {len(rows)}".encode()))
        sizes = rows["size"].tolist()
        # The last round keeps documents of all sizes back, so that rounding them can meet the total.
        held = frozenset(range(0, len(rows), -(-len(rows) // LANDING))) if last else frozenset()
        chances = flight(rows["chance"].tolist(), sizes, draw, held)
        if last:
            chances = landing(chances, sizes)
        rows["chance"] = chances
        return rows
    return settle


def mix_sources(rows: DataFrame, key: str, source: str, size: str, weights: tuple[int, ...] = (5, 2, 1),
                most: int = 3, seed: int = 11) -> DataFrame:
    """(key, source, size, source_size, target, copies) for every row.

    ``copies`` is how often the mix takes the document, at most ``most`` times.  The outcome
    depends on the rows and the seed alone.  Null sizes count as 0; documents
    of size 0 are taken like others.  A source whose total is 0 is not taken.
    """
    rows = rows.select(F.col(key).alias("id"), F.col(source).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = written(rows, "sizes")
    sources = written(source_targets(rows.groupBy("source").agg(F.sum("size").alias("total"), F.count("*").alias("n")),
                                     weights, most), "sources")
    due = F.when(F.col("total") > 0, F.least(F.lit(float(most)), F.round(F.col("target") / F.col("total"), 12))).otherwise(0.0)
    rows = (rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("due", due)
            .withColumn("whole", F.floor("due")).withColumn("chance", F.col("due") - F.col("whole")))
    columns = ["id", "source", "size", "total", "target", "n", "whole", "chance"]
    schema = "id long, source string, size long, total long, target double, n long, whole long, chance double, bucket long"
    open_rows, settled, largest = rows.select(columns), None, sources.agg(F.max("n")).first()[0] or 0
    for turn in itertools.count():
        last = largest <= GROUP
        buckets = F.ceil(F.col("n") / GROUP)
        moved = written(open_rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + turn), "id"), buckets))
                        .groupBy("source", "bucket").applyInPandas(_settle(last, seed + turn), schema), "mix")
        done = moved.where("chance = 0 OR chance = 1")
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        # Each group leaves two open rows at most.
        largest = 2 * -(-largest // GROUP)
        open_rows = moved.where("chance > 0 AND chance < 1").withColumn("n", 2 * F.ceil(F.col("n") / GROUP)).select(columns)
    return settled.select(F.col("id").alias(key), F.col("source").alias(source), "size", F.col("total").alias("source_size"),
                          "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"))

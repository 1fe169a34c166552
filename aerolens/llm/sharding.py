"""A uniform shuffle of rows into shards of exact sizes.

Rows are hashed into blocks.  A communication matrix, drawn from the exact
multivariate hypergeometric law, fixes how many rows each block sends to each
shard.  Every block permutes its rows and deals them out by these counts, and every
shard permutes what it received.  The result is distributed like a random
permutation of the whole table cut into shards whose sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.common import written


def _let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it under ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def hypergeometric(pool: str, marked: str, drawn: str, uniform: str) -> str:
    """SQL for the number of marked items among ``drawn`` ones out of ``pool``.

    Inverts the distribution at ``uniform`` (0 to 1).  Weights follow from each other by
    the ratio of neighbouring probabilities, within nine standard
    deviations of the mean, outside which less than 1e-15 of the mass lies.
    """
    mean = f"({drawn} * {marked} / greatest({pool}, 1D))"
    reach = (f"(9 * sqrt({mean} * (1 - {marked} / greatest({pool}, 1D))"
             f" * ({pool} - {drawn}) / greatest({pool} - 1D, 1D)) + 9)")
    low = f"greatest(0L, {drawn} + {marked} - {pool}, cast(floor({mean} - {reach}) AS bigint))"
    high = f"least({drawn}, {marked}, cast(ceil({mean} + {reach}) AS bigint))"
    step = (f"s.w * ({marked} - x) * ({drawn} - x) / ((x + 1D) * ({pool} - {marked} - {drawn} + x + 1))")
    total = ("aggregate(sequence(r.low, r.high), named_struct('w', 1D, 'sum', 0D),"
             f" (s, x) -> named_struct('w', {step}, 'sum', s.sum + s.w), s -> s.sum)")
    found = (f"aggregate(sequence(r.low, r.high), named_struct('w', 1D, 'rest', {uniform} * {total}, 'at', r.low),"
             f" (s, x) -> CASE WHEN s.rest >= s.w THEN named_struct('w', {step}, 'rest', s.rest - s.w, 'at', x + 1)"
             " ELSE s END, s -> least(s.at, r.high))")
    return _let("r", f"named_struct('low', {low}, 'high', {high})", found)


def deal(blocks: str, room: str, seed: int) -> str:
    """SQL for one row of counts per block: how many of its rows each shard gets.

    ``blocks`` is an array of (id, rows), ``room`` the array of rows each shard
    still takes; both have the same sum.  Blocks draw one after the other from the room left.
    """
    uniform = f"(shiftrightunsigned(xxhash64({seed}L, b.id, size(t.counts)), 11) / 9007199254740992D)"
    draw = hypergeometric("t.pool", "c", "t.need", uniform)
    counts = (f"aggregate(d.room, named_struct('counts', cast(array() AS array<bigint>), 'need', b.rows,"
              " 'pool', aggregate(d.room, 0L, (n, c) -> n + c)),"
              " (t, c) -> " + _let("x", draw, "named_struct('counts', concat(t.counts, array(x)), 'need', t.need - x,"
                                              " 'pool', t.pool - c)") + ", t -> t.counts)")
    return (f"aggregate({blocks}, named_struct('room', {room}, 'dealt', cast(array() AS"
            " array<struct<id: bigint, counts: array<bigint>>>)), (d, b) -> "
            + _let("k", counts, "named_struct('room', zip_with(d.room, k, (c, x) -> c - x),"
                                " 'dealt', concat(d.dealt, array(named_struct('id', b.id, 'counts', k))))")
            + ", d -> d.dealt)")


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """(block, counts) for block sizes (block, rows).

    Drawn in two levels: first for groups of about sqrt(blocks) blocks, then for the
    blocks of each group side by side.
    """
    groups = F.expr("cast(ceil(sqrt(count(*) OVER ())) AS bigint)")
    grouped = (sizes.withColumn("part", F.col("block") % groups).groupBy("part")
               .agg(F.sum("rows").alias("rows"),
                    F.sort_array(F.collect_list(F.struct(F.col("block").alias("id"), "rows"))).alias("blocks")))
    room = f"transform(sequence(0L, {shards - 1}L), s -> total div {shards} + if(s < total % {shards}, 1L, 0L))"
    top = (grouped.agg(F.sum("rows").alias("total"),
                       F.sort_array(F.collect_list(F.struct(F.col("part").alias("id"), "rows"))).alias("parts"))
           .where("total > 0")
           .select(F.explode(F.expr(deal("parts", room, seed))).alias("p"))
           .select(F.col("p.id").alias("part"), F.col("p.counts").alias("room")))
    return (grouped.join(top, "part").select(F.explode(F.expr(deal("blocks", "room", seed + 1))).alias("b"))
            .select(F.col("b.id").alias("block"), F.col("b.counts").alias("counts")))


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with shard (0 to shards - 1) and slot, gapless from 0 in each shard.

    The outcome depends on the keys, the shard count and the seed alone.  Rows that repeat a
    key (or have a null one) are placed singly, in an order among themselves
    that may differ between runs.  An empty table gives an empty result.
    """
    total = rows.count()
    # About sqrt(n) blocks: their rows fit a task, their counts a small table.
    blocks = max(1, math.ceil(math.sqrt(total)))
    keyed = rows.withColumns({"_first": F.xxhash64(F.lit(seed), F.col(key)),
                              "_second": F.xxhash64(F.lit(seed + 1), F.col(key))})
    keyed = keyed.withColumn("_block", F.pmod(F.xxhash64("_first"), F.lit(blocks)))
    matrix = communication_matrix(keyed.groupBy(F.col("_block").alias("block")).agg(F.count("*").alias("rows")),
                                  shards, seed)
    ends = matrix.select(F.col("block").alias("_block"), F.expr(
        "transform(counts, (c, i) -> aggregate(slice(counts, 1, i + 1), 0L, (a, x) -> a + x))").alias("_ends"))
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_first", key))
    dealt = (keyed.withColumn("_place", place).join(ends, "_block")
             .withColumn("shard", F.expr("size(filter(_ends, e -> e < _place))"))
             .withColumn("_bin", F.pmod(F.shiftrightunsigned("_second", 32), F.lit(math.ceil(blocks / shards))))
             .drop("_ends", "_place", "_block", "_first"))
    dealt = written(dealt, "dealt")
    before = Window.partitionBy("shard").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_bin").agg(F.count("*").alias("_n"))
              .select("shard", "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("shard", "_bin").orderBy("_second", key))
    return (dealt.withColumn("slot", within).join(starts, ["shard", "_bin"])
            .withColumn("slot", F.col("_start") + F.col("slot") - 1)
            .drop("_start", "_bin", "_second"))

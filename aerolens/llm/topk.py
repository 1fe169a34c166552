"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to integers and stored as bitmaps: one per dimension and bit, each
with one place per row of a block.  A query's scores are sums of these bitmaps, weighted by
the bits of the query's own components, so one machine word adds for 64 rows.  The k-th
highest sum is read off from the most significant slice downward.  The lowest bits of the
index are left out of the sums; rows that could still pass the k-th sum with them are
scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.common import written

BLOCK = 16_384  # rows of an index block
ASKED = 1_024  # queries that meet a block in one go
UNSUMMED = 2  # lowest bits of the index, read only for rows at the boundary

INDEX = "block long, ids binary, low long, dimensions long, bits long, slices binary"
FOUND = "query_id long, vec_id long, score long"


def quantised(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """floor(scale * component) as a matrix of integers; shorter vectors are padded with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    filled = np.arange(sizes.max(initial=0)) < sizes[:, None]
    matrix = np.zeros(filled.shape)
    matrix[filled] = pc.list_flatten(vectors).to_numpy()
    matrix = np.floor(matrix * scale)
    if filled.shape[1] * np.abs(matrix).max(initial=0) ** 2 >= 2 ** 62:
        raise OverflowError("components are too large: their inner product doesn't fit 64 bits")
    return matrix.astype(np.int64)


def slice_bits(values: np.ndarray) -> tuple[int, np.ndarray]:
    """The smallest value, and bitmaps (dimension, bit, 64 rows a word) of what the values exceed it by."""
    low = int(values.min(initial=0))
    above = (values - low).T
    bits = range(max(1, int(above.max(initial=0)).bit_length()))
    packed = np.stack([np.packbits((above >> b & 1).astype(bool), axis=1, bitorder="little") for b in bits], axis=1)
    words = np.zeros((*packed.shape[:2], -(-len(values) // 64) * 8), np.uint8)
    words[:, :, :packed.shape[2]] = packed
    return low, words.view("<u8")


def add_bitmaps(weighted: list[np.ndarray]) -> list[np.ndarray]:
    """Slices of the rows' sums, lowest first, where a bit set in ``weighted[i]`` (bitmap, word) counts 2**i."""
    total, carried = [], []
    while len(total) < len(weighted) or carried:
        rows = np.concatenate([*weighted[len(total):len(total) + 1], *carried])
        carried = []
        while len(rows) > 2:  # full adders: three bitmaps become a sum and a carry
            n = len(rows) // 3
            a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
            odd = a ^ b
            carried.append(a & b | odd & c)
            rows = np.concatenate([odd ^ c, rows[3 * n:]])
        if len(rows) == 2:
            carried.append(rows[:1] & rows[1:])
            rows = rows[:1] ^ rows[1:]
        total.append(rows[0] if len(rows) else np.zeros(rows.shape[1], np.uint64))
    return total


def kth_highest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th highest sum among ``rows``, bit by bit from the most significant slice; 0 if there are fewer rows."""
    found = 0
    for bit in reversed(range(len(total))):
        high = rows & total[bit]
        if (n := int(np.bitwise_count(high).sum())) >= k:
            rows, found = high, found | 1 << bit
        else:
            rows, k = rows & ~total[bit], k - n
    return found


def at_least(total: list[np.ndarray], rows: np.ndarray, bound: int) -> np.ndarray:
    """Those of ``rows`` whose sum is ``bound`` or more."""
    if bound <= 0:
        return rows
    above = np.zeros_like(rows)
    for bit in reversed(range(len(total))):
        if bound >> bit & 1:
            rows = rows & total[bit]
        else:
            above, rows = above | rows & total[bit], rows & ~total[bit]
    return above | rows


class Block:
    """An index block as tasks search it."""

    def __init__(self, ids: bytes, low: int, dimensions: int, bits: int, slices: bytes):
        self.ids, self.low, self.bits = np.frombuffer(ids, "<i8"), low, bits
        self.slices = np.frombuffer(slices, "<u8").reshape(dimensions, bits, -1)
        # Complements turn a negative factor into a positive one, so sums only ever grow.
        self.either = np.concatenate([self.slices, ~self.slices]).reshape(2 * dimensions * bits, -1)
        self.unsummed = min(UNSUMMED, bits - 1)
        every = np.zeros(self.slices.shape[2] * 64, np.uint8)
        every[:len(self.ids)] = 1
        self.every = np.packbits(every, bitorder="little").view("<u8")

    def _weighted(self, query: np.ndarray) -> list[np.ndarray]:
        factor = np.abs(query)
        dimension, power = np.nonzero(factor[:, None] >> np.arange(int(factor.max(initial=0)).bit_length()) & 1)
        first = (dimension + np.where(query[dimension] < 0, len(query), 0)) * self.bits
        bit = np.arange(self.unsummed, self.bits)
        place, weight = (first[:, None] + bit).ravel(), (power[:, None] + bit - self.unsummed).ravel()
        return [self.either[place[weight == w]] for w in range(int(weight.max(initial=-1)) + 1)]

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The exact scores of the rows with these numbers."""
        word, shift = rows // 64, (rows % 64).astype(np.uint64)
        values = np.full((len(self.slices), len(rows)), self.low)
        for bit in range(self.bits):
            values += (self.slices[:, bit, word] >> shift & np.uint64(1)).astype(np.int64) << bit
        return query @ values

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but ``own``; of equal scores the smaller ids."""
        size = len(self.slices)  # dimensions that one side lacks count as zeros
        query = np.pad(query[:size], (0, max(0, size - len(query))))
        rows = self.every.copy()
        for place in np.flatnonzero(self.ids == own):
            rows[place // 64] &= ~np.uint64(1 << int(place) % 64)
        if total := add_bitmaps(self._weighted(query)):
            left_out = int(np.abs(query).sum()) * ((1 << self.unsummed) - 1) >> self.unsummed
            rows = at_least(total, rows, kth_highest(total, rows, k) - left_out)
        rows = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        ids, scores = self.ids[rows], self.scores(query, rows)
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def _index(scale: float):
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        values = quantised(rows["vector"], scale)
        low, slices = slice_bits(values)
        ids = rows["id"].to_numpy().astype("<i8").tobytes()
        row = (key[0].as_py(), ids, low, slices.shape[0], slices.shape[1], slices.tobytes())
        return pa.table([[x] for x in row], names=[part.split()[0] for part in INDEX.split(", ")])
    return build


def _search(scale: float, k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        for row in index.drop_columns(["block", "part"]).to_pylist():
            block = Block(**row)
            for own, query in zip(queries["id"].to_pylist(), quantised(queries["vector"], scale)):
                ids, scores = block.top(query, own, k)
                found.append((np.full(len(ids), own), ids, scores))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])
    return search


def top_inner_products(vectors: DataFrame, asked: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                       scale: float = 256.0, block: int = BLOCK) -> DataFrame:
    """The k rows with the highest inner product for every row where ``asked`` holds.

    Components count as floor(scale * component).  Returns (query_id, rank, vec_id, score), ranks
    from 1, equal scores by smaller id; a query is never its own result.  Rows without an
    id take no part, nor do vectors that are null or hold null or non-finite components.  An
    id that occurs with several vectors has the smallest of them.  Vectors of different lengths are
    compared as if the shorter one ended in zeros.
    """
    spark = vectors.sparkSession
    usable = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), asked.alias("asked"))
              .where("id IS NOT NULL AND vector IS NOT NULL")
              .where("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"))
    usable = written(usable.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")), "vectors")
    queries = usable.where("asked")
    blocks, parts = max(1, math.ceil(usable.count() / block)), max(1, math.ceil(queries.count() / ASKED))
    index = written(usable.select("id", "vector", F.expr(f"pmod(xxhash64(id), {blocks})").alias("block"))
                    .groupBy("block").applyInArrow(_index(scale), INDEX), "slices")
    # Every block meets every part of the queries in a task of its own; both have a bounded size.
    tasks = min(blocks * parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    index = index.withColumn("part", F.expr(f"explode(sequence(0L, {parts - 1}L))"))
    queries = queries.select("id", "vector", F.expr(f"pmod(xxhash64(id, 1), {parts})").alias("part"),
                             F.expr(f"explode(sequence(0L, {blocks - 1}L))").alias("block"))
    found = (index.repartition(tasks, "block", "part").groupBy("block", "part")
             .cogroup(queries.repartition(tasks, "block", "part").groupBy("block", "part"))
             .applyInArrow(_search(scale, k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

A text's fingerprint has bit i set when over half of its word shingles have it set in
their 64-bit hashes.  Fingerprints within ``radius`` bits are found
through 2^(radius + 1) - 1 tables, each looking at a part of the bits.  Every
bit is given a non-zero vector of radius + 1 binary digits and table v sees the
bits whose vector has an odd inner product with v.  At most ``radius`` differing bits span
fewer dimensions than there are digits, so some table sees none of them: no
pair within the radius is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import components, numbered, written

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a UTF-8 text, A-Z lower-cased.

    Shingles are ``shingle`` consecutive words joined by spaces, repeats included; a shorter text is
    one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(g, seed) for g in grams], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.einsum("ij,jk->ik", np.bincount(columns.ravel(), minlength=2048).reshape(8, 256), _BYTE_BITS)
    bits = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def table_masks(radius: int, bits: int = 64) -> list[int]:
    """The bit mask of each covering table."""
    vectors = 2 ** (radius + 1)
    given = [i % (vectors - 1) + 1 for i in range(bits)]
    return [sum(1 << i for i, g in enumerate(given) if (g & v).bit_count() % 2) for v in range(1, vectors)]


def _linked(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Spanning links (index, index) of the fingerprints within the radius of each other.

    A search over those not yet reached: a dense group is reached from its first
    members, so the work stays far below that of comparing all pairs.
    """
    rest = np.arange(len(prints))
    while len(rest) > 1:
        frontier, root = [rest[0]], rest[0]
        rest = rest[1:]
        while frontier and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[frontier.pop()]) <= radius
            frontier.extend(rest[near])
            yield from ((root, x) for x in rest[near])
            rest = rest[~near]


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket of rows sorted by (table, bucket); a bucket may span batches."""
    held: list[pa.RecordBatch] = []

    def links(rows: pa.Table) -> pa.RecordBatch:
        table, bucket, prints, ids = (rows.column(i).to_numpy() for i in range(4))
        ends = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(table) != 0)) + 1
        bounds = np.concatenate([[0], ends, [len(ids)]])
        found = [(ids[a + x], ids[a + y]) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1
                 for x, y in _linked(prints[a:b].view(np.uint64), radius)]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table, bucket = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        start = int(np.flatnonzero((bucket != bucket[-1]) | (table != table[-1]))[-1:].sum() + 1) \
            if (bucket[0], table[0]) != (bucket[-1], table[-1]) else 0
        same = held and (held[0].column(0)[0].as_py(), held[0].column(1)[0].as_py()) == (table[0], bucket[0])
        if start or not same:
            complete = held + ([batch.slice(0, start)] if start else [])
            if complete:
                yield links(pa.Table.from_batches(complete))
            held = []
        held.append(batch.slice(start))
    if held:
        yield links(pa.Table.from_batches(held))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3, seed: int = 42) -> DataFrame:
    """(key, fingerprint, component_id) for every row.

    component_id is the smallest key reachable over links of at most ``radius`` bits, the row's
    own included.  Texts without words all have fingerprint 0 and link like others.
    Rows with a null key get their group's component.  Equal fingerprints are
    handled once, whatever their number.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["id", "print"])

    hashed = written(docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
                     .mapInArrow(prints, "id long, print long"), "fingerprints")
    groups = written(hashed.groupBy("print").agg(F.min("id").alias("id")), "fingerprint-groups")
    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
                       for i, m in enumerate(table_masks(radius))))
    buckets = (groups.where("id IS NOT NULL").select(F.explode(tables).alias("t"), "print", "id")
               .select("t.table", "t.bucket", "print", "id")
               .repartition("table", "bucket").sortWithinPartitions("table", "bucket", "print"))
    links = buckets.mapInArrow(lambda batches: _bucket_links(batches, radius), "a long, b long")
    lowest = components(links)
    classes = (groups.join(lowest, groups["id"] == lowest["a"], "left")
               .select("print", F.coalesce("b", "id").alias("component_id")))
    return (hashed.join(classes, "print")
            .select(F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                     radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of its smallest key.

    Where keys are repeated or null, every row is judged by its own text, and the row that comes first stays.
    """
    rows, row = numbered(docs, key)
    groups = near_duplicates(rows, row, text, shingle, radius)
    dropped = written(groups.where(F.col(row) != F.col("component_id")).select(row), "near-duplicates")
    return rows.join(dropped, row, "left_anti").select(docs.columns)

"""Removal of byte strings that occur more than once, by column-wise sorting of aligned texts.

Two equal strings of ``length`` bytes hold the same smallest short gram (by hash) at the
same place.  Aligned on it, they lie in the same columns, so a collection only has to be sorted
within one gram's group.  There the order of the suffixes and their
common prefixes are built column by column, from the right: each round
puts one more byte before every text, sorts the previous order stably by it and
derives the new common prefixes from the old.  Memory is touched in
sequence, and the number of rounds is the string length, not that of the longest document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolens.llm.common import leftmost_minima, numbered, written

GRAM = 50
PAD = 0xFF  # never part of a UTF-8 text
_BASE = 0x9E3779B97F4A7C15
RUN = "id long, gram long, content long, first int, last int, at int"


class _Hashes:
    """Polynomial hashes (modulo 2^64) of any stretch of a text, from sums over its prefixes."""

    powers = np.ones(1, dtype=np.uint64)
    inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, text: np.ndarray):
        if len(text) >= len(_Hashes.powers):
            size = 2 * len(text) + 2
            for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(_Hashes, name, np.multiply.accumulate(factors))
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.powers[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(32))


def aligned_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(gram, content, first, last, at): for each smallest gram, the string starts that hold it.

    Strings starting at first..last have their leftmost smallest gram at position ``at``.
    ``content`` hashes all bytes of these strings and where the gram lies.
    """
    if len(text) < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int32, np.int32, np.int32))
    hashes = _Hashes(np.frombuffer(text, dtype=np.uint8))
    starts = np.arange(len(text) - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    place = leftmost_minima(grams, length - GRAM + 1)
    change = np.flatnonzero(np.diff(place)) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [len(place)]]) - 1
    at = place[first]
    content = hashes.of(first, last + length) + np.uint64(_BASE) * (at - first).astype(np.uint64)
    return (grams[at].view(np.int64), content.view(np.int64), first.astype(np.int32), last.astype(np.int32), at)


def repeated_columns(texts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """For rows of aligned bytes sorted by group: whether the string starting at [row, column] recurs
    in the same columns of another row of the group.

    ``common[i]`` is the common prefix of the i-th and the row before it in the current order.
    """
    rows, columns = texts.shape
    found = np.zeros((rows, columns - length + 1), dtype=bool)
    symbols = np.ascontiguousarray(texts.T)
    order, common = np.arange(rows), np.zeros(rows + 1, dtype=np.int32)
    base = np.unique(groups, return_inverse=True)[1].astype(np.int64) << 8
    common[1:rows] = np.where(np.diff(base) == 0, 0, -1)
    for column in range(columns - 1, -1, -1):
        keys = base + symbols[column][order]
        moved = np.argsort(keys, kind="stable")
        before, after = moved[:-1], moved[1:]
        same = keys[before] == keys[after]
        fresh = np.zeros(rows + 1, dtype=np.int32)
        fresh[1:rows] = np.where(same, common[after] + 1, 0)
        far = np.flatnonzero(same & (after != before + 1))
        if len(far):
            spans = np.column_stack([before[far] + 1, after[far] + 1]).ravel()
            fresh[far + 1] = np.minimum.reduceat(common, spans)[::2] + 1
        order, common = order[moved], fresh
        if column < found.shape[1]:
            found[order, column] = np.maximum(common[:-1], common[1:]) >= length
    return found


def _sorted_repeats(length: int, rows_at_once: int):
    """Repeated stretches in a partition of contexts sorted by gram, whole groups at a time."""
    left = length - GRAM

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        texts = np.full((len(rows), left + length), PAD, dtype=np.uint8)
        begin = (left - rows["at"] + rows["first"]).to_numpy()
        for i, (start, context) in enumerate(zip(begin, rows["context"])):
            texts[i, start:start + len(context)] = np.frombuffer(context, dtype=np.uint8)
        found = repeated_columns(texts, rows["gram"].to_numpy(), length)
        column = np.arange(found.shape[1])
        found &= (column >= begin[:, None]) & (column <= (begin + rows["last"] - rows["first"]).to_numpy()[:, None])
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1
        offset = (rows["at"] - left).to_numpy()[row]
        return pd.DataFrame({"id": rows["id"].to_numpy()[row], "start": start + offset, "end": end + offset + length})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            if len(held) >= rows_at_once:
                whole = held["gram"] != held["gram"].iloc[-1]
                if whole.any():
                    yield stretches(held[whole].reset_index(drop=True))
                    held = held[~whole].reset_index(drop=True)
        if len(held):
            yield stretches(held)

    return run


def _hashed_repeats(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated stretches of groups too large for one task: every string is hashed and counted by itself."""
    strings = (contexts.select("id", "gram", "at", F.posexplode(F.expr(
        f"transform(sequence(0, last - first), i -> xxhash64(substring(context, i + 1, {length})))")).alias("i", "string"),
        "first").select("id", "gram", (F.col("first") + F.col("i")).alias("start"),
                        (F.col("at") - F.col("first") - F.col("i")).alias("ahead"), "string"))
    keys = ["gram", "ahead", "string"]
    twice = strings.groupBy(keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return strings.join(twice, keys).select("id", F.col("start").cast("long").alias("start"),
                                            (F.col("start") + length).cast("long").alias("end"))


def repeated_stretches(texts: DataFrame, length: int = 200, rows_at_once: int = 20_000) -> DataFrame:
    """(id, start, end): bytes start..end of text ``id`` are covered by strings that occur elsewhere too.

    ``texts`` has (id, text) with unique ids and binary texts.  Stretches of a text may overlap.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [aligned_runs(t.as_py() or b"", length) for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)] if found else []
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, *columns)],
                                                 [part.split()[0] for part in RUN.split(", ")])

    every = written(texts.mapInArrow(runs, RUN), "runs")
    several = every.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    shared = written(every.join(several, "gram"), "shared-runs")
    # Runs equal in all their bytes repeat entirely; one of them stands for all in what follows.
    place = F.struct("id", "first", "last", "at")
    classes = written(shared.groupBy("gram", "content").agg(F.count("*").alias("n"), F.min(place).alias("run")), "run-classes")
    entire = (shared.join(classes.where("n > 1").select("gram", "content"), ["gram", "content"])
              .select("id", F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end")))
    unlike = classes.groupBy("gram").agg(F.count("*").alias("size"), F.min("n").alias("least")).where("size > 1 AND least = 1")
    wanted = (classes.join(unlike, "gram").select("gram", "size", "run.*").groupBy("id")
              .agg(F.collect_list(F.struct("gram", "size", "first", "last", "at")).alias("runs")))
    contexts = (texts.join(wanted, "id").select("id", "text", F.explode("runs").alias("r")).select(
        "id", "r.*", F.expr(f"substring(text, r.first + 1, r.last - r.first + {length})").alias("context")))
    contexts = written(contexts, "contexts")
    small = (contexts.where(F.col("size") <= rows_at_once).drop("size").repartition("gram").sortWithinPartitions("gram")
             .mapInPandas(_sorted_repeats(length, rows_at_once), "id long, start long, end long"))
    large = _hashed_repeats(contexts.where(F.col("size") > rows_at_once), length)
    return entire.unionByName(small).unionByName(large)


def strip(text: bytes, stretches: list[tuple[int, int]]) -> tuple[list[bytes], int, int]:
    """What is left of the text, the number of bytes removed and that of maximal removed runs."""
    kept, removed, spans, reached = [], 0, 0, 0
    for start, end in sorted(stretches):
        if start > reached or not spans:
            kept.append(text[reached:start])
            spans += 1
            removed += end - start
        else:
            removed += max(0, end - reached)
        reached = max(reached, end)
    return [*kept, text[reached:]], removed, spans


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200,
                   keep_text: bool = False, carry: list[str] | None = None) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) for every document, with ``keep_text`` also kept_text.

    Every byte covered by a ``length``-byte string that starts anywhere else too is
    removed, in all its places.  A null text counts as empty.  Rows with a repeated or null key are documents of their own.
    kept_text drops characters of which only a part is left.  ``carry`` names columns to return as they are.
    """
    rows, row = numbered(docs, key)
    along = F.struct(*dict.fromkeys([key, *(carry or [])])).alias("carried")
    carried = docs.select(along).schema
    texts = rows.select(F.col(row).alias("id"), F.col(text).cast("binary").alias("text"), along)
    found = (repeated_stretches(texts.select("id", "text"), length).groupBy("id")
             .agg(F.collect_set(F.struct("start", "end")).alias("stretches")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, body, stretches in zip(batch.column(0), batch.column(1), batch.column(3)):
                body = body.as_py() or b""
                kept, removed, spans = strip(body, [(s["start"], s["end"]) for s in stretches.as_py() or ()])
                left = b"".join(kept)
                rows.append((doc.as_py(), len(body), removed, spans, hashlib.sha256(left).hexdigest(),
                             *([left.decode(errors="ignore")] if keep_text else [])))
            columns = [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * len(schema), schema)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(2)], [*schema.names, "carried"])

    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), *([("kept_text", pa.string())] if keep_text else [])])
    out = StructType.fromDDL("id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", kept_text string" * keep_text)
    out.fields += carried.fields
    out.names += carried.names
    return (texts.join(found, "id", "left").select("id", "text", "carried", "stretches").mapInArrow(apply, out)
            .select(f"carried.{key}", *out.names[1:-1], *(f"carried.{c}" for c in carry or [])))

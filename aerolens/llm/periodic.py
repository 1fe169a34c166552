"""Runs of words that repeat with a period, found with multi-scale minimizers.

Stretches with periods of one to four words are read off direct comparisons with the text
shifted by the period.  For longer ones every scale k looks at hashes of k consecutive words
and keeps the minimum of each window of k/2 of them.  Inside a run with a period in (k/2, k] the
minima repeat exactly one period apart and nowhere nearer, so neighbouring equal minima
give the period, and comparing words outwards from there gives the run's ends.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import leftmost_minima

SHORTEST, REPEATS = 6, 4  # a run has so many words, and so many times its period, at least
DIRECT = 4  # the longest period found by direct comparison
TOGETHER = 1 << 20  # bytes of text looked at in one go, a longer text alone

FOUND = "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many values are equal before the first difference."""
    end, done, span = min(len(left), len(right)), 0, 32
    while done < end:
        upto = min(end, done + span)
        differs = left[done:upto] != right[done:upto]
        if differs.any():
            return done + int(differs.argmax())
        done, span = upto, span * 2
    return end


def _seeds(words: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """(period, place) pairs that may lie in a run with a period over DIRECT, scale by scale."""
    grams, k = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * (k // 2 + 1) <= longest and 2 * k <= len(words):
        grams, k = _mixed(grams[:-k] * np.uint64(3) + grams[k:]), 2 * k
        if k <= DIRECT or len(grams) < k // 2:
            continue
        places = np.unique(leftmost_minima(grams, k // 2))
        places = places[np.argsort(grams[places], kind="stable")]
        apart = np.diff(places)
        near = (grams[places[1:]] == grams[places[:-1]]) & (apart > k // 2) & (apart <= k)
        yield from sorted(zip(apart[near].tolist(), places[:-1][near].tolist()))


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period; none is longer than ``longest`` words.

    ``words`` are numbers, equal for equal words.
    """
    found: dict[tuple[int, int], int] = {}  # the ends of a run and its smallest period
    for period in range(1, DIRECT + 1):
        same = np.zeros(max(0, len(words) - period) + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:] if len(words) > period else 0
        starts, ends = (np.flatnonzero(np.diff(same) == step) for step in (1, -1))
        long = ends - starts >= max(SHORTEST, REPEATS * period) - period
        for start, end in zip(starts[long].tolist(), (ends[long] + period).tolist()):
            found.setdefault((start, end), period)
    known, upto = 0, 0
    for period, place in _seeds(words, longest):
        if period == known and place < upto:
            continue  # inside the stretch found last
        end = place + period + _equal_ahead(words[place:], words[place + period:])
        start = place - _equal_ahead(words[:place][::-1], words[:place + period][::-1])
        known, upto = period, end - period
        if end - start >= max(SHORTEST, REPEATS * period):
            found.setdefault((start, end), period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _described(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """The runs of some texts, looked at as one sequence with a mark of its own after each text."""
    sequence: list = []
    for n, words in enumerate(texts):
        sequence += words
        sequence.append(n)
    numbers: dict = {}
    coded = np.array(list(map(numbers.setdefault, sequence, itertools.count())), np.int64)
    ends = np.cumsum([len(words) + 1 for words in texts])
    repeated = np.zeros(len(sequence) + 1, np.int64)
    runs: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(coded, max(map(len, texts))):
        of = int(np.searchsorted(ends, start, "right"))
        runs[of].append({"start": start - int(ends[of]) + len(texts[of]) + 1, "length": length, "period": period})
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated) == 0
    collapsed = [b" ".join(itertools.compress(words, kept[end - len(words) - 1:end - 1].tolist()) if found else words)
                 for words, found, end in zip(texts, runs, ends.tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(runs, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))),
         pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            if ids and size + len(text) > TOGETHER:
                yield _described(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(doc)
            texts.append(text.split())  # of bytes: at spaces and the control characters 9 to 13
            size += len(text)
        if ids:
            yield _described(ids, texts)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of every text, and the text with one period left of each.

    A run is a stretch of words with smallest period p, of at least six words and four
    periods, that neither neighbouring word extends.  Returns (key, runs, collapsed): runs of (start, length,
    period) in words from 0, by start and period, and the words that no run holds after its
    first period, joined by single spaces.  Every row gives one row, repeated and null keys
    included; a null text counts as an empty one.
    """
    found = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(_scan, FOUND)
    return found.withColumnRenamed("id", key)

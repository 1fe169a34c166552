"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into a commoner word.

The vocabulary is searched with bitmaps, one per position and letter, that hold one bit for each
word with that letter there.  While a word's letters are read, two sets are kept as machine
words for 64 candidates at a time: those that agree so far, and those with one error.  Candidates with an extra letter are
looked up one position later.  One edit leaves either the first or the second half of a word
as it is, so only words that share a half are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import written

LETTERS = re.compile("[a-zÀ-ÿ]+")  # once A-Z are lower-cased
HELD = 200_000  # words a task counts before it hands the counts on
GROUP = 32_768  # words sharing a half that are compared in one task
PAIRS = 1 << 18  # (word, 64 candidates) pairs looked at in one go

KEYED = ["size", "half", "key", "letters", "n", "candidate", "asks"]
NEAR = "letters binary, n_near long, near_n long, near binary"


def _count(shortest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in found if len(w) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())],
                                              ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                found.update(LETTERS.findall((text.as_py() or b"").lower().decode()))  # bytes: only A-Z change
                if len(found) > HELD:
                    yield counted()
                    found.clear()
        yield counted()
    return count


def count_words(docs: DataFrame, text: str, shortest: int, least: int) -> DataFrame:
    """Words of ``shortest`` letters or more with their occurrences n, of at least ``least``."""
    found = docs.select(F.col(text).cast("binary")).mapInArrow(_count(shortest), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def by_half(vocabulary: DataFrame, shortest: int, group: int = GROUP) -> DataFrame:
    """Every word under the halves it can share with a word near it.

    ``size`` is the length of the shorter word of a pair, so a word stands under its own length and the next smaller.
    A half that more than ``group`` words share is dealt into cells of at most about that many, so
    that each pair of its parts meets in one cell.
    """
    rows = vocabulary.selectExpr(
        "encode(word, 'ISO-8859-1') AS letters", "n", "word",
        f"explode(filter(array(length(word), length(word) - 1), x -> x >= {shortest})) AS size")
    rows = rows.selectExpr("letters", "n", "size", "length(word) = size AS asks", """posexplode(array(
        left(word, size div 2), right(word, size - size div 2))) AS (half, shared)""")
    # At most four rows in ``group`` words: small enough to broadcast whatever the vocabulary.
    large = (rows.groupBy("size", "half", "shared").agg(F.count("*").alias("rows")).where(F.col("rows") > group)
             .selectExpr("size", "half", "shared", f"ceil(rows / {group}) AS parts"))
    rows = rows.join(F.broadcast(large), ["size", "half", "shared"], "left").selectExpr(
        "*", "pmod(xxhash64(letters), parts) AS own")
    return rows.selectExpr("size", "half", "shared", "letters", "n", "asks", """explode(if(parts IS NULL,
        array(struct(0L AS a, 0L AS b, true AS candidate, true AS asked)),
        transform(sequence(0L, 2 * parts - 1), x -> if(x < parts,
            struct(own AS a, x AS b, true AS candidate, x = own AS asked),
            struct(x - parts AS a, own AS b, false AS candidate, x - parts <> own AS asked))))) AS cell""").where(
        "cell.candidate OR (asks AND cell.asked)").selectExpr(
        "size", "half", "xxhash64(shared, cell.a, cell.b) AS key", "letters", "n", "cell.candidate AS candidate",
        "asks AND cell.asked AS asks")


def _bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The (row, place) of every bit set in 64-bit words."""
    return np.nonzero(np.unpackbits(bitmaps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))


def near_words(letters: np.ndarray, lengths: np.ndarray, first: np.ndarray, last: np.ndarray, candidate: np.ndarray,
               asks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, candidate) row numbers one edit apart, for every word that asks.

    ``letters`` has a row per word and one column more than an asking word has letters; row i is compared
    with rows ``first[i]`` to ``last[i]`` and others that share their bitmap words.
    """
    size, rows = letters.shape[1] - 1, np.flatnonzero(candidate)
    alphabet, coded = np.unique(letters, return_inverse=True)
    coded = coded.reshape(letters.shape)
    lane, bit = rows // 64, np.uint64(1) << (rows % 64).astype(np.uint64)
    index = np.zeros((size + 1, len(alphabet), len(letters) // 64 + 1), np.uint64)
    for position in range(size + 1):
        np.bitwise_or.at(index[position], (coded[rows, position], lane), bit)
    same, longer = np.zeros((2, index.shape[2]), np.uint64)
    np.bitwise_or.at(same, lane[lengths[rows] == size], bit[lengths[rows] == size])
    np.bitwise_or.at(longer, lane[lengths[rows] > size], bit[lengths[rows] > size])

    asking = np.flatnonzero(asks)
    lanes = last[asking] // 64 - first[asking] // 64 + 1
    begin = np.cumsum(lanes) - lanes
    for part in np.split(np.arange(len(asking)), np.flatnonzero(np.diff(begin // PAIRS)) + 1):
        word = np.repeat(asking[part], lanes[part])
        at = first[word] // 64 + np.arange(len(word)) - np.repeat(begin[part] - begin[part[:1]], lanes[part])
        equal, replaced, shifted = np.full(len(word), ~np.uint64(0)), *np.zeros((2, len(word)), np.uint64)
        for position in range(size):
            letter = coded[word, position]
            here, later = index[position, letter, at], index[position + 1, letter, at]
            replaced = replaced & here | equal & ~here
            shifted = (shifted | equal) & later
            equal &= here
        found = replaced & same[at] | (shifted | equal) & longer[at]
        some = np.flatnonzero(found)
        row, place = _bits(found[some])
        yield word[some][row], at[some][row] * 64 + place


def _matched(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """For the words of whole groups of one size and half: how many are near, and the commonest of them."""
    size, half = rows["size"][0].as_py(), rows["half"][0].as_py()
    words = rows["letters"].combine_chunks()
    text = [w.as_py() for w in words]
    lengths = np.fromiter(map(len, text), np.int64, len(text))
    letters = np.zeros((len(text), size + 1), np.uint8)
    letters[np.arange(size + 1) < lengths[:, None]] = np.frombuffer(b"".join(text), np.uint8)
    key, n = rows["key"].to_numpy(), rows["n"].to_numpy()
    starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if key[0] > 0 else key[0] + 1))
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(key)))
    first, last = starts[group], np.append(starts[1:], len(key))[group] - 1
    for word, near in near_words(letters, lengths, first, last, rows["candidate"].to_numpy(), rows["asks"].to_numpy()):
        # A pair that shares both halves counts under the first one only.
        begins_alike = (letters[word, :size // 2] == letters[near, :size // 2]).all(axis=1)
        ours = (key[word] == key[near]) & (begins_alike == (half == 0))
        word, near = word[ours], near[ours]
        longer = lengths[near] > size  # such words don't ask, they are told
        word, near = np.append(word, near[longer]), np.append(near, word[longer])
        order = np.lexsort((near, -n[near], word))  # rows of a group are sorted by word
        word, near = word[order], near[order]
        best = np.flatnonzero(np.diff(word, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(word[best])), pa.array(np.diff(best, append=len(word))), pa.array(n[near[best]]),
             words.take(pa.array(near[best]))], ["letters", "n_near", "near_n", "near"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes sorted rows and compares each group once all of it has come."""
    def groups(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        kind = rows["size"].to_numpy() * 2 + rows["half"].to_numpy()
        cuts = [0, *np.flatnonzero(np.diff(kind)) + 1, len(kind)]
        for start, end in zip(cuts, cuts[1:]):
            yield from _matched(rows.slice(start, end - start))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key, kind = batch["key"].to_numpy(), batch["size"].to_numpy() * 2 + batch["half"].to_numpy()
        begins = np.flatnonzero((np.diff(key) != 0) | (np.diff(kind) != 0)) + 1
        if held and (held[-1]["key"][-1], held[-1]["size"][-1], held[-1]["half"][-1]) != (
                batch["key"][0], batch["size"][0], batch["half"][0]):
            begins = np.append(0, begins)
        if len(begins):
            cut = int(begins[-1])
            if before := [*held, *([batch.slice(0, cut)] if cut else [])]:
                yield from groups(pa.Table.from_batches(before))
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield from groups(pa.Table.from_batches(held))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that following forms from each word leads to.

    Every step doubles the distance; a form is at least twice as common, so few are needed.
    """
    links = written(forms.selectExpr("word", "form AS root"), "forms")
    while True:
        onward = links.selectExpr("word AS root", "root AS further")
        links = written(links.join(onward, "root", "left")
                        .selectExpr("word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, ratio: int = 2,
                      group: int = GROUP) -> DataFrame:
    """The words of all texts, and the commoner word that each is probably a variant of.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``shortest`` letters and ``least``
    occurrences n.  Returns (word, form, root, n, n_near, form_n): how many words are one edit away, the commonest
    of them (of equally common ones the first) if it occurs ``ratio`` times as often or more, else
    null, and the word that forms lead to in the end.  Null and empty texts hold no words.
    """
    words = written(count_words(docs, text, shortest, least), "vocabulary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (by_half(words, shortest, group).repartition(parts, "size", "half", "key")
            .sortWithinPartitions("size", "half", "key", "letters").select(KEYED).mapInArrow(_compare, NEAR))
    near = near.groupBy("letters").agg(F.sum("n_near").alias("n_near"), F.expr("min(struct(-near_n AS n, near))").alias("best"))
    near = near.selectExpr("decode(letters, 'ISO-8859-1') AS word", "n_near", "-best.n AS near_n",
                           "decode(best.near, 'ISO-8859-1') AS near")
    found = written(words.join(near, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) AS n_near", f"near_n >= {ratio} * n AS varies", "near", "near_n").selectExpr(
        "word", "if(varies, near, NULL) AS form", "n", "n_near", "if(varies, near_n, NULL) AS form_n"), "variants")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n")

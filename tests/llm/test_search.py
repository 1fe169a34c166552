"""Spelling variants, periodic runs and top-k search against plain readings of small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.llm import periodic, spelling, topk

TEXTS = "doc_id long, text string, id long, n long, word string"


def texts(spark, rows):
    """A table of texts with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, 7, 7, "x") for i, t in rows], TEXTS)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[word] = [word, form, word, n, len(near), counts.get(form)]
    for row in rows.values():
        while form := rows[row[2]][1]:
            row[2] = form
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize("group", [5, 1000])
def test_variants_match_a_plain_reading_however_groups_are_dealt(spark, group):
    draw = random.Random(5)
    words = ["".join(draw.choices("abé", k=draw.choice([5, 5, 6, 7, 9]))) for _ in range(250)]
    counts = Counter({w: draw.randrange(1, 40) for w in words})
    whole = [w.replace("a", "A", 1) for w in counts.elements()]
    rows = [(i, ", ".join(whole[i::9])) for i in range(9)] + [(None, None), (3, ""), (3, "12 + three")]
    found = spelling.spelling_variants(texts(spark, rows), group=group).collect()
    assert {r.word: tuple(r) for r in found} == variants({w: n for w, n in counts.items() if n >= 3})


def test_variants_of_nothing_and_of_a_very_long_word(spark):
    assert spelling.spelling_variants(texts(spark, [(1, None)]).limit(0)).count() == 0
    long = "ab" * 20_000
    found = spelling.spelling_variants(texts(spark, [(1, f"{long} {long}x " * 3 + f"{long} " * 9)])).collect()
    assert {(len(r.word), r.n, r.n_near, len(r.root)) for r in found} == {(40_000, 12, 1, 40_000), (40_001, 3, 1, 40_000)}


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(150))]
    for _ in range(draw.randrange(3) if words else 0):
        period, start = draw.randrange(1, 36), draw.randrange(len(words))
        for i in range(start + period, min(len(words), start + draw.randrange(3, 7) * period + draw.randrange(5))):
            words[i] = words[i - period]
    return words


def test_runs_match_a_plain_reading():
    draw = random.Random(6)
    for _ in range(400):
        words = repetitive(draw)
        assert periodic.find_runs(np.array(words, np.int64), len(words)) == plain_runs(words)


def test_each_text_keeps_one_period_of_its_runs(spark):
    draw = random.Random(7)
    rows = [(i % 50, " ".join(f"é{w}" for w in repetitive(draw))) for i in range(60)]
    rows += [(None, None), (70, ""), (71, " \n"), (72, "a b " * 9), (73, "x y z " * 100_000), (74, "a"), (75, "a a a a a")]
    found = sorted(map(repr, periodic.periodic_runs(texts(spark, rows)).collect()))
    expected = []
    for doc, text in rows:
        words = (text or "").encode().split()
        runs = [(0, 300_000, 3)] if doc == 73 else plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected.append((doc, runs, kept))
    plain = spark.createDataFrame(expected, periodic.FOUND.replace("id long", "doc_id long"))
    assert found == sorted(map(repr, plain.collect()))
    assert periodic.periodic_runs(texts(spark, rows).limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, id string, asked int, score int"


@pytest.mark.parametrize("block", [40, 10_000])
def test_search_matches_brute_force(spark, block):
    draw = np.random.default_rng(8)
    vectors = {i: draw.normal(0, 0.2, 16).astype("f4").tolist() for i in range(200)}
    vectors |= {i: vectors[3] for i in range(200, 260)} | {260: [0.0] * 16, 261: [0.5], 262: []}
    rows = [(i, v, "x", 1, 1) for i, v in vectors.items()]
    rows += [rows[5], (None, vectors[1], "x", 1, 1), (300, None, "x", 1, 1), (310, [None] * 16, "x", 1, 1),
             (320, [float("nan")] * 16, "x", 1, 1), (330, [float("inf")] * 16, "x", 1, 1)]
    table = spark.createDataFrame(rows, VECTORS)
    found = topk.top_inner_products(table, F.col("vec_id") % 10 == 0, block=block).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(np.pad(np.array(v, "f8"), (0, 16 - len(v))) * 256).astype(int) for i, v in vectors.items()}
    expected = []
    for query in range(0, 261, 10):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_search_of_few_vectors_and_of_none(spark):
    table = spark.createDataFrame([(0, [1.0, -1.0], "x", 1, 1), (1, [-1.0, 0.5], "x", 1, 1)], VECTORS)
    assert [tuple(r) for r in topk.top_inner_products(table, F.lit(True)).orderBy("query_id").collect()] == [
        (0, 1, 1, -256 * 256 - 256 * 128), (1, 1, 0, -256 * 256 - 256 * 128)]
    assert topk.top_inner_products(table.limit(0), F.lit(True)).count() == 0

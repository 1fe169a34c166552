"""Toxicity by a weighted lexicon, found with an Aho-Corasick automaton in folded texts.

Folding undoes disguises: letters of other scripts that look Latin, accents and digits
in place of letters.  The lexicon holds beginnings of words that labelled toxic documents
use far more often than clean ones, beside a few common insults.  A text's
score combines the weight found in it with that weight per word.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import words, written

#: Insults known from the start; labelled documents adjust their weights.
INSULTS = ("bastard", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "vermin", "worthless")
#: Wording in which a word of the lexicon is harmless.
EXCEPTIONS = ("clown fish", "trash bag", "trash bin", "trash can", "worthless check")
#: Letters that look like Latin ones, and what stands in for letters in disguised words.
LOOKALIKES = dict(zip("авекмнорстухіјѕһԁԛԝαεικνορτυχ013457$@l", "abekmhopctyxijshdqwaeikvoptuxoieastsai"))
HIDDEN = "­​‌‍⁠﻿"
PREFIXES = range(4, 9)


def _fold_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {i: " " for i in range(128) if not chr(i).isalnum()}
    for code in chain(range(0xA0, 0x250), range(0x1E00, 0x1F00), range(0x1D400, 0x1D800), range(0xFF01, 0xFF5F)):
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
        if len(plain) == 1 and plain.isascii() and plain.isalnum():
            table[code] = LOOKALIKES.get(plain, plain)
    return table | {ord(a): b for a, b in LOOKALIKES.items()} | {ord(c): None for c in HIDDEN}


FOLD = _fold_table()


def fold(text: str | None) -> str:
    """The text in plain lower-case letters, words between spaces, with l and i as one letter."""
    return f" {(text or '').lower().translate(FOLD)} "


def build_automaton(lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Finds the folded beginnings of words in ``lexicon`` and, with weight None, the exceptions."""
    automaton = ahocorasick.Automaton()
    for start, weight in lexicon.items():
        automaton.add_word(f" {start}", (len(start) + 1, weight))
    for phrase in exceptions:
        folded = fold(phrase)
        automaton.add_word(folded, (len(folded), None))
    automaton.make_automaton()
    return automaton


def features(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """The logarithms of the weight found and of the weight per thousand words; of nested finds the longest counts."""
    folded = fold(text)
    found: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            excused.append((end + 1 - length, end))
        else:
            found[end + 1 - length] = weight
    total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in excused))
    return math.log1p(total), math.log1p(1000 * total / (50 + len(folded.split()))) if total else 0.0


def learn_lexicon(sample: DataFrame, least: float = 12.0) -> dict[str, float]:
    """Weights (log odds) of word beginnings from rows (text, toxic).

    A beginning is taken when the likelihood ratio of its use in toxic
    documents exceeds ``least``, and no shorter one that is taken covers it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                own = set(fold(text.as_py()).split())
                seen[toxic].update({w[:n] for w in own for n in PREFIXES if len(w) >= n} | {""})
        terms = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)],
            ["term", "clean", "toxic"])

    counted = written(sample.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long")
                      .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                      .where("toxic >= 3 OR term = ''"), "terms")
    rows = {r["term"]: (r["toxic"], r["clean"]) for r in counted.collect()}
    toxic, clean = rows.pop("", (0, 0))
    known = {fold(w).strip()[:PREFIXES[-1]] for w in INSULTS}
    rate = (toxic + 1) / (toxic + clean + 2)
    lexicon: dict[str, float] = {}
    for term in sorted(rows.keys() | known, key=lambda t: (len(t), t)):
        t, c = rows.get(term, (0, 0))
        ratio = t * math.log(max(t, 1) / ((t + c or 1) * rate)) + c * math.log(max(c, 1) / ((t + c or 1) * (1 - rate)))
        prior = 5 if term in known else 0
        weight = math.log((t + 0.5 + prior) / (toxic + 1 + prior)) - math.log((c + 0.5) / (clean + 1 + 10 * prior))
        if (ratio > least or prior) and weight > 2 and not any(term[:n] in lexicon for n in range(4, len(term))):
            lexicon[term] = weight
    return lexicon


def fit_scale(rows: np.ndarray, toxic: np.ndarray, prior: tuple[float, ...] = (-4.0, 2.0, 0.5)) -> np.ndarray:
    """Logistic regression on the two features by Newton steps, drawn towards ``prior``."""
    inputs = np.column_stack([np.ones(len(rows)), rows.reshape(-1, 2)])
    start = scale = np.array(prior)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ scale, -30, 30)))
        slope = inputs.T @ (toxic - chance) - (scale - start)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(3)
        scale = scale + np.linalg.solve(curve, slope)
    return scale


def _signature(text: Column) -> Column:
    """The smallest hash of three words in a row: equal for copies and most near copies."""
    parts = words(text)
    pairs = F.zip_with(parts, F.slice(parts, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    return F.array_min(F.zip_with(pairs, F.slice(parts, 3, 1 << 30), lambda p, c: F.xxhash64(p, c)))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   held_out: Column | None = None, sample_rows: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """(key, held_out, score, predicted) for every row.

    The lexicon and the scale are learned from at most ``sample_rows`` labelled documents,
    chosen by the hash of their key among those not ``held_out`` (a condition on the key column);
    of near copies one is learned from.  Without usable labels the common insults decide.  A null or
    empty text gets the score of one in which nothing was found.
    """
    held_out = F.lit(False) if held_out is None else held_out
    marks = (labels.where(F.col(toxic).isin(0, 1) & ~held_out).groupBy(key).agg(F.max(toxic).cast("int").alias("toxic"))
             .orderBy(F.xxhash64(key), key).limit(sample_rows).withColumnRenamed(key, "_key"))
    # sample_rows bounds the labels sent to every executor.
    sample = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(marks), "_key")
              .withColumn("copy", _signature(F.col("text"))).withColumn("copy", F.coalesce("copy", F.xxhash64("text"))))
    sample = written(sample.dropDuplicates(["copy", "toxic"]).select("text", "toxic"), "toxicity-sample")
    lexicon = learn_lexicon(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(lexicon)
        for batch in batches:
            found = [features(t.as_py(), automaton) for t in batch.column(1)]
            columns = list(zip(*found)) or [(), ()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.float64()) for c in columns)],
                                             ["id", "weight", "density"])

    known = np.array(sample.select(F.col("toxic").cast("long"), "text").mapInArrow(measure, "id long, weight double, density double")
                     .collect(), dtype=float).reshape(-1, 3)
    bias, weight, density = (float(x) for x in fit_scale(known[:, 1:], known[:, 0]))
    measured = (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
                .mapInArrow(measure, "id long, weight double, density double").withColumnRenamed("id", key))
    score = 1 / (1 + F.exp(-(F.lit(bias) + F.lit(weight) * F.col("weight") + F.lit(density) * F.col("density"))))
    return (measured.select(key, held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))

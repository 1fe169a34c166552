"""Licence scan: texts are matched against templates compiled to word automata.

A template's mandatory words must appear exactly and in order; optional regions may be
missing and replaceable regions hold any few words.  Case, punctuation and
spacing don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.license_templates import PHRASES, TEMPLATES

#: Runs of letters, digits and any non-ASCII bytes of a lower-cased UTF-8 text.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOUND = ("id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
         " score double, passages array<struct<label: string, first: long, last: long>>")


@dataclass(frozen=True)
class Automaton:
    """States stand before the words of a template; None is any word.  reach[i] holds the states
    entered without reading when state i is, i included."""

    words: tuple[bytes | None, ...]
    reach: tuple[frozenset[int], ...]
    needed: bytes

    def match(self, text: list[bytes], at: int) -> int | None:
        """The end of the longest match that begins at word ``at``."""
        states, end, final = self.reach[0], None, len(self.words)
        for i in range(at, len(text)):
            states = frozenset().union(*(self.reach[s + 1] for s in states
                                         if s < final and self.words[s] in (None, text[i])))
            if not states:
                break
            if final in states:
                end = i + 1
        return end


def compile_template(template: str) -> Automaton:
    """The automaton of a template; optional regions don't nest but may hold replaceable words."""
    words: list[bytes | None] = []
    jumps: dict[int, set[int]] = {}
    opened, mandatory = None, []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
        if part == "[":
            opened = len(words)
        elif part == "]":
            jumps.setdefault(opened, set()).add(len(words))
            opened = None
        elif part[0] == "{":
            end = len(words) + int(part[1:-1])
            for i in range(len(words), end):
                jumps.setdefault(i, set()).add(end)
            words += [None] * int(part[1:-1])
        else:
            found = WORD.findall(part.encode().lower())
            words += found
            mandatory += found if opened is None else []
    reach: list[frozenset[int]] = [frozenset()] * (len(words) + 1)
    for i in range(len(words), -1, -1):
        reach[i] = frozenset({i}).union(*(reach[j] for j in jumps.get(i, ())))
    return Automaton(tuple(words), tuple(reach), max(mandatory, key=len))


def scan(text: bytes | None, automata: list[tuple[str, Automaton]],
         phrases: list[tuple[list[bytes], str]]) -> tuple:
    """What FOUND names, without the id, for one text (null: empty)."""
    lowered = (text or b"").lower()
    words = WORD.findall(lowered)
    starts: list[int] = []
    base: set[str] = set()
    passages: set[tuple[str, int, int]] = set()
    for phrase, label in phrases:
        if all(w in lowered for w in phrase):
            found = [i for i, w in enumerate(words) if w == phrase[0] and words[i:i + len(phrase)] == phrase]
            starts += found
            base |= {label} if found else set()
            passages |= {(label, i, i + len(phrase)) for i in found}
    labels = set(base)
    for label, automaton in automata:
        if automaton.needed in lowered:
            first = {automaton.words[s] for s in automaton.reach[0]}
            for i, w in enumerate(words):
                if w in first and (end := automaton.match(words, i)):
                    labels.add(label)
                    passages.add((label, i, end))
    covered, reached = 0, 0
    for _, first_word, end in sorted(passages, key=lambda p: p[1:]):
        covered += max(0, end - max(first_word, reached))
        reached = max(reached, end)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), covered / len(words) if words else 0.0,
            [dict(zip(("label", "first", "last"), (a, b, c - 1))) for a, b, c in sorted(passages)])


def license_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     templates: dict[str, tuple[str, ...]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row per document with its licence phrases, labels and passages.

    n_words; n_base, first_word, last_word: places where a phrase stands (null positions if none);
    base_labels: labels of phrases; labels: those and the labels of matching templates, distinct, sorted and
    comma-joined; score: share of the words inside licence wording; passages: label, first
    and last word.  A null text counts as empty.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, compile_template(t)) for label, texts in templates.items() for t in texts]
        wanted = [(p.encode().split(), label) for p, label in phrases.items()]
        for batch in batches:
            rows = [scan(t.as_py(), automata, wanted) for t in batch.column(1)]
            columns = list(zip(*rows)) or [()] * (len(schema) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    passage = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                        ("score", pa.float64()), ("passages", passage)])
    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(find, FOUND).withColumnRenamed("id", key))

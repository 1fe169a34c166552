"""Quality rules, licence scan and toxicity against plain readings of small made-up texts."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from aerolens.llm import licenses, quality, toxicity

DOCS = "doc_id long, text string, lang string"
SPACED = r"[^\x20\x09-\x0D]+"


def counted(text):
    words = re.findall(SPACED, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(SPACED, line)]
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_a_plain_reading(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a b c d e a b c d e", "x " * 40, "é ß #|<\n\x0b\nA\nA\n"]
    texts += ["".join(draw.choices(["a ", "b ", "c\n", "dd ", "$ "], k=draw.randrange(60))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for row in quality.judge_documents(rows, labels).collect():
        expected = counted(texts[row.doc_id])
        assert row[1:6] == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert row.kept != row.base_failed


@pytest.mark.parametrize("k,n", [(0, 10), (0, 800), (3, 1000), (9, 1000), (40, 5000), (10, 1000), (2, 5)])
def test_binomial_tail_is_exact(spark, k, n):
    exact = sum(math.comb(n, j) * 0.01 ** j * 0.99 ** (n - j) for j in range(k + 1)) if k < n * 0.01 else 1.0
    found = spark.range(1).select(quality.binomial_tail(f"{k}L", f"{n}L", 0.01)).first()[0]
    assert found == pytest.approx(exact, rel=1e-8)


def test_rules_reject_only_where_labels_certify_it(spark):
    words = " ".join(f"w{i}" for i in range(20))
    junk = " ".join(f"w{i}###" for i in range(20))
    rows = [(i, junk if i % 10 == 0 else words, "en") for i in range(2000)] + [(3000, junk, "de"), (3001, junk, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(2000)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_documents(docs, labels).collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] == (i % 10 != 0) for i in range(2000))
    assert kept[3000] and kept[3001]  # no labelled documents, no cutoff


def test_rules_together_keep_the_limit_per_stratum(spark):
    # Made-up counts: each rule alone would reject 0.7% of the good documents, all three 2.1%.
    plain = dict(n_words=100, word_chars=100, n_symbols=0, n_upper=0, n_lines=100, n_dup_lines=0, n_repeat_words=0)
    odd = [{**plain, c: 29} for c in ("n_symbols", "n_upper", "n_dup_lines")]
    rows = [(lang, 1, *row.values()) for lang in "ab" for row in [plain] * 4895 + odd * 35]
    rows += [(lang, 0, *row.values()) for lang in "ab" for row in odd * 900]
    measured = spark.createDataFrame(rows, "lang string, good int, " + ", ".join(f"{c} long" for c in plain))
    judged = quality.apply_rules(measured, quality.certify(measured, "lang", "good"), "lang")
    lost = judged.where("good = 1").groupBy("lang").agg(F.avg(F.expr("cast(NOT kept AS int)"))).collect()
    assert len(lost) == 2 and all(r[1] <= 0.01 for r in lost)
    # Without good documents that capitals or repeated lines mark, those two rules are certified at exactly 29%.
    few = measured.where("good = 0 OR n_upper + n_dup_lines = 0")
    cutoffs = quality.certify(few, "lang", "good")
    assert {(r.stratum, r.symbol_share, r.upper_share, r.dup_line_share) for r in cutoffs.collect()} == {("a", None, 29, 29), ("b", None, 29, 29)}
    assert quality.apply_rules(few, cutoffs, "lang").where("NOT kept AND n_upper + n_dup_lines = 29").count() == 2 * 1800


def test_templates_allow_optional_and_replaceable_words_only():
    automaton = licenses.compile_template("Licensed [kindly] under the {2} License, version 2")
    for text, found in [("LICENSED under the X license version 2!", True), ("licensed kindly under the license, version 2", True),
                        ("licensed under the a b license version 2", True), ("licensed under the a b c license version 2", False),
                        ("licensed under a x license version 2", False), ("licensed under the license version", False)]:
        words = licenses.WORD.findall(text.lower().encode())
        assert (automaton.match(words, 0) == len(words)) == found, text


def test_license_scan(spark):
    texts = [None, "", "MIT-License and the mit license.", "x CC BY y", "Licensed under the Apache License, Version 2.0",
             "submit licenses", "É mit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.license_passages(docs).collect()}
    assert found == {0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""), 2: (6, 2, 0, 4, "mit", "mit"),
                     3: (4, 1, 1, 1, "cc-by", "cc-by"), 4: (8, 1, 3, 3, "apache", "apache,apache-2.0"),
                     5: (2, 0, None, None, "", ""), 6: (3, 1, 1, 1, "mit", "mit")}


def test_disguised_insults_are_found_and_exceptions_are_not():
    automaton = toxicity.build_automaton({toxicity.fold("idiot").strip(): 3.0, toxicity.fold("trash").strip(): 3.0})
    for text in ("You idiot!", "1D10T", "іdіоt", "ÍDIOT", "id​iot", "trash"):
        assert toxicity.features(text, automaton)[0] > 0, text
    for text in (None, "", "a trash can", "fine words", "nonidiot"):
        assert toxicity.features(text, automaton) == (0, 0), text


def test_toxicity_learns_words_and_ranks_held_out_rows(spark):
    # Made-up labels: the invented word "grumblax" marks toxic rows.
    draw = random.Random(2)
    words = [f"{a}{b}{c}ple" for a in "bdfg" for b in "aeu" for c in "mnrs"]
    rows = [(i, " ".join(draw.choices(words, k=30) + (["grumblax"] if i % 5 == 0 else []))) for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels, held_out=F.col("doc_id") % 4 == 2).toPandas().set_index("doc_id")
    assert len(scored) == 502 and scored["score"].between(0, 1).all()
    assert all(scored["predicted"][i] == (i % 5 == 0) for i in range(500))
    assert not scored["predicted"][[900, 901]].any()
    unlabelled = toxicity.score_toxicity(docs, labels.limit(0)).count()
    assert unlabelled == 502

"""Null and repeated keys, clashing column names and empty tables, in every stage of the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolens.llm import pipeline, repeats

STAGES = [pipeline.keep_good, pipeline.keep_distinct, pipeline.cut_repeats, pipeline.mix]
NAMES = ["row_number", "component_id", "copies", "n_bytes", "kept_text", "carried", "document", "id", "n_words", "kept", "size"]


def sentence(name, n=60):
    return " ".join(f"{name}x{i}" for i in range(n))


def documents(spark, rows):
    """Made-up documents with further columns named like those the operators use."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.select("*", *(F.lit(name).alias(name) for name in NAMES))


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(1, 1), (1, 0), (None, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_one_key_with_two_texts_loses_neither(spark):
    a, b, c = map(sentence, "abc")
    docs = documents(spark, [(2, a, "en", "web"), (5, a, "en", "web"), (5, b, "en", "web"), (None, c, None, None),
                             (None, a, "en", None), (7, None, "en", "web"), (8, "", "en", "web")])
    kept = pipeline.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter([a, b, c, ""])


def test_rejected_rows_go_and_others_of_their_key_stay(spark, tables):
    good, bad = sentence("a"), "too short"
    docs = documents(spark, [(None, good, "en", "web"), (None, bad, "en", "web"), (3, good, None, "web"), (3, bad, None, "web")])
    kept = pipeline.keep_good(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, good), (3, good)]


def test_the_mix_takes_no_row_more_than_three_times(spark):
    docs = documents(spark, [(i % 4 or None, sentence(f"t{i}"), "en", "abc"[i % 3]) for i in range(60)])
    taken = Counter(r.text for r in pipeline.mix(spark, docs, "").collect())
    assert max(taken.values()) <= 3
    assert {t.split("x")[0] for t in taken} & {f"t{i}" for i in range(0, 60, 4)}


def test_repeats_are_judged_row_by_row(spark):
    shared = sentence("shared")
    docs = spark.createDataFrame([(None, "before " + shared), (4, shared + " after"), (4, sentence("own")), (None, None)],
                                 "doc_id long, text string")
    found = repeats.remove_repeats(docs, keep_text=True).collect()
    assert Counter((r.doc_id, r.kept_text) for r in found) == Counter(
        [(None, "before "), (4, " after"), (4, sentence("own")), (None, "")])


def test_stages_pass_empty_tables_and_clashing_names_on(spark, tables):
    empty = documents(spark, [])
    docs = documents(spark, [(i, sentence(f"t{i}"), "en", "web") for i in range(5)])
    for stage in STAGES:
        assert stage(spark, empty, tables).count() == 0
        result = stage(spark, docs, tables)
        assert result.columns == docs.columns
        assert result.where(" AND ".join(f"{name} = '{name}'" for name in NAMES)).count() == 5

"""Sharding, mixing, packing and the whole pipeline."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.llm import mixing, packing, sharding


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_hypergeometric_draws_follow_the_law(spark):
    draws = spark.range(20000).select(F.expr(sharding.hypergeometric("30L", "12L", "10L", "((id + 0.5D) / 20000)")).alias("x"))
    mean, spread = draws.agg(F.avg("x"), F.var_pop("x")).first()
    assert mean == pytest.approx(4, abs=0.01)
    assert spread == pytest.approx(10 * 0.4 * 0.6 * 20 / 29, abs=0.01)


def test_shards_are_exact_and_slots_gapless(spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot_note"))
    placed = sharding.shuffle_into_shards(rows, "doc_id", 7).collect()
    sizes = Counter(r.shard for r in placed)
    assert sorted(sizes.values()) == [143] * 5 + [144] * 2
    assert sorted((r.shard, r.slot) for r in placed) == [(s, i) for s in range(7) for i in range(sizes[s])]
    assert sorted(placed) == sorted(sharding.shuffle_into_shards(rows, "doc_id", 7).collect())
    assert sharding.shuffle_into_shards(rows.limit(0), "doc_id", 7).count() == 0
    assert sharding.shuffle_into_shards(rows.limit(3), "doc_id", 7).count() == 3


def test_mix_meets_its_targets(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.randrange(1, 400)) for i in range(2000)] + [(5000, "tiny", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, "doc_id", "source", "size").toPandas()
    assert len(mixed) == len(rows) and mixed["copies"].between(0, 3).all()
    for _, own in mixed[mixed["size"] > 0].groupby("source", dropna=False):
        assert (own["size"] * own["copies"]).sum() == pytest.approx(own["target"].iloc[0], rel=0.01)
    totals = mixed.drop_duplicates("source")
    assert totals["target"].sum() == pytest.approx(mixed["size"].sum())
    again = mixing.mix_sources(docs.repartition(5), "doc_id", "source", "size").toPandas()
    assert dict(zip(mixed["doc_id"], mixed["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_targets_stop_at_three_times_a_source(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, total long")
    found = {r.source: r.target for r in mixing.source_targets(sources, (5, 2, 1), 3).collect()}
    assert found == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 660})


def test_flight_keeps_totals():
    draw = random.Random(7)
    sizes = [draw.randrange(1, 90) for _ in range(200)]
    chances = [draw.random() for _ in sizes]
    after = mixing.flight(chances, sizes, draw)
    assert sum(0 < p < 1 for p in after) <= 2
    assert sum(after) == pytest.approx(sum(chances))
    assert np.dot(after, sizes) == pytest.approx(np.dot(chances, sizes))


def test_token_ids_equal_those_of_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    encode = packing.token_ids(tokenizer)
    draw = random.Random(8)
    texts = ["", " ", "  a", "a   b", "<|endoftext|> b", "it's  't", "x" * 9000, " " * 9000]
    texts += [f"a{chr(c)}b 1{chr(c)}2 {chr(c)} !{chr(c)}" for c in range(0, 0x32000, 7) if not 0xD800 <= c < 0xE000]
    texts += ["".join(draw.choices([" ", "  ", "\n", "\t", "ab", "é", "7", "'s", "!", " "], k=12)) for _ in range(300)]
    for text in texts:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert encode(text) == ids, repr(text)


def test_packing_round_trip(spark, tokenizer):
    draw = random.Random(9)
    texts = [None, "", *(" ".join(draw.choices(["one", "two", "three"], k=draw.randrange(5000))) for _ in range(60))]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer)
    pieces = pieces.toPandas().sort_values(["doc_id", "start"])
    encode = packing.token_ids(tokenizer)
    for doc, own in pieces.groupby("doc_id"):
        ids = encode(texts[doc] or "") + (1).to_bytes(4, "little")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and (own["doc_tokens"] == len(ids) // 4).all()
        assert [zlib.crc32(ids[4 * s:4 * (s + n)]) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
    assert pieces["length"].sum() > 0.95 * 2048 * pieces["sequence_id"].nunique()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_pipeline_runs_to_packed_sequences(spark, request, tables):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, request.getfixturevalue(tables))
    assert packed.count() > 100


def test_documents_delivered_twice_keep_their_text_once(spark):
    from aerolens.llm import pipeline

    # Made-up texts of over 200 bytes; every third row comes twice.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "en", "web") for i in range(30)]
    docs = spark.createDataFrame(rows + rows[::3], "doc_id long, text string, lang string, source string")
    distinct = pipeline.keep_distinct(spark, docs, "")
    left = pipeline.cut_repeats(spark, distinct, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, left)) == [r[:2] for r in rows]

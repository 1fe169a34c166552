"""Runnable jobs over a folder of corpus tables, one per operator.

Each takes the session and the folder that holds ``documents`` (and, where
needed, ``labels`` or ``embeddings``) as Parquet, and returns a digest of what
its operator decided for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.common import words
from aerolens.llm.chaining import recurring_passages
from aerolens.llm.covertree import similar_vectors
from aerolens.llm.licenses import license_passages
from aerolens.llm.mixing import mix_sources
from aerolens.llm.packing import pack_documents
from aerolens.llm.quality import judge_documents
from aerolens.llm.repeats import remove_repeats
from aerolens.llm.sharding import shuffle_into_shards
from aerolens.llm.simhash import near_duplicates
from aerolens.llm.topk import top_inner_products
from aerolens.llm.toxicity import score_toxicity


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, by language."""
    return judge_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a uniform shuffle into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(sized, "doc_id", shards=24, seed=7)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles and its group within three bits."""
    return near_duplicates(_table(spark, tables, "documents"), shingle=3, radius=3)


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of every document when sources weigh 5, 2, 1 in turn."""
    sized = _table(spark, tables, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    mixed = mix_sources(sized, "doc_id", "source", "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut and packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables, "documents"), default_tokenizer())


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and template matches in every document."""
    return license_passages(_table(spark, tables, "documents")).drop("passages")


def detect_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids, by checksum, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return score_toxicity(_table(spark, tables, "documents"), _table(spark, tables, "labels"), held_out=held_out)


def remove_repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur more than once are removed."""
    return remove_repeats(_table(spark, tables, "documents"), length=200)


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.95 or more, and its component."""
    return similar_vectors(_table(spark, tables, "embeddings"), cosine=0.95)


def find_recurring_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that recur in other documents, with small changes or none."""
    return recurring_passages(_table(spark, tables, "documents"), words=50, similarity=0.8)


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return top_inner_products(_table(spark, tables, "embeddings"), asked=F.col("vec_id") % 50 == 0, k=5)

"""Preparing a training corpus: each stage takes the documents the one before kept.

Every row is a document of its own, whether its doc_id is null, repeated or neither.  Null texts count as
empty; an empty table stays empty.  Further columns are handed on under any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.common import numbered, unused, words, written
from aerolens.llm.jobs import default_tokenizer
from aerolens.llm.mixing import mix_sources
from aerolens.llm.packing import pack_documents
from aerolens.llm.quality import judge_documents
from aerolens.llm.repeats import remove_repeats
from aerolens.llm.simhash import keep_one_of_each


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, certified on the labels beside them."""
    rows, row = numbered(docs, "doc_id")
    judged = judge_documents(rows, spark.read.parquet(f"{tables}/labels.parquet"), carry=[row])
    rejected = written(judged.where("NOT kept").select(row), "rejected")
    return rows.join(rejected, row, "left_anti").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each SimHash near-duplicate group."""
    return keep_one_of_each(docs, shingle=3, radius=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that others hold too."""
    # The other columns travel as one, so none can clash with the operator's own.
    packed = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))
    left = remove_repeats(packed, length=200, keep_text=True, carry=["document"])
    return left.select(*(F.col("kept_text").alias("text") if c == "text" else F.length("kept_text").cast("long").alias(c)
                         if c == "n_chars" else F.col(f"document.{c}") for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows, row = numbered(docs, "doc_id")
    sized = rows.select(row, "source", F.size(words(F.col("text"))).alias("size"))
    n = unused("copies", rows)
    taken = written(mix_sources(sized, row, "source", "size").where("copies > 0")
                    .select(row, F.col("copies").cast("int").alias(n)), "copies")
    return rows.join(taken, row).select(*docs.columns, F.explode(F.sequence(F.lit(1), n)).alias(n)).drop(n)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces and their places in sequences of 2048."""
    return pack_documents(docs, default_tokenizer())

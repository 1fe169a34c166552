"""The corpus pipeline: documents in, packed training sequences out."""

from pyspark.sql import DataFrame, SparkSession

from aerolens.llm import pipeline
from aerolens.llm.common import written

STAGES = [
    ("quality rules", pipeline.keep_good),
    ("near duplicates", pipeline.keep_distinct),
    ("repeated passages", pipeline.cut_repeats),
    ("source mix", pipeline.mix),
    ("packing", pipeline.pack_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies the stages to ``documents`` in the folder ``tables``, writing each one's result."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

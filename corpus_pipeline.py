"""Corpus preparation, from raw documents to a manifest of training shards.

Each stage works on all documents that the one before kept.  Between stages the documents are
written as Parquet, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import jobs
from barlake.llm.decontamination import drop_contaminated
from barlake.llm.mixing import mixed_documents
from barlake.llm.near_duplicates import drop_near_duplicates
from barlake.llm.quality_model import keep_quality
from barlake.session import scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_quality(docs, jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels")), jobs.LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_DISTANCE)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs, **jobs.MIX)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of each document."""
    return jobs.shard_manifest(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_sources),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the manifest of the shards."""
    folder = scratch_dir(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Prepare the ``documents`` table for training: rank, deduplicate, decontaminate, redact, mix.

``run`` applies the stages in order. Each one's result is written as Parquet to the shared
checkpoint folder and read again, so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesale.llm import decontamination, mixing, quality_ranking, secret_scan, simhash
from homesale.sources.sinks import materialize


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, learned from ``labels``, doesn't reject."""
    ranking = quality_ranking.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(ranking.score("text") >= quality_ranking.CUT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, shingle_words=4, max_bits=4)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a ``benchmark`` item.

    Texts are told apart by their digests, so rows that share an id, or have none, are judged one by one.
    """
    texts = docs.select(F.sha2("text", 256).alias("doc_id"), "text")
    found = decontamination.find_passages(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = materialize(found.filter("n_hit > 0").select(F.col("doc_id").alias("digest")).distinct(), "contaminated")
    return docs.join(hit, F.sha2(docs["text"], 256) == hit["digest"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential and ``n_chars`` to match."""
    cleaned = docs.withColumn("text", secret_scan.redacted("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that large sources don't dominate, in random order."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

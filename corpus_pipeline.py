"""Turns raw documents into a training corpus.

Toxic documents go first, then near duplicates and documents that hold
benchmark items.  What is left is mixed by source and dealt to shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from faultscope.llm import decontamination, frames, mixing, near_duplicates, sharding, toxicity

SHARDS = 8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not reject."""
    return toxicity.remove_toxic(docs, toxicity.train(docs, frames.read(spark, sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaks(docs, frames.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's rows are written to the shared folder."""
    folder = f"{frames.shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = frames.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}.parquet")
        docs = frames.read(spark, folder, name)
    return docs

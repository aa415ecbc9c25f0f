"""The corpus pipeline: from raw documents to a weighted training mix.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before kept, and returns a DataFrame; run() writes it as Parquet below the
shared checkpoint folder and reads it again for the next stage, so a lost
executor costs a part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from podium.llm.decontamination import drop_leaks
from podium.llm.mixing import mix_sources
from podium.llm.quality_rules import clean_documents
from podium.llm.simhash import keep_one_of_each
from podium.llm.substring_dedup import remove_repeats
from podium.llm.tables import checkpoint_dir, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failed lines, and documents that lose too much."""
    return clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has."""
    return remove_repeats(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the sources have their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_test_items),
    ("source mix", weigh_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the stored mix."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Prepare a corpus for training a language model, stage by stage.

Each stage takes the documents that the one before it kept. Its result is written
as Parquet to the shared checkpoint folder and read back for the next stage, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import decontamination, exact_dedup, ngram_join, source_mix, toxicity
from salesmart.session import stored
from salesmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not reject as toxic."""
    model = toxicity.learn_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every distinct text."""
    return exact_dedup.without_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose 5-gram sets are at least 0.8 similar."""
    return ngram_join.one_per_group(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts in the order in which to train on them, with the words to take of each."""
    return source_mix.mix_sources(docs, with_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

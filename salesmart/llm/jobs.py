"""Jobs over a folder of tables: documents, labels, benchmark, pages and conversations.

Each takes ``(spark, tables_dir)``, reads whole tables and returns one row for each
document, page or conversation that its docstring names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.llm import (
    chat_format, decontamination, exact_dedup, licenses, ngram_join, source_mix, surrogates, token_alignment,
    toxicity, url_filter, vector_neighbours,
)
from salesmart.llm import quality as quality_model
from salesmart.sources.tables import read_table

# The secret key of surrogates; without it every run draws its own.
SURROGATE_KEY_CONF = "spark.salesmart.surrogateKey"
# Folder of tokenizer files that jobs use, and the files that are aligned.
TOKENIZER_FOLDER = "TOKENIZER_DIR"
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def _held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, with host, path and the rule that decided."""
    judged = url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"),
                                   url_filter.labelled_urls(spark))
    return judged.select("page_id", "judged.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = _held_out(F.col("doc_id"), 3, 1)
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: names found and where they stand."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_distinct("licenses.license").alias("names"), "licenses")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of every conversation that is not the beginning of another."""
    return chat_format.format_chats(read_table(spark, tables_dir, "conversations"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group at a 3-gram Jaccard similarity of 0.9 or more."""
    return ngram_join.near_copies(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    copies = exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))
    return copies.select(F.col("copy.id").alias("doc_id"), "copy.keep_id", "copy.group_size", "copy.kept",
                         "copy.text_sha256")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = _held_out(F.col("doc_id"), 5, 0)
    model = quality_model.learn_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_model.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that also stand in test items, and those items."""
    found = decontamination.find_test_items(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                            read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("overlap.found.item", lambda i: i.isNotNull())))
    return (found.select("doc_id", "overlap.n_words", decontamination.words_hit(F.col("overlap.found")).alias("n_hit"),
                         items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and what was replaced.

    Surrogates are the same from run to run only if the session sets ``SURROGATE_KEY_CONF``.
    """
    key = spark.conf.get(SURROGATE_KEY_CONF, None) or secrets.token_hex(32)
    return surrogates.with_surrogates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a mix of sources by weight takes of it."""
    return (source_mix.words_taken(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near-equal ones of the same label, and their group."""
    return vector_neighbours.near_vectors(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers, cut into groups, and how common their links are."""
    folder = os.environ[TOKENIZER_FOLDER]
    found = token_alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL_FILE),
        os.path.join(folder, PIECE_FILE), digest=True)
    return found.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})

"""Jobs over a folder of corpus tables: ``documents``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (alignment, exact_search, langid, lm_scoring, main_text, manifest, mixing, multi_index, packing,
                            pii, quality, simhash)
from ledgerloom.llm.common import table, word_count

#: One vector in twenty asks for its neighbours.
ASKS = "id % 20 = 0"


def _fold(folds: int, held: int) -> Column:
    """True for documents of the fold that is held out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == held


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents under a model of four fifths of them, to compare with the fifth held out."""
    return lm_scoring.score_texts(table(spark, sf_dir, "documents"), ~_fold(5, 1))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.plan_mix(docs, "doc_id", "source", "size").select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth vector among all others, without error."""
    return exact_search.nearest_exact(table(spark, sf_dir, "embeddings"), ASKS)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth vector that an index finds."""
    return multi_index.nearest_approximate(table(spark, sf_dir, "embeddings"), ASKS)


def extract_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = main_text.extract_main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"))


def pack_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def locate_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts by kind and places of personal data in every document."""
    found = pii.find_personal_data(table(spark, sf_dir, "documents"))
    return found.select("doc_id", *[pii.count_of(k, "base").alias(f"n_{k}") for k in pii.KINDS], F.sha2(pii.describe("base"), 256).alias("base_sha256"),
                        pii.describe("spans").alias("spans"))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held = _fold(4, 2)
    return langid.label_documents(table(spark, sf_dir, "documents"), ~held).select(
        "doc_id", held.alias("held_out"), F.col("predicted.lang").alias("lang_pred"), "predicted.score")


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What quality rules count in every document, and which documents stay."""
    return quality.judge_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")).drop("score")


def verify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A manifest of all documents, checked against a copy whose every other document lost its line breaks."""
    docs = table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    harmed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_hash(*fields, F.col("text")).alias("leaf"),
                         manifest.leaf_hash(*fields, harmed).alias("found"))
    return manifest.manifest(leaves, "doc_id", "source", "leaf", "found")


def align_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies meet in every document."""
    return alignment.align_tokenizers(table(spark, sf_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))

"""From raw documents to packed training sequences, in stages that are written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import langid, mixing, packing, pii, simhash
from ledgerloom.llm.common import table, word_count
from ledgerloom.llm.jobs import tokenizer_file
from ledgerloom.session import scratch_path


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` by the text itself; documents without any language (no letters) go."""
    rows = docs.select(F.struct("*").alias("row"), "text", "lang")
    labelled = langid.label_documents(rows, F.lit(True)).where("predicted.lang != 'und'")
    return labelled.select(*[F.col("predicted.lang").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.keep_one_each(docs, shingle_words=3, max_bits=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in place of the data."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; documents may go or come twice."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("words"))
    return mixing.take_mix(sized, "doc_id", "source", "words").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language labels", label_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

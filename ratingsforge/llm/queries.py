"""The corpus operators applied to the tables of one input folder, with the
parameters used for training runs. Every function reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsforge.llm.contamination import contaminated_documents
from ratingsforge.llm.licenses import license_labels
from ratingsforge.llm.line_rules import fit_lines, line_rules
from ratingsforge.llm.main_text import page_texts
from ratingsforge.llm.near_duplicates import near_duplicates
from ratingsforge.llm.neighbours import nearest
from ratingsforge.llm.packing import packed_sequences
from ratingsforge.llm.personal_data import personal_data
from ratingsforge.llm.phrases import collocations
from ratingsforge.llm.quality import fit_quality, scored_documents
from ratingsforge.llm.shards import shuffled_shards
from ratingsforge.llm.token_counts import with_token_counts
from ratingsforge.llm.whitening import whitened
from ratingsforge.plans.storage import shared_root
from ratingsforge.shipping import ship_package

SEQUENCE_TOKENS = 2048
SHARDS = 40


def word_vocabulary(folder: str | None = None) -> str:
    """The word-end BPE vocabulary in the folder of public tokenizers."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens."""
    return packed_sequences(spark, _table(spark, folder, "documents"), word_vocabulary(), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which do not fit one training sequence."""
    return with_token_counts(spark, _table(spark, folder, "documents"), word_vocabulary(), SEQUENCE_TOKENS)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones."""
    shared_root(spark)
    return contaminated_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates(spark, _table(spark, folder, "documents"), percent=85, words=5)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_labels(spark, _table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    return nearest(spark, _table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    documents = _table(spark, folder, "documents")
    return scored_documents(documents, fit_quality(documents, _table(spark, folder, "labels")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shuffled shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = shuffled_shards(spark, rows, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(_table(spark, folder, "pages"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the 16 main directions, at unit variance."""
    return whitened(spark, _table(spark, folder, "embeddings"), components=16)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(spark, _table(spark, folder, "documents"), least=100, top=2000)


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Plain measures of every document, and whether its lines are worth keeping."""
    documents = _table(spark, folder, "documents")
    return line_rules(documents, fit_lines(documents, _table(spark, folder, "labels")))

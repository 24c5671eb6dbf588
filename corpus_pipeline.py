"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before
it kept, and returns them as the next step should see them; the last one returns
the packed sequences. Between steps the documents are written to shared storage
and read again, so a lost executor costs one step's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsforge.llm.contamination import contaminated_documents
from ratingsforge.llm.near_duplicates import near_duplicates
from ratingsforge.llm.packing import packed_sequences
from ratingsforge.llm.personal_data import without_personal_data
from ratingsforge.llm.quality import fit_quality, quality_score
from ratingsforge.llm.queries import SEQUENCE_TOKENS, word_vocabulary
from ratingsforge.plans.storage import shared_root
from ratingsforge.shipping import ship_package

LEAST_QUALITY = 0.3
SIMILAR_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted to the labelled ones does not reject."""
    ship_package(spark)
    net = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(net, F.col("text")) >= LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest key, of each group of near duplicates."""
    ship_package(spark)
    copies = near_duplicates(spark, docs, percent=SIMILAR_PERCENT).where(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    shared_root(spark)
    found = contaminated_documents(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def anonymous_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return without_personal_data(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents in training sequences."""
    ship_package(spark)
    return packed_sequences(spark, docs, word_vocabulary(), SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("personal_data", anonymous_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed sequences.

    Every run writes below a new folder in the session's shared folder.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{shared_root(spark)}/ratingsforge/corpus_pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

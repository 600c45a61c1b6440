"""From raw documents to packed training sequences.

Five stages, each applied to all that the one before kept: quality rules, near-duplicate removal,
redaction of secrets, mixing of sources, and packing into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molarwatch.llm.common import documents, labels, stored
from molarwatch.llm.mixing import mixed_documents
from molarwatch.llm.packing import pack_documents
from molarwatch.llm.quality_rules import keep_good
from molarwatch.llm.secrets import redact_secrets
from molarwatch.llm.simhash import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the folder's labels."""
    return keep_good(docs, labels(spark, data_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are within two bits."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources are near their weights 1, 2, 3."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return pack_documents(docs, 2048)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's result is written and read again."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)

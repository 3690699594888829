"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, as Parquet, and returns
those that it keeps; the last returns pieces of sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringside.llm.decontamination import without_leaks
from ringside.llm.jobs import sequence_pieces
from ringside.llm.quality_cascade import good_documents
from ringside.llm.secret_ledger import without_secrets
from ringside.llm.simhash import one_per_group
from ringside.llm.storage import saved
from ringside.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return sequence_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

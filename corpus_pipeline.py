"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is written as Parquet to the shared scratch
directory and read back, so executor loss never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflake.llm.exact_dedup import drop_exact_duplicates
from shelflake.llm.near_dedup import drop_near_duplicates
from shelflake.llm.quality_classifier import drop_low_quality, train_quality_model
from shelflake.llm.queries import (
    production_mix,
    production_packing,
    read_table,
    trusted_documents,
)
from shelflake.session import materialize_to_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier with the trusted documents as positives, and drop low-quality documents."""
    return drop_low_quality(
        docs, train_quality_model(docs, trusted_documents(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document sampled twice yields two rows with the same doc_id."""
    return production_mix(docs).texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack its chunks, with their ids, into training sequences."""
    return production_packing(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs

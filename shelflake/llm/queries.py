"""Each corpus operator with its production settings, as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html) and
``labels`` (doc_id, quality). Large outputs such as token ids are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.exact_dedup import find_exact_duplicates
from shelflake.llm.html_extraction import extract_articles, learn_weights
from shelflake.llm.licenses import scan_licenses
from shelflake.llm.mixing import MixingConfig, Mixture, mix_sources, cyclic_weights
from shelflake.llm.near_dedup import find_near_duplicates
from shelflake.llm.packing import pack_documents
from shelflake.llm.quality_classifier import score_documents
from shelflake.llm.quality_rules import apply_rules
from shelflake.llm.secrets import BASE_RULES, find_secrets
from shelflake.llm.token_files import read_token_files, write_token_files
from shelflake.session import scratch_path

FILE_END_ID = 0
SEQUENCE_END_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
MIXING = MixingConfig(share=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doc_ids labelled high quality, excluding the third held out to evaluate the classifier."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & ~_is_held_out())
        .select("doc_id")
    )


def production_mix(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5 times the corpus size, with at most two epochs per source."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), MIXING)


def production_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token ids and their checksum."""
    return pack_documents(docs, SEQUENCE_END_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence phrase positions, phrase labels, and combined phrase and template labels."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "cast(size(places) AS long) AS n_base",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files in the scratch folder, then read them back and summarise each document."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, FILE_END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture."""
    return production_mix(read_table(spark, data_dir, "documents")).usage()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


EXACT_DUPLICATES_SQL = r"""
WITH compacted AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compact
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY compact ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY compact) AS group_size, doc_id = keep_id AS kept, sha256(compact) AS text_sha256
FROM compacted
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in its training sequence."""
    return production_packing(read_table(spark, data_dir, "documents")).drop("ids")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights learned from pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_articles(pages, learn_weights(pages))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and the result of all rules."""
    return apply_rules(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed, array('n_words', 'repeat_word_ratio')) AS base_failed",
        "kept",
        "array_join(failed, ',') AS failed_rules",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base rules' spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)).cast("binary"), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )

"""Whitespace-insensitive exact deduplication, using counting quotient filters to find candidates."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.joins import join_group_aggregates
from shelflake.llm.corpus import (
    SPACE,
    chunk_by_size,
    filter_kept_documents,
    batches_to_rows,
    prefilter_by_doc_id,
    texts,
)
from shelflake.llm.quotient_filter import QuotientFilter
from shelflake.session import materialize_to_scratch, task_slots

# Approximate number of fingerprints per filter, and bytes of serialized filters to merge at a time.
_FILTER_SIZE = 1 << 20
_MERGE_BYTES = 4 << 20


def _digest(normalized_text: Column) -> Column:
    return F.unhex(F.sha2(normalized_text.cast("binary"), 256))


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return the duplicate values in the ``fingerprint`` column. Each value must fit in ``bits`` bits.

    The fingerprint space is split into ranges small enough for one task. Every partition builds one filter per
    range, and the filters are then merged by range. Duplicates within a partition are shuffled as a single counter.
    """
    num_ranges = max(
        fingerprints.count() // _FILTER_SIZE + 1, task_slots(fingerprints.sparkSession)
    )
    low_bits = max(bits - (num_ranges - 1).bit_length(), 1)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            (batch.column(0).to_numpy() for batch in batches if batch.num_rows),
            len,
            _FILTER_SIZE,
        ):
            values = np.sort(np.concatenate(chunk))
            range_ids, range_starts = np.unique(values >> low_bits, return_index=True)
            values_by_range = np.split(values & (1 << low_bits) - 1, range_starts[1:])
            filters = [
                QuotientFilter.of(range_values, low_bits).to_bytes()
                for range_values in values_by_range
            ]
            yield pa.record_batch(
                {"range": range_ids, "filter": pa.array(filters, pa.binary())}
            )

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            merged = []
            for chunk in chunk_by_size(map(itemgetter(1), rows), len, _MERGE_BYTES):
                merged = [
                    QuotientFilter.merge(
                        [*merged, *map(QuotientFilter.from_bytes, chunk)]
                    )
                ]
            values, counts = merged[0].items()
            yield pa.record_batch(
                {"fingerprint": range_id << low_bits | values[counts > 1]}
            )

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_filters, "range long, filter binary"
    )
    return (
        filters.repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(merge_filters, "fingerprint long")
    )


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact byte equality. Map-side aggregation combines duplicates before the shuffle."""
    rows = materialize_to_scratch(
        candidates.withColumn("row", F.monotonically_increasing_id())
    )
    sort_key = F.struct(
        -F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "text_hash", "row"
    )
    groups = rows.groupBy("compact").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    return join_group_aggregates(
        rows, groups.withColumn("digest", _digest(F.col("compact"))), ["compact"]
    ).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "row = best.row AS kept",
        "digest",
        "text_hash",
    )


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 60) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 (of the text without whitespace)
    and text_hash. Each group keeps the row with the most code points, breaking ties by smallest doc_id (nulls
    last). Exactly one row is kept even if several tie on both. Null, empty and blank texts form one group.

    A fingerprint with a count of 1 in the merged filters identifies a unique text. Only the remaining candidates are
    compared byte by byte, so ``fingerprint_bits`` (at most 60) affects the candidate count but never the result.
    """
    documents = texts(docs)
    normalized_text = F.regexp_replace("text", SPACE, "")
    digests = materialize_to_scratch(
        documents.select(
            "doc_id", "text_hash", _digest(normalized_text).alias("digest")
        )
    )
    leading_bits = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    fingerprints = digests.select(
        "doc_id", F.shiftright(leading_bits, 60 - fingerprint_bits).alias("fingerprint")
    )
    collisions = fingerprints.join(
        find_duplicate_fingerprints(fingerprints, fingerprint_bits),
        "fingerprint",
        "left_semi",
    )
    collisions = materialize_to_scratch(collisions.select("doc_id"))
    candidate_ids = collisions.selectExpr("doc_id AS suspect")
    is_candidate = F.col("doc_id").eqNullSafe(F.col("suspect"))

    unique_docs = digests.join(candidate_ids, is_candidate, "left_anti").selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "digest",
        "text_hash",
    )
    candidates = (
        prefilter_by_doc_id(documents, collisions)
        .join(candidate_ids, is_candidate, "left_semi")
        .select(
            "doc_id",
            "text_hash",
            F.length("text").alias("n_chars"),
            normalized_text.alias("compact"),
        )
    )
    return unique_docs.unionByName(_verify_duplicates(candidates)).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))

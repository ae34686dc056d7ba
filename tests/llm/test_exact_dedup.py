"""Test quotient filters against exact counts, and exact deduplication against hand-computed results and SQL."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from shelflake.llm import queries
from shelflake.llm.corpus import prefilter_by_doc_id
from shelflake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from shelflake.llm.quotient_filter import QuotientFilter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None, database=None)
@for_all(strategies.sampled_from([1, 4, 9, 62]), strategies.data())
def test_merging_filters_of_any_size_preserves_counts(bits, data):
    counts = strategies.dictionaries(
        strategies.integers(0, 2**bits - 1),
        strategies.sampled_from([1, 1, 2, 3, 2**40]),
    )
    parts = data.draw(strategies.lists(counts, min_size=1, max_size=4))
    arrays = [
        np.array(sorted(part.items()), np.int64).reshape(-1, 2).T for part in parts
    ]
    filters = [
        QuotientFilter.from_bytes(QuotientFilter.from_counts(*array, bits).to_bytes())
        for array in arrays
    ]
    assert list(zip(*QuotientFilter.merge(filters).items())) == sorted(
        sum(map(Counter, parts), Counter()).items()
    )


def test_hot_fingerprint_uses_single_counter():
    assert len(QuotientFilter.of(np.full(1_000_000, 12345), 50).to_bytes()) < 50


def test_reports_only_duplicate_fingerprints(spark):
    fingerprints_df = spark.range(0, 9000, 1, 5).selectExpr(
        "if(id % 3 = 0, 7, id % 8000) * 131071 AS fingerprint"
    )
    counts = Counter(row.fingerprint for row in fingerprints_df.collect())
    actual = sorted(
        row.fingerprint
        for row in find_duplicate_fingerprints(fingerprints_df, 30).collect()
    )
    assert actual == sorted(value for value, count in counts.items() if count > 1)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).selectExpr(
        "nullif(id, 0) AS doc_id", "id % 10 = 0 AS is_wanted"
    )
    retained_counts = Counter(
        row.is_wanted
        for row in prefilter_by_doc_id(df, df.filter("is_wanted")).collect()
    )
    assert retained_counts[True] == 10_000 and retained_counts[False] < 100


@pytest.mark.parametrize("bits", [2, 60])
def test_keeps_longest_text_then_lowest_doc_id_despite_fingerprint_collisions(
    spark, bits
):
    rows = [
        (5, "a b"),
        (3, "ab"),
        (9, " a\tb"),
        (8, "a\r\nb"),
        (1, "a b"),
        (2, "AB"),
        (4, None),
        (6, "\x0b"),
    ]
    rows += [(7, "é😀 "), (10, "é😀\n")]
    actual = find_exact_duplicates(documents(spark, rows), bits).collect()
    assert {row.doc_id: (row.keep_id, row.group_size) for row in actual} == {
        **dict.fromkeys([5, 3, 9, 8], (8, 4)),
        **dict.fromkeys([4, 6], (6, 2)),
        **dict.fromkeys([7, 10], (7, 2)),
        1: (1, 1),
        2: (2, 1),
    }
    assert all(row.kept == (row.doc_id == row.keep_id) for row in actual)
    assert {row.text_sha256 for row in actual if row.keep_id == 7} == {
        hashlib.sha256("é😀".encode()).hexdigest()
    }


def test_handles_edge_case_and_empty_corpora(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, "one", "Z")])
    )
    assert find_exact_duplicates(docs_df).count() == len(EDGE_CASE_ROWS) + 1
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted_rows(
        deduped_df.select("doc_id", "text", "source").collect()
    ) == sorted_rows(set(EDGE_CASE_ROWS[2:]))
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_duckdb(spark, given):
    with duckdb.connect() as connection:
        connection.read_parquet(str(given / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted_rows(
        queries.exact_duplicates(spark, str(given)).collect()
    ) == sorted_rows(expected)

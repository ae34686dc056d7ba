"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from shelflake.llm import near_dedup, queries
from shelflake.llm.minmax_hash import MinMaxHash
from shelflake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sorted_rows,
    prose,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def build_shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows):
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text, *_ in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            shingles_a
            and id_b not in clusters[id_a]
            and 4 * len(shingles_a) >= 3 * len(shingles_b)
        ):
            if 7 * len(shingles_a & shingles_b) >= 3 * (
                len(shingles_a) + len(shingles_b)
            ):
                clusters.update(
                    dict.fromkeys(merged := clusters[id_a] | clusters[id_b], merged)
                )
    return sorted_rows(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingle_sets
    )


def run_near_dedup(spark, rows, **options):
    return sorted_rows(
        find_near_duplicates(documents(spark, rows), **options)
        .drop("text_hash")
        .collect()
    )


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(3000):
        hasher = MinMaxHash(shingle_words=1, bands=4, rows=5, seed=seed)
        signature_a, signature_b = (
            hasher.signature(hasher.shingles(f"{prefix}{seed} both{seed}".encode()))
            for prefix in "ab"
        )
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.01)
    assert np.var(estimates) < 0.7 * (1 / 3) * (2 / 3) / 20


def test_handles_threshold_transitive_matches_case_and_short_texts(spark):
    def make_text(start, stop):
        return " ".join(f"w{n}" for n in range(start, stop))

    rows = [
        (1, make_text(0, 7)),
        (2, make_text(0, 8)),
        (3, make_text(100, 178)),
        (4, make_text(100, 203)),
        (5, "A  b"),
        (6, "a\nB"),
        (7, "a"),
    ]
    rows += [(8, "É"), (9, "é")] + [
        (50 - n, make_text(1000 + 10 * n, 1100 + 10 * n)) for n in range(30)
    ]
    actual = run_near_dedup(spark, rows)
    assert actual == brute_force_near_dedup(rows)
    assert sorted(doc_id for doc_id, _, _, is_kept in actual if is_kept) == [
        1,
        3,
        4,
        5,
        7,
        8,
        9,
        21,
    ]


@pytest.mark.parametrize("block_bytes", [40_000, 2 << 20])
def test_dense_clusters_match_brute_force(spark, block_bytes):
    rng, base_text = random.Random(2), prose(1, 150)
    variants = [
        replace_random_words(base_text, rng.randint(1, 9), n) for n in range(250)
    ]
    variants += [
        replace_random_words(rng.choice(variants), rng.randint(1, 4), 1000 + n)
        for n in range(150)
    ]
    variants += [base_text] * 50 + [
        prose(n, 100) + " " + prose(0, 90) for n in range(2, 100)
    ]
    rng.shuffle(variants)
    rows = list(enumerate(variants))
    assert run_near_dedup(
        spark, rows, block_bytes=block_bytes
    ) == brute_force_near_dedup(rows)


def test_avoids_pairwise_block_comparison_for_documents_just_below_threshold(spark):
    base_words = prose(1, 204).split()
    rows = [
        (
            n,
            " ".join(
                f"own{n}.{i}" if i % 25 == 20 else word
                for i, word in enumerate(base_words)
            ),
        )
        for n in range(300)
    ]
    with mock.patch.object(
        near_dedup, "_compare", wraps=near_dedup._compare
    ) as compare_spy:
        assert all(
            is_kept for *_, is_kept in run_near_dedup(spark, rows, block_bytes=20_000)
        )
    assert sum(call.args[0].count() for call in compare_spy.call_args_list) < 2 * len(
        rows
    )


def test_handles_edge_case_and_empty_corpora(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, replace_random_words(EDGE_CASE_ROWS[3][1], 500, 1), "a"),
        (None, prose(6, 80), "b"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert sorted_rows(
        find_near_duplicates(docs_df).drop("text_hash").collect()
    ) == sorted_rows(
        (doc_id, len(build_shingles(text)), 4 if doc_id == 20 else doc_id, doc_id != 20)
        for doc_id, text, _ in rows
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted_rows(
        deduped_df.select("doc_id", "text", "source").collect()
    ) == sorted_rows(set(rows) - {rows[-2]})
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, given):
    actual = queries.near_duplicates(spark, str(given)).collect()
    assert sorted_rows(actual) == brute_force_near_dedup(
        read_table_rows(given, "documents", "doc_id", "text")
    )

"""Test that sequence packing places each token exactly once, keeps padding low and balances compute cost."""

import random
import zlib
from collections import Counter, defaultdict
from statistics import pstdev

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from shelflake.llm import queries
from shelflake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_balanced_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_files import reference_token_ids


def assert_packed(pieces, rows, capacity=2048):
    """Assert that each row's tokens are packed exactly once, without gaps or overflow. Return the padding ratio."""
    boundary_counts = Counter()
    token_ids_by_doc = defaultdict(dict)
    for doc_id, text, *_ in rows:
        token_ids = token_ids_by_doc[doc_id].setdefault(
            text, np.array(reference_token_ids(text, 1), "<u4")
        )
        boundary_counts[doc_id, len(token_ids), 0] += 1
    for piece in sorted(pieces, key=lambda piece: piece.start):
        end = piece.start + piece.length
        assert piece.ids_crc32 in {
            zlib.crc32(token_ids[piece.start : end])
            for token_ids in token_ids_by_doc[piece.doc_id].values()
        }
        boundary_counts[piece.doc_id, piece.doc_tokens, piece.start] -= 1
        boundary_counts[piece.doc_id, piece.doc_tokens, end] += end != piece.doc_tokens
    assert not any(boundary_counts.values())
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))


@settings(deadline=None, database=None)
@for_all(
    strategies.lists(strategies.integers(1, 200), max_size=60),
    strategies.integers(0, 70),
)
def test_balanced_packing_places_every_token_once(lengths, min_split_length):
    sequences = pack_balanced_sequences(
        lengths, PackingConfig(sequence_length=64, shortest_cut=min_split_length)
    )
    assert all(0 < sum(piece.length for piece in pieces) <= 64 for pieces in sequences)
    packed_tokens = [
        (doc, start + i)
        for pieces in sequences
        for doc, start, length in pieces
        for i in range(length)
    ]
    assert sorted(packed_tokens) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]


def test_prefers_lowest_cost_sequence_over_shortest():
    # One 7-token piece costs 7 + 49 / 6, which exceeds two 4-token pieces at 2 * (4 + 16 / 6).
    sequences = pack_balanced_sequences(
        [4, 7, 4, 1], PackingConfig(sequence_length=10, hidden_size=1)
    )
    assert [[piece.document for piece in pieces] for pieces in sequences] == [
        [1],
        [0, 2, 3],
    ]


def test_cost_variance_is_lower_than_first_fit_decreasing():
    rng = random.Random(3)
    config = PackingConfig(hidden_size=256)
    lengths = [min(int(rng.lognormvariate(5.5, 1)) + 1, 1500) for _ in range(2000)]
    first_fit_bins = []
    for length in sorted(lengths, reverse=True):
        if (
            target_bin := next(
                (
                    bin_lengths
                    for bin_lengths in first_fit_bins
                    if sum(bin_lengths) + length <= 2048
                ),
                None,
            )
        ) is None:
            first_fit_bins.append(target_bin := [])
        target_bin.append(length)
    balanced_costs = [
        sum(config.cost(piece.length) for piece in pieces)
        for pieces in pack_balanced_sequences(lengths, config)
    ]
    assert pstdev(balanced_costs) < 0.7 * pstdev(
        sum(map(config.cost, bin_lengths)) for bin_lengths in first_fit_bins
    )


def test_splits_documents_just_over_half_sequence_length_to_avoid_padding():
    assert len(pack_balanced_sequences([1100] * 200)) <= 109


def test_handles_edge_case_and_empty_corpora(spark):
    assert_packed(
        queries.production_packing(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        ).collect(),
        EDGE_CASE_ROWS,
    )
    assert queries.production_packing(documents(spark, [])).isEmpty()


def test_packing_with_many_pools_and_duplicates_is_independent_of_partitioning(spark):
    rows = [(n, prose(n, n % 90)) for n in range(200)] + [(None, prose(1, 40))] * 100
    config = PackingConfig(sequence_length=128, pool_bytes=3000)
    single_partition_df, multi_partition_df = (
        pack_documents(documents(spark, rows).repartition(n), 1, config) for n in (1, 7)
    )
    assert sorted_rows(single_partition_df.collect()) == sorted_rows(
        multi_partition_df.collect()
    )
    assert_packed(
        multi_partition_df.selectExpr("*", "crc32(ids) AS ids_crc32").collect(),
        rows,
        128,
    )


def test_partition_count_scales_with_pool_count(spark):
    rows = [(n, prose(n, 12)) for n in range(300)]
    few_pools_df, many_pools_df = (
        pack_documents(documents(spark, rows), 1, PackingConfig(pool_bytes=size))
        for size in (10_000, 10)
    )
    assert (
        few_pools_df.rdd.getNumPartitions() < 8
        and many_pools_df.rdd.getNumPartitions() > 30
    )
    assert_packed(
        many_pools_df.selectExpr("*", "crc32(ids) AS ids_crc32").collect(), rows
    )


@pytest.mark.parametrize(("text", "padding"), [("a b c d", 9), ("a b c d e", 0)])
def test_pads_sequences_unless_length_is_power_of_two(spark, text, padding):
    config = PackingConfig(sequence_length=16)
    pieces_df = pack_documents(documents(spark, [(1, "x"), (2, text)]), 1, config)
    (sequence,) = assemble_sequences(pieces_df, 9, config).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == reference_token_ids(text, 1) + reference_token_ids("x", 1) + [9] * padding
    )
    assert sequence.lengths == [len(text.split()) + 1, 2]


def test_query_packs_all_tokens_with_low_padding(spark, given):
    pieces = queries.packed_sequences(spark, str(given)).collect()
    assert (
        assert_packed(pieces, read_table_rows(given, "documents", "doc_id", "text"))
        < 0.01
    )

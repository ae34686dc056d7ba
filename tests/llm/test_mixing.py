"""Test source mixing against per-source word targets from an iterative reference implementation."""

import re
from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from shelflake.llm import queries
from shelflake.llm.mixing import (
    MixingConfig,
    mix_sources,
    named_weights,
    permute_index,
    cyclic_weights,
)
from shelflake.session import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def expected_targets(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    source_names = sorted(word_counts, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(source_names)}
    targets, remaining_budget = {}, 1.5 * word_counts.total()
    while capped_sources := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values())
        > 2 * word_counts[name]
    ]:
        for name in capped_sources:
            targets[name] = 2 * word_counts[name]
            remaining_budget -= targets[name]
            del weights[name]
    return word_counts, targets | {
        name: remaining_budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_on_target(usage, rows):
    word_counts, targets = expected_targets(rows)
    assert sorted_rows(
        (row.doc_id, row.size, row.source) for row in usage
    ) == sorted_rows(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    sampled_word_counts = Counter()
    for row in usage:
        assert row.source_size == word_counts[
            row.source
        ] and row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_word_counts[row.source] += row.taken
    assert sampled_word_counts == pytest.approx(targets, abs=0.51)


def test_permute_index_yields_permutation_for_each_size(spark):
    indexes_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS at"
    )
    permuted = indexes_df.withColumn(
        "to", permute_index(F.col("at"), F.col("size"), F.lit(5))
    ).collect()
    assert sorted((row.size, row.to) for row in permuted) == sorted(
        (row.size, row.at) for row in permuted
    )
    assert sum(row.at == row.to for row in permuted) < 120


def test_shards_are_full_and_source_counts_have_multinomial_variance(spark):
    rows = [(n, prose(n, 200), "abc"[min(n % 4, 2)]) for n in range(400)]
    config = MixingConfig(share=0.5, max_epochs=2, block_words=10, shard_blocks=40)
    mix = mix_sources(documents(spark, rows), named_weights({"a": 3, "b": 1}), config)
    blocks = (
        mix.pieces.groupBy("shard", "slot", "source", "epoch", "block")
        .agg(F.sum("length").alias("n"))
        .collect()
    )
    assert sorted((row.shard, row.slot, row.n) for row in blocks) == [
        (shard, slot, 10) for shard in range(100) for slot in range(40)
    ]
    assert Counter((row.source, row.epoch) for row in blocks) == {
        ("a", 0): 2000,
        ("a", 1): 1000,
        ("b", 0): 1000,
    }
    assert len({(row.source, row.epoch, row.block) for row in blocks}) == len(blocks)
    source_a_counts = Counter(row.shard for row in blocks if row.source == "a")
    assert pvariance(source_a_counts.values()) == pytest.approx(
        40 * 0.75 * 0.25, rel=0.4
    )


def test_texts_match_sampled_spans_regardless_of_partitioning(spark):
    rows = [
        (n, " " + prose(n, n % 70), "hot" if n % 3 else f"s{n % 5}") for n in range(150)
    ]
    docs_df = documents(spark, rows)
    config = MixingConfig(1.5, 2, block_words=16, shard_blocks=8)
    single_partition_mix, multi_partition_mix = (
        mix_sources(docs_df.repartition(n), cyclic_weights([3, 1, 2]), config)
        for n in (1, 6)
    )
    pieces = single_partition_mix.pieces.collect()
    assert sorted_rows(pieces) == sorted_rows(multi_partition_mix.pieces.collect())
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected[piece.doc_id, piece.epoch] += split_words(rows[piece.doc_id][1])[
            piece.start : piece.start + piece.length
        ]
    mixed_rows = multi_partition_mix.texts(docs_df).collect()
    assert sorted((row.doc_id, split_words(row.text)) for row in mixed_rows) == sorted(
        (doc_id, words) for (doc_id, _), words in expected.items()
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert all(
        row.text == rows[row.doc_id][1]
        for row in mixed_rows
        if split_words(row.text) == split_words(rows[row.doc_id][1])
    )


def test_plan_shuffles_text_once_without_python_udfs(spark, given):
    docs_df = queries.read_table(spark, str(given), "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        query_execution = (
            queries.production_mix(docs_df).texts(docs_df)._jdf.queryExecution()
        )
        formatted_plan = spark._jvm.PythonSQLUtils.explainString(
            query_execution, "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput.*(row|first)#", formatted_plan)) == 1
    assert not re.search("Python|Arrow", formatted_plan)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []])
def test_handles_edge_case_blank_and_empty_corpora(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = queries.production_mix(docs_df)
    usage = mix.usage().collect()
    mixed_df = mix.texts(docs_df)
    assert_on_target(usage, rows)
    assert mixed_df.dtypes == docs_df.dtypes
    assert sum(len(split_words(row.text)) for row in mixed_df.collect()) == sum(
        row.taken for row in usage
    )


def test_query_meets_source_targets(spark, given):
    rows = read_table_rows(given, "documents", "doc_id", "text", "source")
    assert_on_target(queries.source_mix(spark, str(given)).collect(), rows)

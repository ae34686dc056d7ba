"""Test each corpus pipeline stage against expectations derived from the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from shelflake.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_mixing import expected_targets
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.llm.test_packing import assert_packed


def test_each_stage_produces_expected_output(spark, given, tmp_path):
    docs_df = original_df = read_table(spark, str(given), "documents")
    stage_inputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        stage_inputs.append(
            [tuple(row) for row in docs_df.select("doc_id", "text", "source").collect()]
        )
        stage(spark, docs_df, str(given)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    raw, quality_filtered, exact_deduped, near_deduped, mixed = stage_inputs

    assert set(quality_filtered) < set(raw)
    retained_ids = {row[0] for row in quality_filtered}
    is_correct = [
        (doc_id in retained_ids) == quality
        for doc_id, quality in read_table_rows(given, "labels", "doc_id", "quality")
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

    rows_by_priority = sorted(quality_filtered, key=lambda row: (len(row[1]), -row[0]))
    assert sorted(exact_deduped) == sorted(
        {"".join(split_words(row[1])): row for row in rows_by_priority}.values()
    )

    canonical_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force_near_dedup(exact_deduped)
        if is_kept
    }
    assert sorted(near_deduped) == sorted(
        row for row in exact_deduped if row[0] in canonical_ids
    ) and len(near_deduped) < len(exact_deduped)

    sampled_word_counts = Counter()
    for _, text, source in mixed:
        sampled_word_counts[source] += len(split_words(text))
    assert sampled_word_counts == pytest.approx(
        expected_targets(near_deduped)[1], abs=0.51
    )
    assert max(Counter(row[0] for row in mixed).values()) == 2

    pieces = docs_df.collect()
    assert assert_packed(pieces, mixed) < 0.01
    assert sorted_rows(corpus_pipeline.run(spark, str(given)).collect()) == sorted_rows(
        pieces
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = spark.createDataFrame(
        [(None, 1), (4, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    packed_doc_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_doc_ids == {doc_id for doc_id, text, _ in rows if split_words(text)}

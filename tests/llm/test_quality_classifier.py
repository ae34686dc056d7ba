"""Test the quality classifier's held-out accuracy. Training uses only positive and unlabelled examples."""

import random
import zlib

import numpy as np
import pytest

from shelflake.llm import queries
from shelflake.llm.quality_classifier import (
    drop_low_quality,
    estimate_prior,
    train_quality_model,
    minimise_risk,
    score_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

# Corruptions used to generate low-quality text. The last three preserve the text's structure.
CORRUPTIONS = {
    "symbols": lambda text, rng: text.replace(" ", "### "),
    "repeats": lambda text, rng: " ".join(text.split()[:10] * 10),
    "gibberish": lambda text, rng: text.translate(
        str.maketrans("aeiou", "".join(rng.sample("qxzjw", 5)))
    ),
    "spam": lambda text, rng: text.replace(" the ", " jackpot ")
    .replace(" of ", " buy ")
    .replace(" is ", " xxx "),
    "mojibake": lambda text, rng: text.replace("e", "Ã©"),
}


def make_doc_ids_df(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_risk_minimisation_recovers_positive_rate_per_cell():
    positives = np.array([6000, 1000, 0])
    negatives = np.array([0, 1000, 2000])
    features = np.column_stack([np.ones(3), np.eye(3)]).astype(np.float32)
    trusted_counts = positives // 2
    prior = estimate_prior(
        features @ minimise_risk(features, trusted_counts, positives + negatives, 0.5),
        trusted_counts,
        positives + negatives,
    )
    margins = features @ minimise_risk(
        features, trusted_counts, positives + negatives, prior
    )
    assert prior == pytest.approx(0.7, abs=0.01)
    assert 1 / (1 + np.exp(-margins)) == pytest.approx([1, 0.5, 0], abs=0.03)


def test_risk_stays_non_negative_with_overestimated_prior():
    features = np.array([[1, 0], [1, 1]], np.float32)
    trusted_counts = np.array([500, 0])
    corpus_counts = np.array([500, 500])
    margins = features @ minimise_risk(features, trusted_counts, corpus_counts, 0.8)
    assert (corpus_counts / 1000 - 0.8 * trusted_counts / 500) @ np.logaddexp(
        0, margins
    ) > -0.05
    assert margins[0] > 0


@pytest.mark.parametrize("sample_size", [200, 20_000])
def test_detects_each_corruption_type_without_negative_labels(spark, sample_size):
    rng = random.Random(1)
    corruptions = [*CORRUPTIONS, *[None] * 15] * 100
    texts = [prose(doc_id, rng.randint(60, 200)) for doc_id in range(len(corruptions))]
    rows = [
        (doc_id, CORRUPTIONS[corruption](text, rng) if corruption else text)
        for doc_id, (corruption, text) in enumerate(zip(corruptions, texts))
    ]
    docs_df = documents(spark, rows)
    trusted_ids = [
        doc_id for doc_id, corruption in enumerate(corruptions[:600]) if not corruption
    ]
    model = train_quality_model(
        docs_df, make_doc_ids_df(spark, trusted_ids), sample_size
    )
    retained_ids = {row.doc_id for row in drop_low_quality(docs_df, model).collect()}
    assert model.prior == pytest.approx(0.75, abs=0.04)
    for corruption in set(corruptions):
        is_correct = [
            (doc_id in retained_ids) == (corruption is None)
            for doc_id in range(600, len(corruptions))
            if corruptions[doc_id] == corruption
        ]
        assert np.mean(is_correct) >= 0.97, corruption


def test_handles_edge_case_and_empty_corpora(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scored = score_documents(
        docs_df, make_doc_ids_df(spark, [4, 6, 6, 7, None, 99])
    ).collect()
    assert sorted_rows(row[:1] for row in scored) == sorted_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (1, 2)}) == 1
    assert {
        row[1:]
        for row in score_documents(docs_df, make_doc_ids_df(spark, [])).collect()
    } == {(0.5, 1)}
    assert score_documents(documents(spark, []), make_doc_ids_df(spark, [1])).isEmpty()


def test_query_is_accurate_with_small_training_set(spark, given):
    small_data_dir = given.with_name("sf0.001")
    predicted = dict(
        queries.quality_scores(spark, str(small_data_dir))
        .select("doc_id", "predicted")
        .collect()
    )
    labels = read_table_rows(small_data_dir, "labels", "doc_id", "quality")
    assert np.mean([predicted[doc_id] == label for doc_id, label in labels]) >= 0.95


def test_query_is_accurate_on_holdout_without_label_leakage(spark, given, tmp_path):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, str(given)).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    labels = read_table_rows(given, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                scored[doc_id].predicted == label
                for doc_id, label in labels
                if scored[doc_id].held_out
            ]
        )
        >= 0.98
    )

    flipped_labels = [
        (doc_id, label ^ scored[doc_id].held_out) for doc_id, label in labels
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(given / "documents.parquet")
    assert sorted_rows(
        queries.quality_scores(spark, str(tmp_path)).collect()
    ) == sorted_rows(scored.values())

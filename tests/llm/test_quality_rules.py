"""Tests for quality rules against a pure Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from shelflake.llm import queries
from shelflake.llm.quality_rules import Rule, apply_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    physical_plan,
    prose,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def repetitive_rows():
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b# ", "\n", " \n"]
    return [(n, "".join(rng.choices(fragments, k=n % 90))) for n in range(300)] + [
        (-8, "x " * 8),
        (-9, "x " * 9),
    ]


@pytest.mark.parametrize("rows", [repetitive_rows(), EDGE_CASE_ROWS, []])
def test_counts_match_reference(spark, rows):
    actual = (
        apply_rules(with_conflicting_columns(documents(spark, rows)))
        .select(COUNT_COLUMNS)
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *expected_counts(text)) for doc_id, text, *_ in rows
    )


def test_low_quality_texts_fail_expected_rules(spark):
    # These texts are deliberately corrupted to exercise the rules.
    clean_text = prose(1, 120)
    words = clean_text.split()
    cases = {
        clean_text: [],
        " ".join(words[:20]): [],
        " ".join(words[:19]): ["n_words"],
        None: ["n_words"],
        " ".join(words[:85] + words[:15]): [],
        " ".join(words[:84] + words[:15]): ["repeat_word_ratio"],
        clean_text.upper(): ["capital_ratio"],
        " ".join(word + "##" * (len(word) > 7) for word in words): ["symbols_per_word"],
        " ".join(f"{word} {word}" for word in words): ["stutter_ratio"],
        " ".join(word for word in words if len(word) > 4): ["stop_word_ratio"],
        " ".join(f"{word} {n}" for n, word in enumerate(words)): [
            "alphabetic_word_ratio"
        ],
        "\n".join("• " + prose(n, 9).replace("\n", " ") for n in range(9)): [
            "bullet_line_ratio"
        ],
        "\n".join(prose(n, 9).replace("\n", " ") + "…" for n in range(9)): [
            "ellipsis_line_ratio"
        ],
    }
    actual = (
        apply_rules(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed, row.kept) for row in actual] == [
        (failed, not failed) for failed in cases.values()
    ]


@pytest.mark.parametrize(
    ("rules", "kept"),
    [([Rule("n_lines", least=2, most=3)], [2, 3]), ([], [1, 2, 3, 4])],
)
def test_applies_custom_rules(spark, rules, kept):
    result_df = apply_rules(
        documents(spark, [(n, "a\n" * n) for n in range(1, 5)]), rules
    )
    assert sorted(row.doc_id for row in result_df.where("kept").collect()) == kept


def test_quality_rules_query(spark, given):
    result_df = queries.quality_rules(spark, str(given))
    actual = result_df.collect()
    rows = read_table_rows(given, "documents", "doc_id", "text")
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in actual
    )
    labels = dict(read_table_rows(given, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))

"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re
from fractions import Fraction

import pytest

from shelflake.llm import queries
from shelflake.llm.licenses import PHRASES, TEMPLATES, Template, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    physical_plan,
    read_table_rows,
    with_conflicting_columns,
)


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_license_scan(text, templates=TEMPLATES, threshold=Fraction(4, 5)):
    words = split_words(text)
    phrase_matches = sorted(
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    )
    template_sets = [
        (label, *(set(split_words(part)) for part in parts))
        for label, *parts in templates
    ]
    template_matches = sorted(
        (block_index, label, len(template_words & block_words) / len(template_words))
        for block_index, block_words in enumerate(
            set(split_words(line)) for line in (text or "").split("\n")
        )
        for label, template_words, required, excluded in template_sets
        if len(template_words & block_words) >= threshold * len(template_words)
        and required <= block_words
        and not excluded & block_words
    )
    labels = sorted({match[1] for match in phrase_matches + template_matches})
    return (
        len(words),
        phrase_matches,
        template_matches,
        labels,
        (
            1.0
            if phrase_matches
            else max((match[2] for match in template_matches), default=0.0)
        ),
    )


def plain(rows):
    return sorted_rows(
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.places)),
            list(map(tuple, row.matches)),
            row.labels,
            row.score,
        )
        for row in rows
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(25)]
    weights = [1 / (n + 1) for n in range(25)]

    def random_line():
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 22)))

    templates = [Template(f"t{n}", random_line()) for n in range(15)]
    rows = [(n, "\n".join(random_line() for _ in range(4))) for n in range(200)]
    actual = scan_licenses(
        documents(spark, rows), templates, threshold=float(threshold)
    ).collect()
    assert plain(actual) == sorted_rows(
        (doc_id, *brute_force_license_scan(text, templates, Fraction(threshold)))
        for doc_id, text in rows
    )
    assert sum(len(row.matches) for row in actual) > 100


def test_detects_license_notices(spark):
    labels_by_notice = {
        "x CC-BY, ALL\nrights—reserved; all Rights\nreserved.": ["cc-by", "reserved"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "This code is distributed under the MIT license": ["mit"],
        "Released under the Apache License, version 2.0": ["apache-2.0"],
        "Released under the table, without a license": [],
        "Er kam mit\nreleased under the license": [],
        "general public": [],
    }
    actual = (
        scan_licenses(documents(spark, list(enumerate(labels_by_notice))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == list(labels_by_notice.values())
    assert [tuple(phrase_match) for phrase_match in actual[0].places] == [
        (1, "cc-by"),
        (5, "reserved"),
    ]
    assert actual[2].score == 0.8


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(None, "Released under the MIT License")] * 2, []]
)
def test_handles_edge_case_and_empty_corpora(spark, rows):
    actual = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert plain(actual) == sorted_rows(
        (doc_id, *brute_force_license_scan(text)) for doc_id, text, *_ in rows
    )


def test_query_matches_brute_force_without_python_udfs_or_cross_joins(spark, given):
    expected = []
    for doc_id, text in read_table_rows(given, "documents", "doc_id", "text"):
        n_words, phrase_matches, _, labels, score = brute_force_license_scan(text)
        position_bounds = (
            (phrase_matches[0][0], phrase_matches[-1][0])
            if phrase_matches
            else (None, None)
        )
        phrase_labels = ",".join(sorted({label for _, label in phrase_matches}))
        expected.append(
            (
                doc_id,
                n_words,
                len(phrase_matches),
                *position_bounds,
                phrase_labels,
                ",".join(labels),
                score,
            )
        )
    result_df = queries.license_scan(spark, str(given))
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result_df)
    )

"""Tests for the secret-scanning automata against Python's re module. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from shelflake.llm import queries
from shelflake.llm.automaton import compile_patterns
from shelflake.llm.secrets import BASE_RULES, SecretScanner, find_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    read_table_rows,
    with_conflicting_columns,
)

REFERENCE_REGEXES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
PATTERNS = [
    "(a|b)*abb",
    "a{2,3}b?",
    "(?i:ab|c)+",
    "[^a]c{2,}",
    "(ab?){2}|",
    r"a(b|c*)\.?",
    "(a?b?){0,2}c",
    "b{0}a",
]
COMPILED_PATTERNS = compile_patterns(PATTERNS, anywhere=True, backwards=True)


def by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_REGEXES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None, database=None)
@for_all(strategies.text("abcAB.", max_size=60))
def test_single_pass_finds_match_starts_for_all_patterns(text):
    match_flags = COMPILED_PATTERNS.accepts[
        COMPILED_PATTERNS.states(text.encode()[::-1])[::-1]
    ].tolist()
    assert match_flags == [
        [bool(re.match(pattern, text[start:])) for pattern in PATTERNS]
        for start in range(len(text))
    ]


def test_automata_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["a+|aa+|(a|aa)a*"]).transitions) == 3


@pytest.mark.parametrize(
    "pattern", ["^a", "a+?", "(?=a)", r"(a)\1", "(a", "a)", r"\ba"]
)
def test_rejects_unsupported_or_malformed_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_base_rules_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "APIKEY",
        "passwd",
        "ſecret",
        "=",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "AKIA",
        "Q7",
        "é😀",
        "\n",
    ]
    fragments += ["abc", "0123456789", "deadbeef" * 2, "token=", "x-y"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += [
        "a" * 100_000,
        "a" * 31,
        "a",
        "token=token: abcdefghij",
        "token" + " " * 5000 + "=12345678",
    ]
    actual = SecretScanner(BASE_RULES).scan([text.encode() for text in texts])
    assert [
        [(kind, start, end) for kind, start, _, end in spans] for spans in actual
    ] == list(map(by_regex, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_REGEXES)


def test_detects_additional_secret_kinds_with_value_offsets():
    text = f"é ghp_{'Z' * 36} xoxb-short db://me:made-up@host Secret = 'made-up-value' https://example.org:80/x"
    (spans,) = SecretScanner().scan([text.encode()])
    values = [(kind, text[value_start:end]) for kind, _, value_start, end in spans]
    assert values == [
        ("github", "ghp_" + "Z" * 36),
        ("url_password", "made-up@"),
        ("assign", "made-up-value"),
    ]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(None, EDGE_CASE_ROWS[3][1] + " é token=made-up-1")] * 2, []],
)
def test_handles_edge_case_and_empty_corpora(spark, rows):
    actual = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    spans = (
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in actual
    )
    assert sorted_rows(spans) == sorted_rows(
        (doc_id, by_regex(text)) for doc_id, text, *_ in rows
    )


def test_secret_scan_query(spark, given):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_scan(spark, str(given)).collect()
    }
    for doc_id, text in read_table_rows(given, "documents", "doc_id", "text"):
        spans = [":".join(map(str, span)) for span in by_regex(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_REGEXES
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))

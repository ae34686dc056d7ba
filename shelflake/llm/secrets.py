"""Credential detection using one combined automaton for all rules, in a single pass over the bytes.

The pass scans the text backwards, so it finds the positions where each rule's matches *start*. These are rare, and
a rule's own automaton is run forwards only from them to find the end of the longest match.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.automaton import SEPARATOR, compile_patterns
from shelflake.llm.corpus import (
    rows_to_batch,
    chunk_by_size,
    batches_to_rows,
    text_bytes,
    texts,
)

_CHUNK_BYTES = 4 << 20
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "value_start": pa.int64(),
        "end": pa.int64(),
    }
)
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class SecretRule(NamedTuple):
    """A rule matching ``context`` followed by ``value``. Values with fewer than ``shortest`` bytes are ignored.

    Unlike a counted repetition in the pattern, ``shortest`` adds no states to the automaton.
    """

    kind: str
    value: str
    shortest: int = 1
    context: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        8,
        """(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# The base rules plus the published formats of well-known credential types.
RULES = (
    *BASE_RULES,
    SecretRule("github", "gh[opsur]_[A-Za-z0-9]+|github_pat_[A-Za-z0-9_]+", 40),
    SecretRule("gitlab", "glpat-[A-Za-z0-9_-]+", 26),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule(
        "bearer", "[A-Za-z0-9+/_.=~-]+", 16, "(?i:authorization: *(?:bearer|basic) +)"
    ),
    SecretRule("url_password", r"[^\s:/@]+@", 4, r"://[A-Za-z0-9_.%-]+:"),
    SecretRule("private_key", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)


def _to_code_point_offsets(
    text: bytes, byte_offsets: list[list[int]]
) -> list[list[int]]:
    if text.isascii():
        return byte_offsets
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).tolist()


class SecretScanner:
    """Compiles secret rules into automata and scans texts for matches."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self.rules = rules
        self.combined = compile_patterns(patterns, anywhere=True, backwards=True)
        self._wholes = [compile_patterns([pattern]) for pattern in patterns]
        self._contexts = [compile_patterns([rule.context]) for rule in rules]

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield each rule's leftmost-longest, non-overlapping matches as (start, rule_index, value_start, end)."""
        states = self.combined.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero(self.combined.accepts.any(axis=1)[states])
        for rule_index, rule in enumerate(self.rules):
            starts = candidate_starts[
                self.combined.accepts[states[candidate_starts], rule_index]
            ]
            i = 0
            while i < len(starts):
                start = int(starts[i])
                end = self._wholes[rule_index].longest_match(data, start)
                value_start = self._contexts[rule_index].longest_match(data, start)
                if end - value_start >= rule.shortest:
                    yield start, rule_index, value_start, end
                i = max(starts.searchsorted(end), i + 1)

    def scan(self, documents: Sequence[bytes]) -> list[list[tuple[str, int, int, int]]]:
        """Return the spans in each UTF-8 text as (kind, start, value_start, end), with offsets in code points."""
        doc_starts = np.cumsum([0, *(len(text) + len(SEPARATOR) for text in documents)])
        spans_by_doc: list[list] = [[] for _ in documents]
        for start, rule_index, *value_bounds in sorted(
            self._matches(SEPARATOR.join(documents))
        ):
            doc_index = doc_starts.searchsorted(start, "right") - 1
            spans_by_doc[doc_index].append(
                (
                    self.rules[rule_index].kind,
                    [
                        int(offset - doc_starts[doc_index])
                        for offset in (start, *value_bounds)
                    ],
                )
            )
        for text, spans in zip(documents, spans_by_doc):
            if spans:
                kinds, byte_offsets = zip(*spans)
                spans[:] = [
                    (kind, *offsets)
                    for kind, offsets in zip(
                        kinds, _to_code_point_offsets(text, list(byte_offsets))
                    )
                ]
        return spans_by_doc


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return one row per input row: doc_id and spans, an array of (kind, start, value_start, end).

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then by rule order; spans from
    different rules may overlap. Null or empty text has no spans. Rows are scanned independently, regardless of
    doc_id, with no shuffle.
    """
    scanner = SecretScanner(rules)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_size(
            batches_to_rows(batches), lambda row: len(row[1]) + 64, _CHUNK_BYTES
        ):
            doc_ids, documents = zip(*rows)
            yield rows_to_batch(zip(doc_ids, scanner.scan(documents)), _FINDINGS_SCHEMA)

    return (
        texts(docs)
        .select("doc_id", text_bytes())
        .mapInArrow(scan_partition, from_arrow_schema(_FINDINGS_SCHEMA))
    )

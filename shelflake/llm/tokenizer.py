"""Tokenisation with a ``tokenizers`` vocabulary, caching token ids so that common words are encoded only once."""

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelflake.llm.corpus import chunk_by_size

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# The dtype of token ids stored in a binary column.
ID_TYPE = np.dtype("<u4")

_MAX_VOCABULARY_BYTES = 256 << 20
_CHUNK_BYTES = 2 << 20
_MAX_CACHED_PARTS = 340_000
_MAX_CACHED_PART_BYTES = 32
# UTF-8 Latin or Cyrillic letters with an optional leading space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(
    rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8\xD0\xD1][\x80-\xBF])++"
)


def _byte_alphabet() -> str:
    """Return the byte-level alphabet: visible characters map to themselves, other bytes to U+0100 onwards."""
    substitutes = map(chr, count(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Check that the tokenizer uses standard byte-level splitting and no special token could span two text parts."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"<[^\s.,]*>", token["content"]) and not token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def _find_token_boundaries(data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of ``text_boundaries`` plus the positions where a plain byte-level tokenizer always ends a token.

    These are before the last space and around the last line feed preceding a word, and between a letter and a full
    stop or comma. A byte that could start Unicode whitespace or a special token is not treated as starting a word.
    """
    current_byte, next_byte = data[:-1], data[1:]
    is_ambiguous = (
        (next_byte == ord("<")) | (next_byte == 0xC2) | (next_byte - 0xE1 < 3)
    )
    before_word = (next_byte > ord(" ")) & ~is_ambiguous & ~text_boundaries[1:-1]
    line_feed = before_word & (current_byte == ord("\n"))
    before_punctuation = ((current_byte | 0x20) - ord("a") < 26) & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    boundaries = text_boundaries.copy()
    boundaries[:-2] |= line_feed | before_word & (current_byte == ord(" "))
    boundaries[1:-1] |= line_feed | before_punctuation
    return boundaries


class _TokenIdCache(dict):
    """A cache of packed token ids keyed by text part, populated on a miss. Uses at most about 60 MB."""

    def __init__(self, tokenizer: Tokenizer, byte_level: bool):
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        self._alphabet = _byte_alphabet() if byte_level else None

    def __missing__(self, part: bytes) -> bytes:
        if self._alphabet and _PLAIN_WORD.fullmatch(part):
            ids = [
                token.id
                for token in self._merge(
                    part.decode("latin-1").translate(self._alphabet)
                )
            ]
        else:
            ids = self._encode(
                part.decode(errors="replace"), add_special_tokens=False
            ).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < _MAX_CACHED_PARTS and len(part) <= _MAX_CACHED_PART_BYTES:
            self[part] = packed
        return packed


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split at guaranteed token boundaries, and the ids of each distinct part are looked up once.
    If the tokenizer has no such boundaries, each text is encoded as a single part.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._ids = _TokenIdCache(tokenizer, self._can_cut)

    def encode(self, texts: Sequence[bytes], end_id: int) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, with ``end_id`` appended."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        text_boundaries = np.zeros(len(data) + 1, bool)
        text_boundaries[text_offsets] = True
        part_offsets = np.flatnonzero(
            _find_token_boundaries(data, text_boundaries)
            if self._can_cut
            else text_boundaries
        )
        parts = pa.Array.from_buffers(
            pa.large_binary(),
            len(part_offsets) - 1,
            [None, pa.py_buffer(part_offsets), pa.py_buffer(data)],
        )
        dict_encoded = parts.dictionary_encode()
        packed_ids = [
            self._ids[part]
            for part in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        _, offsets, values = (
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets, np.int64)[part_offsets.searchsorted(text_offsets)]
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(values, ID_TYPE)
        end_token = np.array([end_id], ID_TYPE)
        return [
            np.concatenate((ids[start:stop], end_token))
            for start, stop in pairwise(token_offsets)
        ]


class SharedEncoder:
    """An ``Encoder`` for use in Spark tasks. The vocabulary is broadcast, so executors do not need the file.

    ``path`` points to a ``tokenizers`` JSON file and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is too large to be a vocabulary.")
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text(encoding="utf-8")}
        )

    def get(self) -> Encoder:
        """Return this process's encoder. It is stored in the broadcast value, so later tasks reuse its cache."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    def encode(self, rows: Iterable[tuple], end_id: int) -> Iterator[tuple]:
        """Yield each row with its last field (UTF-8 text) replaced by token ids. Buffers a few megabytes at a time."""
        for chunk in chunk_by_size(rows, lambda row: len(row[-1]) + 64, _CHUNK_BYTES):
            encoded = self.get().encode([row[-1] for row in chunk], end_id)
            yield from ((*row[:-1], ids) for row, ids in zip(chunk, encoded))

"""Text features for the quality classifier. Each feature is binned, mapping a text to one *cell* of a fixed grid.

Most features are surface statistics. One is learnt: the fraction of byte trigrams that are *underrepresented*, meaning
far less frequent in trusted documents than in the corpus. It detects spam, gibberish and encoding errors in text
whose surface statistics look normal.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.corpus import batches_to_rows, text_bytes, texts

# Bin edges for each feature. The grid has 900,000 cells.
LEVEL_EDGES = {
    "words": (5, 20, 100, 1000),
    "symbols_per_byte": (0.01, 0.03, 0.06, 0.1, 0.2),
    "capitals_per_byte": (0.002, 0.15, 0.35),
    "digits_per_byte": (0.05, 0.2),
    "stops_per_word": (0.01, 0.03, 0.3, 0.6),
    "short_word_share": (0.03, 0.08, 0.15, 0.7),
    "stutter_share": (0.05, 0.2, 0.5),
    "repeated_triple_share": (0.05, 0.25, 0.45, 0.6),
    "shunned_share": (0.003, 0.01, 0.03, 0.1),
}
GRID_SHAPE = tuple(len(edges) + 1 for edges in LEVEL_EDGES.values())

_ORDINARY = (
    string.ascii_letters + string.digits + string.whitespace + """.,;:!?'"()-"""
).encode()
_NON_SYMBOL_BYTES = _ORDINARY + bytes(range(0x80, 0x100))
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)
# A trigram is underrepresented if its trusted document count is below this fraction of the expected count. Additive
# smoothing is applied to both counts so that trigrams that are merely rare are not flagged.
_UNDERREPRESENTED_THRESHOLD = 0.3
_PSEUDO_DOCUMENTS = 3


def _hash_trigrams(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    return (
        data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ) * _MULTIPLIER >> 32 - _BUCKET_BITS


def find_underrepresented_trigrams(
    docs: DataFrame, trusted: DataFrame, sample_size: int
) -> np.ndarray:
    """Return a boolean mask of the byte trigram hash buckets that are underrepresented in trusted documents.

    Compares all of ``docs`` with ``sample_size`` of the distinct doc_ids in ``trusted``, sampled by hash. The sample
    is broadcast to avoid shuffling the text. One row per bucket is collected to the driver, 262,145 at most.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Every document increments the extra last bucket, so it holds the document count.
        counts = np.zeros((2, _BUCKETS + 1), np.int64)
        for is_sampled, text in batches_to_rows(batches):
            counts[is_sampled][np.append(_hash_trigrams(text), _BUCKETS)] += 1
        nonzero = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "sampled": counts[1, nonzero],
                "corpus": counts[:, nonzero].sum(axis=0),
            }
        )

    sample = (
        trusted.orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
        .selectExpr("doc_id", "1 AS sampled")
    )
    flagged = (
        texts(docs)
        .join(F.broadcast(sample), "doc_id", "left")
        .select(F.zeroifnull("sampled"), text_bytes())
    )
    by_bucket = flagged.mapInArrow(
        count_doc_frequencies, "bucket long, sampled long, corpus long"
    ).groupBy("bucket")
    buckets, *totals = (
        column.to_numpy()
        for column in by_bucket.sum("sampled", "corpus").toArrow().columns
    )
    n_sampled, n_corpus = (
        np.bincount(buckets, total, _BUCKETS + 1) for total in totals
    )
    n_expected = n_corpus * n_sampled[-1] / max(n_corpus[-1], 1)
    return n_sampled + _PSEUDO_DOCUMENTS < _UNDERREPRESENTED_THRESHOLD * (
        n_expected + _PSEUDO_DOCUMENTS
    )


def _compute_cell_index(text: bytes, trigram_mask: np.ndarray) -> int:
    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    words = text.split()
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    features = {
        "words": len(words),
        "symbols_per_byte": len(text.translate(None, _NON_SYMBOL_BYTES)) / n_bytes,
        "capitals_per_byte": count_chars(string.ascii_uppercase) / n_bytes,
        "digits_per_byte": count_chars(string.digits) / n_bytes,
        "stops_per_word": count_chars(".!?") / n_words,
        "short_word_share": np.count_nonzero(word_lengths <= 3) / n_words,
        "stutter_share": sum(map(eq, words, words[1:])) / n_words,
        "repeated_triple_share": (
            max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:])))
        )
        / n_words,
        "shunned_share": np.count_nonzero(trigram_mask[_hash_trigrams(text)]) / n_bytes,
    }
    return np.ravel_multi_index(
        [bisect_right(edges, features[name]) for name, edges in LEVEL_EDGES.items()],
        GRID_SHAPE,
    )


def text_cell(trigram_mask: np.ndarray) -> Column:
    """Return the cell of a document's text as a flat index into a grid of shape ``GRID_SHAPE``."""

    @F.arrow_udf("int")
    def compute_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_compute_cell_index(text.as_py(), trigram_mask) for text in batch],
                pa.int32(),
            )

    return compute_cells(text_bytes())

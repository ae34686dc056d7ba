"""Shared helpers for corpus operators: word patterns, row keys and Arrow batch conversion."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.session import materialize_to_scratch

T = TypeVar("T")

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SIEVE_BITS = 20


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null doc_id."""
    return F.xxhash64(text_or_empty())


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only doc_id, text, text_hash and ``extra_cols``, avoiding name collisions with intermediate columns."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id,
        text_or_empty().alias("text"),
        text_hash().alias("text_hash"),
        *extra_cols,
    )


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which Python can split and hash without decoding."""
    return text_or_empty().cast("binary").alias("text")


def prefilter_by_doc_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose doc_id may be in ``lookup_df``, so that an exact join need not shuffle all the texts.

    With ``how="left_anti"``, return the remaining rows. Uses a blocked Bloom filter, broadcast as a table of at most
    ``2 ** 20`` blocks regardless of corpus size. The false positive rate is 1 in 200 with four million lookup
    doc_ids, and close to 100% with a hundred million.
    """
    block = f"xxhash64(doc_id) & {(1 << _SIEVE_BITS) - 1}"
    mask = " | ".join(
        f"shiftleft(1L, int(xxhash64(doc_id) >> {_SIEVE_BITS + 6 * n} & 63))"
        for n in range(4)
    )
    bloom_df = lookup_df.groupBy(F.expr(f"{block} AS block")).agg(
        F.expr(f"bit_or({mask}) AS bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"block = ({block}) AND (bits | {mask}) = bits"),
        how,
    )


def filter_kept_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``docs`` marked as kept in ``flags_df`` (doc_id, text_hash, kept).

    Only candidates for removal or deduplication are shuffled. All other rows bypass the shuffle.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    # A struct join key is null-safe, so rows with a null doc_id still match.
    keyed_df = docs.select(
        doc_id, F.struct(doc_id, text_hash().alias("text_hash")), F.struct("*")
    )
    keyed_df = keyed_df.toDF("doc_id", "key", "row")
    agg_df = flags_df.groupBy("doc_id", "text_hash").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    candidates_df = materialize_to_scratch(agg_df.filter("NOT kept OR rows > 1"))
    dropped_df = candidates_df.filter("NOT kept").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    dedup_df = (
        prefilter_by_doc_id(keyed_df, candidates_df)
        .dropDuplicates(["key"])
        .join(dropped_df, "key", "left_anti")
    )
    return (
        prefilter_by_doc_id(keyed_df, candidates_df, "left_anti")
        .select("row.*")
        .union(dedup_df.select("row.*"))
    )


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass the result to ``func``.

    The optimiser may inline a named column into an array function, which then re-evaluates it for every element.
    """
    return F.transform(F.array(expr), lambda value: func(value))[0]


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch, the inverse of ``batches_to_rows``. Requires at least one row."""
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield consecutive chunks, flushing each once its total size reaches ``target_size``. The last may be smaller."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk

"""Near-duplicate detection using banded min-max hash signatures, verified against full shingle sets.

Candidate pairs are never materialized as rows. The steps are:

1. Deduplicate documents with identical shingle sets.
2. Merge overlapping multi-member buckets into *neighbourhoods*. Every candidate pair falls within one, so a text is
   shuffled once per neighbourhood rather than once per band or per pair.
3. Compare each neighbourhood in a task that emits one edge per document. A large neighbourhood is partitioned into
   blocks, and its most representative member, the *anchor*, is replicated to each to connect large duplicate clusters.
4. Compare the unanchored members of a large neighbourhood (those not connected to the anchor) with the other blocks,
   two blocks per task. A shingle that occurs once in the neighbourhood cannot be in any intersection. This bounds the
   set size of a member's matches, so it is sent only to blocks that could contain one. This pruning loses no edges.
5. Compute connected components from the edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from shelflake.joins import with_measured_join_hint, join_group_aggregates
from shelflake.llm.corpus import (
    rows_to_batch,
    chunk_by_size,
    filter_kept_documents,
    batches_to_rows,
    prefilter_by_doc_id,
    text_bytes,
    texts,
)
from shelflake.llm.minmax_hash import MinMaxHash
from shelflake.operators.graph import connected_components
from shelflake.session import materialize_to_scratch

# Minimum weight of a text in bytes, so that a block's document count is bounded as well as its text size.
_LEAST_WEIGHT = 2048
_CHUNK_BYTES = 2 << 20
_ROW = ["doc_id", "text_hash"]
_MEMBER = {"neighbourhood": pa.int64(), "doc_id": pa.int64(), "text_hash": pa.int64()}
_SKETCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "weight": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)
_SHINGLES = pa.schema({**_MEMBER, "shingles": pa.list_(pa.int64())})
_COMPARED = pa.schema(
    {
        **_MEMBER,
        "n_shingles": pa.int64(),
        "root": pa.int64(),
        "anchored": pa.bool_(),
        "text": pa.binary(),
    }
)


def _row_weight(row: tuple) -> int:
    return max(len(row[-1]), _LEAST_WEIGHT)


def _block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64(*_ROW), n_blocks)


def _compute_sketches(documents: DataFrame, hashing: MinMaxHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_size(batches_to_rows(batches), _row_weight, _CHUNK_BYTES):
            shingle_sets = [hashing.shingles(text) for *_, text in rows]
            sketches = zip(rows, shingle_sets, hashing.buckets(shingle_sets))
            yield rows_to_batch(
                [
                    (
                        *row[:-1],
                        _row_weight(row),
                        len(shingles),
                        xxh3_128_digest(shingles),
                        keys,
                    )
                    for row, shingles, keys in sketches
                ],
                _SKETCHES,
            )

    return documents.mapInArrow(sketch_batches, from_arrow_schema(_SKETCHES))


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return (neighbourhood, doc_id, shared), where ``shared`` counts the document's buckets in the neighbourhood.

    A bucket's hub is its minimum doc_id. All buckets with the same hub are assigned to the minimum hub of any of
    their members.
    """
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("members")
    )
    hubs = with_measured_join_hint(
        materialize_to_scratch(hubs.where("members > 1").drop("members"))
    )
    edges = materialize_to_scratch(
        entries.join(hubs, "bucket")
        .groupBy("hub", "doc_id")
        .agg(F.count("*").alias("shared"))
    )
    min_hubs = edges.groupBy("doc_id").agg(F.min("hub").alias("home"))
    labels = (
        join_group_aggregates(edges, min_hubs, ["doc_id"])
        .groupBy("hub")
        .agg(F.min("home").alias("neighbourhood"))
    )
    return (
        join_group_aggregates(edges, labels, ["hub"])
        .groupBy("neighbourhood", "doc_id")
        .agg(F.sum("shared").alias("shared"))
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, replicating its anchor to every block."""
    plans = members.groupBy("neighbourhood").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks"),
        F.max(F.struct("shared", *_ROW)).alias("anchor"),
    )
    is_anchor = F.struct("shared", *_ROW) == F.col("anchor")
    block_id = _block("blocks")
    tiles = F.when(is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(block_id)
    )
    assigned = join_group_aggregates(members, plans, ["neighbourhood"]).withColumn(
        "tile", F.explode(tiles)
    )
    retain_text = (F.col("blocks") > 1) & (F.col("tile") == block_id)
    return assigned.select(
        *_MEMBER, "tile", is_anchor.alias("anchored"), retain_text.alias("needed_again")
    )


def _compare(tiles: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Label each row with its component's minimum doc_id within the tile, and flag components with an anchored row."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = [hashing.shingles(text) for text in tile["text"].to_pylist()]
        anchored = tile["anchored"].to_numpy()
        labels = hashing.components(
            shingle_sets, np.where(anchored, -1, np.arange(len(shingle_sets)))
        )
        _, first_indices, components = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = tile["doc_id"].take(first_indices[components])
        retained_texts = tile["text"].take(
            pa.array(
                np.arange(len(shingle_sets)), mask=~tile["needed_again"].to_numpy()
            )
        )
        result_cols = [
            [len(s) for s in shingle_sets],
            roots,
            np.isin(labels, labels[anchored][:1]),
            retained_texts,
        ]
        return pa.table(
            [*(tile[name] for name in _MEMBER), *result_cols], schema=_COMPARED
        )

    return tiles.groupBy("neighbourhood", "tile").applyInArrow(
        compare_tile, from_arrow_schema(_COMPARED)
    )


def _prune_candidates(members: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Keep members that share enough shingles with the rest of their neighbourhood to reach the similarity threshold.

    Adds ``largest_partner``, the size of the largest shingle set that the member could match.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_size(batches_to_rows(batches), _row_weight, _CHUNK_BYTES):
            yield rows_to_batch(
                [
                    (*member, hashing.shingles(text).view(np.int64))
                    for *member, text in rows
                ],
                _SHINGLES,
            )

    shingle_sets = members.select(*_MEMBER, "text").mapInArrow(
        extract_shingles, from_arrow_schema(_SHINGLES)
    )
    shingle_counts = (
        shingle_sets.select(*_MEMBER, F.explode("shingles").alias("shingle"))
        .groupBy("neighbourhood", "shingle")
        .agg(F.count("*").alias("uses"), *(F.min(name).alias(name) for name in _ROW))
    )
    singleton_counts = (
        shingle_counts.where("uses = 1")
        .groupBy(*_MEMBER)
        .agg(F.count("*").alias("private"))
    )
    numer, denom = hashing.threshold.as_integer_ratio()
    with_bounds = members.join(singleton_counts, list(_MEMBER), "left").selectExpr(
        "* EXCEPT (private)",
        f"{numer + denom} * (n_shingles - coalesce(private, 0)) div {numer} - n_shingles AS largest_partner",
    )
    return with_bounds.where(f"{denom} * largest_partner >= {numer} * n_shingles")


def _build_cross_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each member with every block that could contain a match. Pairs of anchored blocks are skipped."""
    weight = F.greatest(F.length("text"), F.lit(_LEAST_WEIGHT))
    keys = ["neighbourhood", "anchored"]
    plans = members.groupBy(keys).agg(
        F.ceil(F.sum(weight) / block_bytes).alias("blocks")
    )
    assigned = join_group_aggregates(members, plans, keys).withColumn(
        "own", F.struct("anchored", _block("blocks").alias("number"))
    )
    block_bounds = assigned.groupBy("neighbourhood", F.col("own").alias("partner")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    return (
        join_group_aggregates(assigned, block_bounds, ["neighbourhood"])
        .where(
            "NOT (anchored AND partner.anchored) AND smallest <= largest_partner AND n_shingles <= largest_wanted"
        )
        .withColumn("tile", F.expr("string(sort_array(array(own, partner)))"))
        .select(
            *_MEMBER, "tile", "anchored", F.lit(False).alias("needed_again"), "text"
        )
    )


def _to_edges(compared: DataFrame) -> DataFrame:
    return compared.where("root != doc_id").selectExpr(
        "doc_id AS node", "root AS parent"
    )


def _find_verified_edges(
    documents: DataFrame, sketches: DataFrame, hashing: MinMaxHash, block_bytes: int
) -> DataFrame:
    members = materialize_to_scratch(
        _build_neighbourhoods(sketches).join(sketches.select(*_ROW, "weight"), "doc_id")
    )
    blocks = prefilter_by_doc_id(documents, members).join(
        _assign_blocks(members, block_bytes), _ROW
    )
    compared = materialize_to_scratch(_compare(blocks, hashing))
    multi_block_docs = compared.where("text IS NOT NULL")
    if multi_block_docs.where("NOT anchored").isEmpty():
        return _to_edges(compared)
    tiles = _build_cross_block_tiles(
        materialize_to_scratch(_prune_candidates(multi_block_docs, hashing)),
        block_bytes,
    )
    return _to_edges(compared).union(_to_edges(_compare(tiles, hashing)))


def find_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash(), block_bytes: int = 2 << 20
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    Words are split on ASCII whitespace, with A to Z lowercased. Returns one row per input row: doc_id, n_shingles,
    component_id (the component's minimum doc_id), kept (whether that is the row's own doc_id) and text_hash.

    Documents with no words or a null doc_id match nothing and are kept; a null doc_id gives a null component_id.
    Rows with the same doc_id share a component. ``block_bytes`` controls task size and does not affect the result.
    """
    documents = texts(docs).select(*_ROW, text_bytes())
    sketches = materialize_to_scratch(_compute_sketches(documents, hashing))
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first_doc = F.min_by(F.struct(*_ROW, "weight", "buckets"), F.struct(*_ROW)).alias(
        "first"
    )
    digest_groups = eligible.groupBy("set_digest").agg(
        first_doc, F.count("*").alias("copies")
    )
    deduped = materialize_to_scratch(
        digest_groups.select("set_digest", "copies", "first.*")
    )
    canonical_ids = deduped.where("copies > 1").selectExpr(
        "set_digest", "doc_id AS root"
    )
    exact_edges = _to_edges(eligible.join(canonical_ids, "set_digest"))
    roots = connected_components(
        exact_edges.union(
            _find_verified_edges(documents, deduped, hashing, block_bytes)
        )
    )
    return sketches.join(roots, F.col("doc_id") == F.col("node"), "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, doc_id) AS component_id",
        "parent IS NULL AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns unchanged. Duplicate rows appear once."""
    return filter_kept_documents(docs, find_near_duplicates(docs, hashing))

"""Cost-balanced packing of tokenised documents into training sequences.

With per-document attention masking, a sequence of one long document takes longer to process than one of many short
documents, and a training step waits for its slowest sequence. Sequences are therefore packed by cost as well as length.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.corpus import (
    rows_to_batch,
    chunk_by_size,
    batches_to_rows,
    text_bytes,
    texts,
)
from shelflake.llm.tokenizer import ID_TYPE, SharedEncoder
from shelflake.session import task_slots

# Fixed per-document overhead, so that empty documents also count towards a pool's size.
_DOCUMENT_OVERHEAD = 64
# Bounds the data sorted by each task and the work recomputed if its executor is lost.
_POOLS_PER_TASK = 128
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "cost": pa.float64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``hidden_size`` is the hidden dimension of the model to be trained. ``shortest_cut`` is the smallest gap that a
    document will be split to fill, so it also bounds the padding per sequence. Documents are packed in independent
    pools of about ``pool_bytes`` of text, each of which can waste up to one additional sequence.
    """

    sequence_length: int = 2048
    hidden_size: int = 2048
    shortest_cut: int = 16
    pool_bytes: int = 4 << 20

    def cost(self, n_tokens: int) -> float:
        """Return a piece's compute cost relative to one token's matmul cost: ``(24 n d^2 + 4 n^2 d) / (24 d^2)``."""
        return n_tokens + n_tokens * n_tokens / (6 * self.hidden_size)


class Piece(NamedTuple):
    """A contiguous token span of the document at index ``document``."""

    document: int
    start: int
    length: int


def pack_balanced_sequences(
    lengths: Sequence[int], config: PackingConfig = PackingConfig()
) -> list[list[Piece]]:
    """Pack documents of the given lengths, longest first, each into the lowest-cost sequence with enough space.

    Each document first fills as many whole sequences as it can. Further sequences are allocated only as needed for
    the remaining tokens. A piece that fits nowhere is split to fill the largest gap, or starts a new sequence if
    every gap is smaller than ``shortest_cut``.
    """
    capacity = config.sequence_length
    sequences = [
        [Piece(doc_index, start, capacity)]
        for doc_index, length in enumerate(lengths)
        for start in range(0, length - capacity + 1, capacity)
    ]
    pending = [
        (-tail, doc_index, size - tail)
        for doc_index, size in enumerate(lengths)
        if (tail := size % capacity)
    ]
    heapq.heapify(pending)
    remaining_tokens = sum(length % capacity for length in lengths)
    # Piece lengths never increase, so a sequence without enough space stays in ``by_space`` until a piece fits.
    by_cost: list[tuple[float, int, int]] = []
    by_space: list[tuple[int, float, int]] = []
    while pending:
        length = -pending[0][0]
        while by_space and -by_space[0][0] >= length:
            neg_space, cost, seq_index = heapq.heappop(by_space)
            heapq.heappush(by_cost, (cost, seq_index, -neg_space))
        while by_cost and by_cost[0][2] < length:
            cost, seq_index, space = heapq.heappop(by_cost)
            heapq.heappush(by_space, (-space, cost, seq_index))
        if by_cost:
            _, doc_index, start = heapq.heappop(pending)
            cost, seq_index, space = by_cost[0]
            heapq.heapreplace(
                by_cost, (cost + config.cost(length), seq_index, space - length)
            )
        elif by_space and (space := -by_space[0][0]) >= max(config.shortest_cut, 1):
            _, doc_index, start = pending[0]
            heapq.heapreplace(pending, (space - length, doc_index, start + space))
            length, seq_index = space, heapq.heappop(by_space)[2]
        else:
            by_cost = [
                (0.0, len(sequences) + i, capacity)
                for i in range(-(-remaining_tokens // capacity))
            ]
            sequences.extend([] for _ in by_cost)
            continue
        sequences[seq_index].append(Piece(doc_index, start, length))
        remaining_tokens -= length
    return [pieces for pieces in sequences if pieces]


def _pack_pool(
    documents: Iterable[tuple], sequence_ids: Iterator[int], config: PackingConfig
) -> Iterator[tuple]:
    """Yield the packed pieces of one pool. A pool heavily skewed by duplicate rows is packed in chunks."""
    for chunk in chunk_by_size(
        documents, lambda row: len(row[-1]) + _DOCUMENT_OVERHEAD, 2 * config.pool_bytes
    ):
        for pieces, sequence_id in zip(
            pack_balanced_sequences([len(ids) for _, ids in chunk], config),
            sequence_ids,
        ):
            offset = 0
            for doc_index, start, length in pieces:
                doc_id, ids = chunk[doc_index]
                data = ids[start : start + length].tobytes()
                yield doc_id, start, length, len(ids), sequence_id, offset, config.cost(
                    length
                ), data
                offset += length


def pack_documents(
    docs: DataFrame,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and assign every token to exactly one sequence.

    Returns one row per piece: doc_id, start (in the document), length, doc_tokens, sequence_id, offset (in the
    sequence), cost and ids (binary, little-endian unsigned 32-bit). Sequence ids are unique but not consecutive.

    Each row is a separate document, including duplicates and rows with a null doc_id. Null or empty text is encoded
    as just ``end_id``. Ties in length are broken by doc_id. A single shuffle hash-partitions the texts into pools,
    which also mixes the sources. The result depends only on the input rows, not on their partitioning.
    """
    encoder = SharedEncoder(docs.sparkSession, vocabulary)
    documents = texts(docs)
    total_bytes = (
        documents.select(
            F.sum(F.octet_length("text").cast("long") + _DOCUMENT_OVERHEAD)
        ).first()[0]
        or 0
    )
    n_pools = total_bytes // config.pool_bytes + 1

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            encoded = encoder.encode((row[1:] for row in rows), end_id)
            pieces = _pack_pool(encoded, count(pool_id, n_pools), config)
            for chunk in chunk_by_size(
                pieces, lambda piece: len(piece[-1]) + _DOCUMENT_OVERHEAD, 4 << 20
            ):
                yield rows_to_batch(chunk, _PIECES_SCHEMA)

    pooled = documents.select(
        F.pmod(F.xxhash64("doc_id", "text_hash"), n_pools).alias("pool"),
        "doc_id",
        text_bytes(),
    )
    n_partitions = max(
        min(n_pools, task_slots(docs.sparkSession)), -(-n_pools // _POOLS_PER_TASK)
    )
    partitioned = pooled.repartitionById(
        n_partitions, (F.col("pool") % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_pools, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, lengths (per piece, for the attention mask), cost and ids.

    ``ids`` is padded to the sequence length, unless its length is a power of two and it can be batched as is.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        config.sequence_length
    )
    padded = F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
        "ids"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("lengths"),
        "cost",
        padded,
    )

"""Storage for a tokenised corpus as flat binary files that a training loop can memory-map.

A dataset is a folder of shards. Sorted by name, the shards hold the documents in ascending doc_id order.

- ``<shard>.ids`` holds the concatenated token ids: little-endian, 16 bits wide if they all fit, otherwise 32.
- ``<shard>.index`` holds a header and two Elias-Fano sequences, the document boundaries and the doc_ids. Together
  they take about two bytes per document, compared with sixteen uncompressed.
- ``manifest`` is a Parquet table of the shards. Spark commits it last, and only listed shards belong to the dataset.
"""

import io
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.corpus import rows_to_batch, batches_to_rows, text_bytes, texts
from shelflake.llm.elias_fano import EliasFano
from shelflake.llm.tokenizer import ID_TYPE, SharedEncoder
from shelflake.operators.ranking import running_total
from shelflake.sources.storage import Folder, open_folder

_MAGIC = b"TOKEF001"
# Header fields: magic, bytes per token id, number of null doc_ids, and the base that stored doc_ids are relative to.
_HEADER = "<8sBIq"
_SHARD_DOCUMENTS = 1 << 20
_READ_TOKENS = 1 << 20
_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class Shard:
    """Random access to the documents of one shard. Only the encoded index is held in memory."""

    def __init__(self, folder: Folder, name: str):
        self._folder, self._name = folder, name
        index = io.BytesIO(b"".join(folder.chunks(f"{name}.index")))
        header = index.read(struct.calcsize(_HEADER))
        magic, self._width, self._unnamed, self._first_doc_id = struct.unpack(
            _HEADER, header
        )
        if magic != _MAGIC:
            raise ValueError(f"{name}.index in {folder.uri} is not a token index.")
        self.boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)
        if folder.size(f"{name}.ids") != self.boundaries[len(self)] * self._width:
            raise ValueError(
                f"{name}.ids in {folder.uri} does not have the size that its index gives."
            )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def documents(
        self, start: int, stop: int
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield (doc_id, token offset in the shard, token ids) for the documents at positions ``[start, stop)``."""
        offsets = self.boundaries.between(start, stop + 1).tolist()
        base_offset = offsets[0]
        n_tokens = offsets[-1] - offsets[0]
        data = b"".join(
            self._folder.chunks(
                f"{self._name}.ids", base_offset * self._width, n_tokens * self._width
            )
        )
        ids = np.frombuffer(data, f"<u{self._width}").astype(ID_TYPE)
        relative_doc_ids = self._doc_ids.between(
            max(start - self._unnamed, 0), max(stop - self._unnamed, 0)
        ).tolist()
        doc_ids = [None] * (stop - start - len(relative_doc_ids)) + [
            self._first_doc_id + delta for delta in relative_doc_ids
        ]
        for doc_id, begin, end in zip(doc_ids, offsets, offsets[1:]):
            yield doc_id, begin, ids[begin - base_offset : end - base_offset]

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with this doc_id, or None if not found."""
        pos = self._unnamed + bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        return next(
            (
                ids
                for found_id, _, ids in self.documents(pos, min(pos + 1, len(self)))
                if found_id == doc_id
            ),
            None,
        )


def _write_shard(
    folder: Folder,
    name: str,
    documents: Iterable[tuple],
    bytes_per_id: int,
    shard_tokens: int,
) -> tuple:
    """Consume and write documents until the shard is full, then return its manifest row."""
    boundaries, doc_ids = [0], []
    with folder.create(f"{name}.ids") as file:
        for doc_id, ids in documents:
            file.write(ids.astype(f"<u{bytes_per_id}").tobytes())
            boundaries.append(boundaries[-1] + len(ids))
            if doc_id is not None:
                doc_ids.append(doc_id)
            if boundaries[-1] >= shard_tokens or len(boundaries) > _SHARD_DOCUMENTS:
                break
    n_documents = len(boundaries) - 1
    first_doc_id = min(doc_ids, default=None)
    with folder.create(f"{name}.index") as file:
        file.write(
            struct.pack(
                _HEADER,
                _MAGIC,
                bytes_per_id,
                n_documents - len(doc_ids),
                first_doc_id or 0,
            )
        )
        file.write(EliasFano.encode(boundaries).to_bytes())
        file.write(
            EliasFano.encode([doc_id - first_doc_id for doc_id in doc_ids]).to_bytes()
        )
    return name, n_documents, boundaries[-1], first_doc_id, max(doc_ids, default=None)


def write_token_files(
    docs: DataFrame,
    location: str,
    end_id: int,
    vocabulary_path: str | None = None,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenise the documents, append ``end_id`` to each, and write them to a folder with no existing dataset.

    Null or empty text is encoded as just ``end_id``. Every row is written: null doc_ids come first, and rows with
    the same doc_id are ordered by text hash. A document never spans shards, regardless of its length.

    A single shuffle range-partitions by doc_id and text hash, so rows are spread across tasks even if every doc_id
    is null. Writes are idempotent and atomic: a retried task writes the same bytes under the same names, and a file
    is visible only once complete, so no cleanup is needed after executor loss.
    """
    folder = open_folder(docs.sparkSession, location)
    encoder = SharedEncoder(docs.sparkSession, vocabulary_path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_per_id = 2 if max(encoder.get().largest_id, end_id) < 1 << 16 else 4
        documents = encoder.encode(batches_to_rows(batches), end_id)
        for shard_number, first_doc in enumerate(documents):
            name = f"{TaskContext.get().partitionId():08d}-{shard_number:06d}"
            yield rows_to_batch(
                [
                    _write_shard(
                        folder,
                        name,
                        chain([first_doc], documents),
                        bytes_per_id,
                        shard_tokens,
                    )
                ],
                _MANIFEST_SCHEMA,
            )

    sorted_docs = (
        texts(docs)
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash", "text")
    )
    shards = sorted_docs.select("doc_id", text_bytes()).mapInArrow(
        write_shards, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    shards.write.parquet(f"{folder.uri}/manifest")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read every document in a dataset as doc_id, start (its global token offset), n_tokens and ids.

    ``ids`` is binary (little-endian unsigned 32-bit integers) and includes the end id. A task reads about one shard.
    """
    folder = open_folder(spark, location)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard_offset in batches_to_rows(batches):
            shard, start = Shard(folder, name), 0
            while start < len(shard):
                stop = bisect_left(
                    shard.boundaries,
                    shard.boundaries[start] + _READ_TOKENS,
                    start,
                    len(shard),
                )
                documents = shard.documents(start, stop)
                yield rows_to_batch(
                    [
                        (doc_id, shard_offset + offset, len(ids), ids.tobytes())
                        for doc_id, offset, ids in documents
                    ],
                    _DOCUMENTS_SCHEMA,
                )
                start = stop

    manifest = spark.read.parquet(f"{folder.uri}/manifest")
    shards = running_total(manifest, [], ["shard"], "n_tokens").select(
        "shard", "total_before"
    )
    partitioned_shards = shards.repartitionByRange(max(manifest.count(), 1), "shard")
    return partitioned_shards.mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )

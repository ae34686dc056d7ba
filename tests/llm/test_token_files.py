"""Encoder parity tests against the tokenizers library, and round-trip tests for token files."""

import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from shelflake.llm import queries
from shelflake.llm.elias_fano import EliasFano
from shelflake.llm.token_files import Shard, read_token_files, write_token_files
from shelflake.llm.tokenizer import Encoder
from shelflake.session import settings as session_settings
from shelflake.sources.storage import open_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
    encoding="utf-8"
)
LIBRARY = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
EDGE_CASE_FRAGMENTS = [
    *"aZ7.,'s!é😀 \n\t\r\x1c\x85\xa0 　\x00",
    "  ",
    "\n\n",
    "'ll",
    "...",
    "<|endoftext|>",
    " the",
]
EDGE_CASE_TEXTS = strategies.lists(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14
).map("".join)


def reference_token_ids(text, end_id):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids + [end_id]


def spark_hash(text):
    return int.from_bytes(xxh64_digest((text or "").encode(), seed=42), signed=True)


@settings(max_examples=3000, deadline=None, database=None)
@for_all(strategies.lists(EDGE_CASE_TEXTS | strategies.text(), max_size=4))
def test_chunked_encoding_matches_whole_text_encoding(texts):
    encoded = ENCODER.encode([text.encode() for text in texts], 7)
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(text, 7) for text in texts
    ]


def test_encodes_unicode_next_to_letters_and_whitespace():
    texts = [
        f"a\n\n{char}b  {char}c{char}. d{char}'s"
        for char in map(chr, [*range(0x3100), 0xFEFF, 0x1F600])
    ]
    encoded = ENCODER.encode([text.encode() for text in texts], 7)
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(text, 7) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode(prose(1, 50), add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json).encode([prose(1, 50).encode()], 0)[0].tolist() == [
        *expected,
        0,
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 255, 256, 257, 1500])
@pytest.mark.parametrize("largest", [0, 5, 100_000, 2**64 - 1])
def test_elias_fano_round_trip(count, largest):
    values = np.sort(
        np.random.default_rng(count).integers(
            largest, size=count, dtype=np.uint64, endpoint=True
        )
    )
    restored = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    assert list(restored) == restored.between(0, count).tolist() == values.tolist()
    assert (
        restored.between(count // 3, count // 2).tolist()
        == values[count // 3 : count // 2].tolist()
    )


def test_elias_fano_has_near_optimal_size_and_rejects_unsorted_input():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    assert (
        len(EliasFano.encode(offsets).to_bytes()) * 8 / len(offsets)
        < np.log2(1000) + 2.2
    )
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path, end_id):
    rows = EDGE_CASE_ROWS + [(n, prose(n, n % 30), "a") for n in range(700, 100, -1)]
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path),
        end_id,
        shard_tokens=3000,
    )
    ordered_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], spark_hash(row[1]))
    )
    ids = [reference_token_ids(text, end_id) for _, text, _ in ordered_rows]
    expected = list(
        zip(
            (row[0] for row in ordered_rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    token_bytes = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("*.ids")))
    assert np.frombuffer(token_bytes, "<u4" if end_id else "<u2").tolist() == [
        token for doc_tokens in ids for token in doc_tokens
    ]


def test_document_lookup_overwrite_protection_and_corruption_detection(spark, tmp_path):
    docs_df = documents(spark, [(n * 3, prose(n, 9)) for n in range(600)])
    write_token_files(docs_df, str(tmp_path), 0)
    folder = open_folder(spark, str(tmp_path))
    files = sorted(tmp_path.glob("*.ids"))
    shards = [Shard(folder, file.stem) for file in files]
    assert [
        ids.tolist() for shard in shards if (ids := shard.find(900)) is not None
    ] == [reference_token_ids(prose(300, 9), 0)]
    assert all(
        shard.find(missing_id) is None
        for shard in shards
        for missing_id in (-1, 901, 10_000)
    )
    with pytest.raises(AnalysisException):
        write_token_files(docs_df, str(tmp_path), 0)
    files[0].write_bytes(b"")
    with pytest.raises(ValueError):
        Shard(folder, files[0].stem)


def test_null_doc_ids_do_not_skew_writes_or_reads(spark, tmp_path):
    docs_df = documents(
        spark, [(None, f"The same opening. {prose(n, 9)}") for n in range(800)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs_df, str(tmp_path), 0)
    docs_per_shard = [
        shard.n_documents
        for shard in spark.read.parquet(str(tmp_path / "manifest")).collect()
    ]
    assert sum(docs_per_shard) == 800 and max(docs_per_shard) < 200
    partition_counts_df = (
        read_token_files(spark, str(tmp_path))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert sorted(count for _, count in partition_counts_df.collect()) == sorted(
        docs_per_shard
    )


def test_empty_corpus(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_files_query(spark, given):
    expected, offset = [], 0
    for doc_id, text in sorted(read_table_rows(given, "documents", "doc_id", "text")):
        ids = np.array(reference_token_ids(text, 0), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted_rows(queries.token_files(spark, str(given)).collect()) == sorted_rows(
        expected
    )

"""Tests for listing, scanning, hashing and landing files."""

import gzip
import os

import pyarrow.parquet as pq
import pytest

from shelflake.operators.landing import classify_file_sizes
from shelflake.plans import raw_parquet
from shelflake.plans.landing import land_bronze
from shelflake.plans.raw_parquet import (
    csv_to_parquet,
    describe_converted,
    json_to_parquet,
    read_layout,
)
from shelflake.queries.snapshot import Snapshot
from shelflake.session import settings
from shelflake.sources import files
from shelflake.sources.csv import CsvFolder, csv_scan
from shelflake.sources.jsonl import parse_objects
from shelflake.sources.storage import open_folder
from tests.builders import SimulatedCrash, put_files, stopped_at
from tests.compare import assert_rows, collect_rows


def test_listing_includes_data_files_and_skips_checksum_and_temp_files(spark, tmp_path):
    data_files = {"top": "", "a/b/c/d/e f+": "x" * 1_000_000, "a/_b": "x" * 1_000_001}
    root = put_files(tmp_path, {**data_files, "a/.b.crc": "x", "a/.1._COPYING_": "x"})
    assert_rows(
        classify_file_sizes(files.bronze_manifest(spark, root)),
        [
            ("top", 0, "small"),
            ("a/b/c/d/e f+", 1_000_000, "small"),
            ("a/_b", 1_000_001, "large"),
        ],
    )
    assert (
        files.bronze_manifest(spark, f"file://{root}/")
        .filter("size_bytes = 0")
        .first()
        .uri
        == f"file:{root}/top"
    )


@pytest.mark.parametrize("as_batch", [False, True])
def test_folder_and_table_sources_return_same_rows(spark, odd, as_batch):
    snapshot = Snapshot(spark, odd)
    root = snapshot.restore_files()
    batch_df = (
        files.add_fingerprints(open_folder(spark, root), files.list_files(spark, root))
        if as_batch
        else None
    )
    folder_source = CsvFolder(spark, root, batch_df)
    table_source = snapshot.bronze()
    assert_rows(csv_scan(folder_source), csv_scan(table_source))
    assert_rows(
        folder_source.lines(folder_source.files), table_source.lines(table_source.files)
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    root = put_files(
        tmp_path, {"big": "a,b\n" + "".join(f'{n},"x, ""y"""\n' for n in range(5000))}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        rows = collect_rows(
            csv_scan(CsvFolder(spark, root)).selectExpr(
                "fields", "spark_partition_id()"
            )
        )
    assert_rows(
        [fields for fields, _ in rows], [(str(n), 'x, "y"') for n in range(5000)]
    )
    assert len({partition_id for _, partition_id in rows}) > 10


def test_reads_compressed_files(spark, tmp_path):
    root = put_files(tmp_path, {"a.csv.gz": gzip.compress(b"h\n1\n")})
    assert_rows(csv_scan(CsvFolder(spark, root)), [("a.csv.gz", ["h"], ["1"])])


def test_json_parsing_preserves_number_formatting(spark):
    cases = {
        '{"a": 70.50, "b": 1E3, "c": "x\\": 1.10,", "d": -0}': {
            "a": "70.50",
            "b": "1E3",
            "c": 'x": 1.10,',
            "d": "-0",
        },
        **dict.fromkeys(
            ['{"a": 01}', "{1: 2}", '{"a": 1', '{"a": 1}}', "5", '{"a": 1},null]']
        ),
    }
    assert (
        dict(
            parse_objects(
                spark.createDataFrame([(line,) for line in cases], "line string")
            ).collect()
        )
        == cases
    )


def test_fingerprints_cover_every_block_in_order(spark, tmp_path):
    contents = {
        "a": "aaaabbbbc",
        "copy": "aaaabbbbc",
        "tail": "aaaabbbbd",
        "swap": "bbbbaaaac",
        "empty": "",
    }
    root = put_files(tmp_path, contents)
    hashed_df = files.add_fingerprints(
        open_folder(spark, root), files.list_files(spark, root), block_bytes=4
    )
    fingerprints = dict(hashed_df.select("object_key", "fingerprint").collect())
    assert fingerprints["a"] == fingerprints["copy"]
    assert len(set(fingerprints.values())) == 4


def test_interrupted_write_preserves_existing_file(spark, tmp_path):
    root = put_files(tmp_path, {"a/b": "old"})
    with pytest.raises(SimulatedCrash), open_folder(spark, root).create("a/b") as file:
        file.write(b"half")
        raise SimulatedCrash
    assert_rows(files.list_files(spark, root).drop("modified_ns"), [("a/b", 3)])


def test_landing_preserves_bytes_and_reports_invalid_names(spark, tmp_path, namespace):
    raw_bytes = b"\xff\xfe not UTF-8\r\n"
    misnamed_files = dict.fromkeys(["a_2024.csv", "x_.._...csv", "notes.txt"], "")
    deliveries = {
        "a_may_2024.csv": raw_bytes,
        "1@5/a_may_2024.csv": "older",
        **misnamed_files,
    }
    landing_dir = put_files(tmp_path / "in", deliveries)
    bronze_dir = tmp_path / "store" / "bronze"
    report_table = f"{namespace}.landing"

    assert_rows(
        land_bronze(spark, landing_dir, str(bronze_dir), report_table),
        [("2024/may/a", None, "created")],
    )
    assert [path for path in bronze_dir.parent.rglob("*") if path.is_file()] == [
        bronze_dir / "2024/may/a"
    ]
    assert (bronze_dir / "2024/may/a").read_bytes() == raw_bytes
    rejections_df = spark.table(f"{report_table}_rejections").select(
        "file_name", "reason"
    )
    assert_rows(
        rejections_df, [("a_2024.csv", "bad_name"), ("x_.._...csv", "unsafe_key")]
    )

    os.utime(bronze_dir / "2024/may/a", (1, 1))
    assert_rows(
        land_bronze(spark, landing_dir, str(bronze_dir), report_table),
        [("2024/may/a", None, "replaced")],
    )
    assert (bronze_dir / "2024/may/a").stat().st_mtime == 1


def test_landing_rerun_reads_only_new_or_missing_files(spark, tmp_path, namespace):
    initial_files = {
        "2026-01-05/a_may_2024.csv": "aaa",
        "2026-01-05/7@5/b_may_2024.csv": "bbb",
    }
    landing_dir = put_files(tmp_path / "in", initial_files)
    bronze_dir = tmp_path / "bronze"
    land_bronze(spark, landing_dir, str(bronze_dir), f"{namespace}.landing")
    # Corrupt the file but keep its size and mtime: if the rerun read it, the corruption would reach bronze.
    landed_file = tmp_path / "in" / "2026-01-05/a_may_2024.csv"
    original_timestamps = landed_file.stat().st_atime_ns, landed_file.stat().st_mtime_ns
    landed_file.write_text("???")
    os.utime(landed_file, ns=original_timestamps)
    (bronze_dir / "2024/may/b").unlink()
    put_files(tmp_path / "in", {"2026-01-12/c_may_2024.csv": "ccc"})
    land_bronze(spark, landing_dir, str(bronze_dir), f"{namespace}.landing")
    assert [(bronze_dir / "2024/may" / sender).read_text() for sender in "abc"] == [
        "aaa",
        "bbb",
        "ccc",
    ]


def test_interrupted_conversion_preserves_previous_output(spark, tmp_path, table):
    exports_dir = put_files(
        tmp_path / "json",
        {"a": '{"x": 1.50, "": true}\n{"x": ""}\n{"x\n{"x\n', "b": '{"y": "я"}'},
    )
    with stopped_at(raw_parquet, "_write_layout", raw_parquet._write_layout):
        json_to_parquet(spark, exports_dir, table)
    assert not spark.catalog.tableExists(table)
    json_to_parquet(spark, exports_dir, table)
    with stopped_at(raw_parquet, "_write_layout", raw_parquet._write_layout):
        json_to_parquet(spark, put_files(tmp_path / "later", {"c": '{"z": 1}'}), table)
    expected = [("a", "x", 2, 2, 1, 4), ("a", "", 2, 2, 1, 4), ("b", "y", 1, 0, 1, 1)]
    assert_rows(raw_parquet.describe_converted_json(spark, table), expected)


def test_raw_parquet_preserves_headers_and_is_overwritten_on_rerun(
    spark, tmp_path, table
):
    initial_files = {
        "a": 'Сеть ,"Себест., руб"\nБ, 1\n',
        "b": 'Сеть ,"Себест., руб"\nВ,\n',
        "c": "Вкус,вкус,\nx,y,z\n",
    }
    csv_to_parquet(spark, put_files(tmp_path / "first", initial_files), table)
    layouts = {
        tuple(headers): layout
        for layout, headers in spark.table(f"{table}_layouts").collect()
    }
    shared_layout_df = read_layout(spark, table, layouts["Сеть ", "Себест., руб"])
    assert shared_layout_df.columns == ["object_key", "Сеть ", "Себест., руб"]
    assert_rows(shared_layout_df, [("a", "Б", " 1"), ("b", "В", None)])
    assert read_layout(spark, table, layouts["Вкус", "вкус", "_c2"]).columns == [
        "object_key",
        "Вкус0",
        "вкус1",
        "_c2",
    ]

    csv_to_parquet(spark, put_files(tmp_path / "second", {"d": "x\nяя\n"}), table)
    assert_rows(describe_converted(spark, table), [("d", 0, "x", 1, 1, 2)])
    (parquet_path,) = (tmp_path / "the lake" / "sales").rglob("*.parquet")
    assert pq.ParquetFile(parquet_path).read().to_pylist() == [
        {"object_key": "d", "x": "яя"}
    ]

"""Tests that incremental jobs leave unaffected data untouched and recover from interruptions."""

import os
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.types import StructType
from shelflake.operators.normalize import LoadRules, match_headers, silver_rows
from shelflake.plans import corrections, incremental
from shelflake.plans.corrections import build_monthly_mart, merge_corrected_files
from shelflake.plans.incremental import incremental_load, load_status
from shelflake.plans.maintenance import compact_silver, dedupe_silver, partition_files
from shelflake.plans.master_data import product_catalog_upsert
from shelflake.plans.silver import NoInputError, create_silver_table
from shelflake.schema import HEADER_ALIASES, PARTITION_COLUMNS, SILVER_SCHEMA
from shelflake.session import settings
from shelflake.sources import partitions, tables
from shelflake.sources.catalog import table_scan
from shelflake.sources.csv import CsvFolder
from shelflake.sources.tables import materialize_table, partitioned_append
from tests.builders import (
    data_files,
    make_csv_export,
    put_files,
    sale,
    sales_frame,
    stopped_at,
    stopped_while_swapping,
)
from tests.compare import assert_rows, collect_rows


def rebuild_silver(spark, bronze_dir, rules=LoadRules()):
    source = CsvFolder(spark, bronze_dir)
    return silver_rows(source, match_headers(source.files, rules), rules)


@pytest.mark.parametrize("batch_size", [2, 1000])
def test_incremental_load_matches_full_rebuild(
    spark, tmp_path, table, monkeypatch, batch_size
):
    monkeypatch.setattr(incremental, "FILES_PER_BATCH", batch_size)
    monkeypatch.setattr(partitions, "PARTITIONS_PER_BATCH", batch_size - 1)
    files = {
        name: make_csv_export("2024-01-01,A,1", "2024-02-01,B,2")
        for name in ("changed", "touched", "removed", "broken")
    }
    root = tmp_path / "bronze"
    bronze_dir = put_files(root, files)
    assert incremental_load(spark, bronze_dir, table) == 4

    (root / "removed").unlink()
    put_files(
        root,
        {"changed": make_csv_export("2024-03-01,A,9"), "touched": files["touched"]},
    )
    put_files(root, {"broken": "what\n1\n", "new": ""})
    assert incremental_load(spark, bronze_dir, table) == 4
    assert_rows(table_scan(spark, table), rebuild_silver(spark, bronze_dir))
    assert_rows(
        load_status(spark, table).select("source_file", "last_run", "row_count"),
        [("changed", 2, 1), ("touched", 1, 2), ("broken", 2, 0), ("new", 2, 0)],
    )
    assert_rows(
        incremental.run_changes(spark, table, 2).select("source_file", "change"),
        [
            ("changed", "changed"),
            ("touched", "unchanged"),
            ("broken", "changed"),
            ("new", "new"),
            ("removed",) * 2,
        ],
    )
    assert_rows(
        spark.table(f"{table}_ledger_rejections"),
        [("broken", "what", "unknown_header", 2)],
    )

    files_before = data_files(spark, table) | data_files(spark, f"{table}_ledger")
    assert incremental_load(spark, bronze_dir, table) == 0
    with pytest.raises(NoInputError):
        incremental_load(spark, str(tmp_path / "mistyped"), table)
    assert (
        data_files(spark, table) | data_files(spark, f"{table}_ledger") == files_before
    )


def test_verify_detects_content_change_with_same_size_and_mtime(spark, tmp_path, table):
    for revenue in (1, 2):
        bronze_dir = put_files(
            tmp_path / "bronze", {"a": make_csv_export(f"2024-01-01,A,{revenue}")}
        )
        os.utime(f"{bronze_dir}/a", (1, 1))
        assert incremental_load(spark, bronze_dir, table, verify=True) == 1
    assert_rows(spark.table(table).select("sales_rub"), [(2.0,)])


def test_dedupe_recovers_from_interruption_and_skips_clean_partitions(spark, table):
    distinct_rows = [sale(), sale(id="1"), sale(retail_chain="clean")]
    materialize_table(
        sales_frame(spark, [*distinct_rows, sale(), sale()]), table, PARTITION_COLUMNS
    )
    clean_files = {
        path for path in data_files(spark, table) if "=clean" in unquote(path)
    }
    with stopped_while_swapping(table):
        dedupe_silver(spark, table)
    assert spark.table(table).count() == 1
    dedupe_silver(spark, table)
    assert_rows(table_scan(spark, table), sales_frame(spark, distinct_rows))
    assert clean_files and clean_files <= data_files(spark, table)


def test_compaction_merges_small_files_and_splits_a_large_partition(spark, table):
    rows = [sale(retail_chain="large", id=os.urandom(200).hex()) for _ in range(600)]
    rows += [sale(retail_chain=None)] * 60 + [sale(retail_chain="single")]
    create_silver_table(spark, table)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 20}):
        partitioned_append(sales_frame(spark, rows), table)
    already_compact_files = {
        path for path in data_files(spark, table) if "single" in path
    }

    file_counts = {
        row.retail_chain: row[-2:]
        for row in compact_silver(spark, table, 100_000).collect()
    }
    assert file_counts[None] == (3, 1) and file_counts["single"] == (1, 1)
    assert file_counts["large"][0] == 30 and 2 <= file_counts["large"][1] <= 4
    assert_rows(table_scan(spark, table), sales_frame(spark, rows))

    compacted_files = data_files(spark, table)
    compact_silver(spark, table, 100_000)
    assert already_compact_files <= compacted_files == data_files(spark, table)

    with stopped_while_swapping(table):
        compact_silver(spark, table)
    compact_silver(spark, table)
    assert {row.files for row in partition_files(spark, table).collect()} == {1}
    assert_rows(table_scan(spark, table), sales_frame(spark, rows))


def test_upsert_recovers_from_interruption_without_duplicate_inserts(spark, table):
    schema = "product_id long, uni_product_name string, category string, category_2 string, brand string"
    schema += ", grammage string, flavor string"
    catalog_df = spark.createDataFrame(
        [(7, "old", "kept", None, "x", None, None)], schema
    )
    materialize_table(catalog_df, table)
    sales_df = sales_frame(
        spark, [sale(uni_product_name="old", brand="y"), sale(uni_product_name="new")]
    )
    with stopped_while_swapping(table):
        product_catalog_upsert(sales_df, table)
    assert (
        collect_rows(product_catalog_upsert(sales_df, table).select("action"))
        == [("unchanged",)] * 2
    )
    assert_rows(
        spark.table(table),
        [(7, "old", "kept", None, "y", None, None), (8, "new", *[None] * 5)],
    )


def test_append_does_not_commit_stale_task_output_from_interrupted_append(
    spark, tmp_path, table
):
    materialize_table(spark.range(1, numPartitions=1), table)
    (data_file,) = (tmp_path / "the lake" / "sales").glob("*.parquet")
    put_files(
        data_file.parent,
        {"_temporary/0/task_1_0001_m_000000/part-left.parquet": data_file.read_bytes()},
    )
    partitioned_append(spark.range(1, 2), table)
    assert_rows(spark.table(table), [(0,), (1,)])


def test_orphan_files_from_interrupted_append_do_not_create_duplicates(
    spark, tmp_path, table
):
    def write_without_registering(df, name, overwrite=None):
        df.write.parquet(
            str(tmp_path / "the lake" / "sales"), "append", list(PARTITION_COLUMNS)
        )

    create_silver_table(spark, table)
    sales_df = sales_frame(spark, [sale()])
    correction = corrections.Correction(sales_df.select("source_file"), sales_df)
    with stopped_at(tables, "_insert", write_without_registering):
        corrections.apply_correction(correction, table)
    corrections.apply_correction(correction, table)
    assert_rows(table_scan(spark, table), sales_df)


def test_rejected_file_is_retried_once_rules_accept_its_new_column(
    spark, tmp_path, table
):
    bronze_dir = put_files(
        tmp_path / "bronze", {"old": "Retail\nA\n", "new": "Retail,Скидка\nA,5\n"}
    )
    assert incremental_load(spark, bronze_dir, table) == 2
    schema = StructType(list(SILVER_SCHEMA)).add("discount", "double")
    rules = LoadRules({**HEADER_ALIASES, "Скидка": "discount"}, schema=schema)
    assert incremental_load(spark, bronze_dir, table, rules) == 1
    assert_rows(
        spark.table(table).select("source_file", "discount"),
        [("old", None), ("new", 5.0)],
    )


def test_rule_changes_reload_only_affected_files(spark, tmp_path, table):
    bronze_dir = put_files(
        tmp_path / "bronze",
        {"comma": make_csv_export(',A,"1,5"'), "unknown": "Марка\nx\n"},
    )
    assert incremental_load(spark, bronze_dir, table) == 2
    os.utime(f"{bronze_dir}/unknown", (1, 1))
    assert incremental_load(spark, bronze_dir, table) == 0
    for column, lenient, expected_reloads in [
        ("brand", False, 1),
        ("flavor", False, 1),
        ("flavor", True, 2),
    ]:
        rules = LoadRules({**HEADER_ALIASES, "Марка": column}, lenient=lenient)
        assert incremental_load(spark, bronze_dir, table, rules) == expected_reloads
        assert_rows(table_scan(spark, table), rebuild_silver(spark, bronze_dir, rules))


def test_deleting_all_files_empties_table_and_restored_file_is_reloaded(
    spark, tmp_path, table
):
    for _ in range(2):
        bronze_dir = put_files(
            tmp_path / "bronze", {"a": make_csv_export("2024-01-01,A,1")}
        )
        assert (
            incremental_load(spark, bronze_dir, table)
            == spark.table(table).count()
            == 1
        )
        Path(bronze_dir, "a").unlink()
        assert incremental_load(spark, bronze_dir, table) == 1
        assert spark.sql(f"SHOW PARTITIONS {table}").isEmpty()


def test_indexed_correction_prunes_partitions_and_detects_external_writes(
    spark, tmp_path, table
):
    def correct_sale(**overrides):
        corrected_df = sales_frame(spark, [sale(**overrides)])
        corrections.apply_indexed_correction(
            corrections.Correction(corrected_df.select("source_file"), corrected_df),
            table,
        )

    create_silver_table(spark, table)
    correct_sale(source_file="far", retail_chain="far")
    correct_sale(month=1)
    # Corrupt the data file so that any scan of the unrelated partition fails.
    (unrelated_file,) = (tmp_path / "the lake" / "sales" / "retail_chain=far").rglob(
        "*.parquet"
    )
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(b"?" * len(original_bytes))
    correct_sale(month=2)
    unrelated_file.write_bytes(original_bytes)

    partitioned_append(sales_frame(spark, [sale(month=9)]), table)
    correct_sale(month=3)
    assert_rows(
        spark.table(table).select("retail_chain", "month"), [("far", 1), ("A", 3)]
    )

"""Scalability tests for shuffle volume and task sizing, which limit the table size a job can handle."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from unittest import mock

import pytest

from shelflake import joins, session
from shelflake.models import recommendations
from shelflake.operators.normalize import (
    fill_missing_columns,
    match_headers,
    silver_rows,
)
from shelflake.operators.repeats import count_distinct_rows
from shelflake.plans import corrections, maintenance, silver, vault, warehouse
from shelflake.schema import PARTITION_COLUMNS
from shelflake.session import settings
from shelflake.sources.catalog import table_scan
from shelflake.sources.csv import CsvFolder
from shelflake.sources.files import write_files
from shelflake.sources.tables import materialize_table, partitioned_append
from tests.builders import make_csv_export, put_files, sale, sales_frame
from tests.compare import assert_rows
from tests.test_plans import final_plan

ROW_COUNT = 3000
# A quarter of the bytes written by one full shuffle of ``generate_large_sales``.
MAX_SHUFFLE_BYTES = ROW_COUNT * 1024 // 4


def generate_large_sales(spark, row_count=ROW_COUNT):
    """Generate synthetic sales across two months and 100 files, with 1 KB of poorly compressible text per row."""
    payload_expr = "array_join(transform(sequence(1, 8), part -> sha2(concat(id, ':', part), 512)), '') AS product_name"
    key_exprs = (
        "'A' AS retail_chain",
        "2024 AS year",
        "int(id % 2 + 1) AS month",
        "concat('f', id % 100) AS source_file",
    )
    return fill_missing_columns(
        spark.range(row_count, numPartitions=2).selectExpr(payload_expr, *key_exprs)
    )


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    """Run a job and return the total size in bytes of the shuffle files it leaves on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    total_bytes = 0
    job()
    for path in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Lower the target task size so that a few thousand rows behave like many millions."""
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(session, "TASK_BYTES", 1024)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}):
        yield


def max_rows_per_file(df) -> int:
    return df.groupBy("_metadata.file_path").count().selectExpr("max(count)").first()[0]


def test_dedupe_does_not_shuffle_unique_rows(spark, table):
    materialize_table(
        generate_large_sales(spark).union(generate_large_sales(spark, 10)),
        table,
        PARTITION_COLUMNS,
    )
    assert (
        measure_shuffle_bytes(spark, lambda: maintenance.dedupe_silver(spark, table))
        < MAX_SHUFFLE_BYTES
    )
    assert_rows(table_scan(spark, table), generate_large_sales(spark))


def test_duplicate_counts_are_exact_with_hash_collisions_and_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITS", 0)
    # The hash function skips nulls, so the first two rows collide.
    edge_cases = [
        ("x", None, 1.0),
        (None, "x", 1.0),
        ("z", "z", 0.0),
        ("z", "z", -0.0),
        *[(None, None, None)] * 3,
    ]
    df = spark.createDataFrame(
        edge_cases + [(str(n % 150), "", 2.0) for n in range(200)],
        "a string, b string, c double",
    )
    assert_rows(
        count_distinct_rows(df),
        df.groupBy(df.columns).count().withColumnRenamed("count", "copies"),
    )


def test_conform_sales_shuffles_only_on_write(spark, table):
    materialize_table(
        generate_large_sales(spark).union(generate_large_sales(spark, 10)), table
    )
    products_df = spark.createDataFrame(
        [],
        "product_id long, uni_product_name string, category string, category_2 string",
    )
    materialize_table(products_df, f"{table}_products")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: warehouse.conform_sales(
            spark, table, f"{table}_products", f"{table}_clean"
        ),
    )
    assert shuffle_bytes < ROW_COUNT * 1024 * 1.5
    assert_rows(
        table_scan(spark, f"{table}_clean"),
        generate_large_sales(spark).selectExpr("*", "0 AS changed_count"),
    )


def test_csv_lines_are_not_shuffled_when_only_file_layouts_fit_broadcast_threshold(
    spark, tmp_path
):
    files = {
        f"f{n}": f"Sales RUB,Retail\n{n},A\n" if n % 2 else f"Retail,Sales RUB\nA,{n}\n"
        for n in range(200)
    }
    source = CsvFolder(spark, put_files(tmp_path, {**files, "rejected": "what\n1\n"}))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        silver_df = silver_rows(source, match_headers(source.files)).select(
            "source_file", "retail_chain", "sales_rub"
        )
        assert "Exchange hashpartitioning" not in final_plan(silver_df)
    assert_rows(silver_df, [(f"f{n}", "A", float(n)) for n in range(200)])


def test_data_vault_load_scales_task_count_with_input_size(
    spark, namespace, tiny_tasks
):
    satellite_df = vault.data_vault_load(generate_large_sales(spark), namespace)[
        "sat_sale"
    ]
    assert satellite_df.count() == ROW_COUNT
    assert max_rows_per_file(satellite_df) < 200


def test_recommendations_scale_partition_count_without_changing_results(
    spark, monkeypatch
):
    pairs = [
        (outlet, item) for outlet in range(20) for item in range(outlet, outlet + 8)
    ]
    sales_df = sales_frame(
        spark,
        [
            sale(trade_point=str(outlet), uni_product_name=str(item))
            for outlet, item in pairs
        ],
    )
    expected_df = recommendations.assortment_recommendations(sales_df)
    partition_counts = []

    def materialize_spy(df):
        materialized_df = session.materialize(df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(session, "TASK_ROWS", 64)
    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    assert_rows(recommendations.assortment_recommendations(sales_df), expected_df)
    assert max(partition_counts) >= 40


def test_lines_are_validated_in_small_tasks_when_broadcast_is_disabled(
    spark, tmp_path, table, tiny_tasks, monkeypatch
):
    files = {
        f"f{n}": make_csv_export(*(f"2024-01-01,A,{n}.{line}" for line in range(10)))
        for n in range(ROW_COUNT // 10)
    }
    max_row_counts = []
    monkeypatch.setattr(
        session.Staged,
        "discard",
        lambda staged: max_row_counts.append(max_rows_per_file(staged.rows)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        silver.quarantine_load(spark, put_files(tmp_path / "bronze", files), table)
    assert spark.table(table).count() == ROW_COUNT
    assert max(max_row_counts) < 200


@pytest.mark.parametrize("broadcast_limit", ["64m", -1])
def test_correction_does_not_shuffle_unchanged_rows(spark, table, broadcast_limit):
    materialize_table(generate_large_sales(spark), table, PARTITION_COLUMNS)
    corrected_df = sales_frame(spark, [sale(source_file="f1"), sale(source_file="f2")])
    correction = corrections.Correction(
        corrected_df.select("source_file"), corrected_df
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: corrections.apply_correction(correction, table)
            )
            < MAX_SHUFFLE_BYTES
        )
    assert_rows(
        table_scan(spark, table),
        generate_large_sales(spark)
        .filter("source_file NOT IN ('f1', 'f2')")
        .union(corrected_df),
    )


def test_delete_file_rows_is_exact_with_saturated_bloom_filter(
    spark, table, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITS", 0)
    retained_rows = [sale(source_file="kept")] * 2 + [sale(source_file=None)]
    table_df = materialize_table(
        sales_frame(spark, [*retained_rows, sale(source_file="7")]),
        table,
        PARTITION_COLUMNS,
    )
    corrections.delete_file_rows(
        spark.range(500).selectExpr("string(id) AS source_file"), table, table_df
    )
    assert_rows(table_scan(spark, table), sales_frame(spark, retained_rows))


def test_write_files_avoids_sort_from_round_robin_repartition(spark, tmp_path):
    objects_df = session.materialize_to_scratch(
        spark.range(50).selectExpr("string(id) AS object_key", "hex(id) AS content")
    )
    plans = []
    original_save = type(objects_df.write).save

    def save_spy(writer, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, **options)

    with mock.patch.object(type(objects_df.write), "save", save_spy):
        write_files(objects_df, str(tmp_path))
    assert plans and not any("RoundRobinPartitioning" in plan for plan in plans)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        str(n): f"{n:X}" for n in range(50)
    }


def test_compaction_does_not_shuffle_rows(spark, table):
    materialize_table(generate_large_sales(spark), table, PARTITION_COLUMNS)
    partitioned_append(generate_large_sales(spark, 10), table)
    assert (
        measure_shuffle_bytes(spark, lambda: maintenance.compact_silver(spark, table))
        < MAX_SHUFFLE_BYTES
    )
    assert_rows(
        maintenance.partition_files(spark, table).select("month", "files"),
        [(1, 1), (2, 1)],
    )
    assert_rows(
        table_scan(spark, table),
        generate_large_sales(spark).union(generate_large_sales(spark, 10)),
    )


def test_compaction_batches_small_partitions_into_tasks_and_plans(
    spark, table, monkeypatch
):
    chains = (None, "it's 24/7", "Ёж ", "007")
    months = (None, *range(1, 10))
    sales_df = sales_frame(
        spark,
        [sale(retail_chain=chain, month=month) for chain in chains for month in months],
    )
    materialize_table(sales_df, table, PARTITION_COLUMNS)
    partitioned_append(sales_df, table)
    (max_partition_bytes,) = (
        maintenance.partition_files(spark, table).selectExpr("max(bytes)").first()
    )
    max_row_counts = []
    monkeypatch.setattr(maintenance, "TASK_BYTES", 4 * max_partition_bytes)
    monkeypatch.setattr(maintenance, "_SCANS_PER_REWRITE", 6)
    monkeypatch.setattr(
        session.Staged,
        "discard",
        lambda staged: max_row_counts.append(max_rows_per_file(staged.rows)),
    )
    assert_rows(
        maintenance.compact_silver(spark, table).select("files_before", "files_after"),
        [(2, 1)] * 40,
    )
    # Ten tasks run across two plans, and each task handles four partitions of two rows.
    assert max_row_counts == [8, 8]
    assert_rows(table_scan(spark, table), sales_df.union(sales_df))

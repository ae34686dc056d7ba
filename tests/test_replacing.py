"""Overwriting a table or its partitions never loses data, even with failures or concurrent writes."""

import threading
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelflake.plans.corrections import merge_corrected_files
from shelflake.plans.incremental import incremental_load
from shelflake.plans.maintenance import RowMismatchError, migrate_table_format
from shelflake.plans.raw_parquet import csv_to_parquet, json_to_parquet
from shelflake.plans.silver import (
    NoInputError,
    load_json,
    quarantine_load,
    refresh_silver,
)
from shelflake.schema import PARTITION_COLUMNS
from shelflake.session import iterate_until, scratch_root, settings, run_concurrently
from shelflake.sources import catalog
from shelflake.sources.tables import (
    materialize_table,
    overwrite_partitions,
    partitioned_append,
)
from tests.builders import (
    data_files,
    make_csv_export,
    put_files,
    sale,
    sales_frame,
    stopped_at_statement,
)
from tests.compare import assert_rows

EDGE_CASE_SALES = [
    sale(),
    sale(),
    sale(retail_chain="Б 24/7%", brand=" ё"),
    sale(retail_chain=None, year=None, id=""),
]


def test_partition_overwrite_is_isolated_from_other_threads(spark, table):
    def overwrite():
        try:
            for value in range(4):
                overwrite_partitions(
                    spark.sql(f"SELECT {value}L AS value, 0L AS part"), table
                )
        finally:
            done.set()

    def force_static_mode():
        while not done.wait(0.001):
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")

    done = threading.Event()
    df = spark.range(3).selectExpr("id + 10 AS value", "id AS part")
    for name in (table, f"{table}_other"):
        materialize_table(df, name, ["part"])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        run_concurrently(
            spark,
            [
                overwrite,
                force_static_mode,
                lambda: partitioned_append(df, f"{table}_other"),
            ],
        )
    assert_rows(spark.table(table), [(3, 0), (11, 1), (12, 2)])


def test_table_can_be_overwritten_by_self_referencing_query(spark, table):
    materialize_table(
        spark.range(5).selectExpr("id", "id % 2 AS part"), table, ["part"]
    )
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('team' = 'snacks')")
    with pytest.raises(PySparkException, match="on purpose"):
        materialize_table(
            spark.table(table).selectExpr("int(raise_error('on purpose')) AS other"),
            table,
        )
    assert_rows(
        materialize_table(spark.table(table).select("id"), table), spark.range(5)
    )
    assert catalog.table_properties(spark, table)["team"] == "snacks"
    assert_rows(catalog.show_tables(spark, table.partition(".")[0]), [("sales",)])


@pytest.mark.parametrize(
    "load", [refresh_silver, merge_corrected_files, incremental_load]
)
def test_oversized_partition_value_fails_load_and_preserves_rows(
    spark, tmp_path, table, load
):
    load(
        spark,
        put_files(tmp_path / "bronze", {"a": make_csv_export(f",{'я' * 121},1")}),
        table,
    )
    with pytest.raises(
        Exception, match="No folder can be named after the retail_chain я+ in a"
    ):
        load(
            spark,
            put_files(
                tmp_path / "bronze", {"a": make_csv_export(",A,2", f",{'я' * 130},3")}
            ),
            table,
        )
    assert_rows(spark.table(table).select("sales_rub"), [(1.0,)])


def test_oversized_partition_values_are_quarantined(spark, tmp_path, table):
    lines = [f"2024-01-01,{chain},1" for chain in ("A", "я" * 130, "/" * 81)]
    quarantine_load(
        spark, put_files(tmp_path / "bronze", {"a": make_csv_export(*lines)}), table
    )
    assert_rows(
        spark.table(f"{table}_quarantine"),
        [("a", line, "bad_chain") for line in lines[1:]],
    )
    assert spark.table(table).count() == 1


@pytest.mark.parametrize("job", [load_json, csv_to_parquet, json_to_parquet])
def test_missing_input_path_leaves_table_unchanged(spark, tmp_path, table, job):
    materialize_table(spark.range(5), table)
    with pytest.raises(NoInputError):
        job(spark, str(tmp_path / "mistyped"), table)
    assert spark.table(table).count() == 5


@pytest.mark.parametrize(
    "statement", [r"sales RENAME", r"new RENAME", "REPAIR", "DROP TABLE [^I]"]
)
def test_interrupted_format_migration_completes_on_retry(spark, table, statement):
    materialize_table(sales_frame(spark, EDGE_CASE_SALES), table, PARTITION_COLUMNS)
    with stopped_at_statement(spark, statement):
        migrate_table_format(spark, table, "orc")
    migrate_table_format(spark, table, "orc")
    assert_rows(catalog.table_scan(spark, table), sales_frame(spark, EDGE_CASE_SALES))
    assert catalog.partition_columns(spark, table) == list(PARTITION_COLUMNS)
    assert all(path.endswith(".orc") for path in data_files(spark, table))


def test_migration_to_current_unknown_or_lossy_format_leaves_table_unchanged(
    spark, table
):
    with settings(spark, {catalog.format_setting_key("spark_catalog"): "orc"}):
        materialize_table(sales_frame(spark, EDGE_CASE_SALES), table, PARTITION_COLUMNS)
    original_files = data_files(spark, table)
    migrate_table_format(spark, table, "ORC")
    with pytest.raises(Exception, match="no_such_format"):
        migrate_table_format(spark, table, "no_such_format")
    with pytest.raises(RowMismatchError):
        migrate_table_format(spark, table, "csv")
    assert data_files(spark, table) == original_files
    migrate_table_format(spark, table, "parquet")
    assert catalog.table_detail(spark, table, "Provider") == "parquet"
    assert_rows(catalog.table_scan(spark, table), sales_frame(spark, EDGE_CASE_SALES))


def test_iterate_until_cleans_up_intermediate_state(spark):
    scratch_dir = Path(scratch_root(spark).removeprefix("file:"))
    existing_steps = set(scratch_dir.glob("step-*"))
    final_df = iterate_until(
        spark.range(1),
        lambda df: df.selectExpr("id + 1 AS id"),
        lambda df: df.first().id == 3,
    )
    assert (
        final_df.first().id == 3
        and len(set(scratch_dir.glob("step-*")) - existing_steps) <= 1
    )

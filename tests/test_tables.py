"""Tests for catalog tables, the star schema, the Data Vault, the serving database, SQL entry points and sessions."""

import uuid
from collections import Counter
from datetime import date
from unittest import mock

import pytest

from shelflake.operators import sql
from shelflake.operators.quality import Unique, not_null, quality_report
from shelflake.plans import warehouse
from shelflake.plans.vault import current_state, data_vault_load
from shelflake.queries import marts as mart_queries
from shelflake.queries.snapshot import Snapshot
from shelflake.schema import DEFAULT_CHAIN
from shelflake.session import scratch_root, settings
from shelflake.sources import catalog, tables
from shelflake.sources.jdbc import Database, jdbc_replace, jdbc_scan
from shelflake.sources.lakehouse import lakehouse_catalog
from shelflake.sources.partitions import build_drop_partitions_sql, partition_batches
from shelflake.sources.tables import (
    materialize_table,
    partitioned_append,
    truncate_table,
)
from tests.builders import put_files, sale, sales_frame
from tests.compare import assert_rows, connect_duckdb, collect_rows


def test_columns_are_written_by_name_and_read_in_declared_order(spark, table):
    catalog.create_partitioned_table(
        spark, table, spark.sql("SELECT 'p' AS a, 1 AS b").schema, ["a"]
    )
    catalog.create_partitioned_table(
        spark, table, spark.sql("SELECT 1 AS other").schema
    )
    partitioned_append(spark.sql("SELECT 1 AS b, 'p' AS a"), table)
    assert collect_rows(catalog.table_scan(spark, table)) == [("p", 1)]
    assert_rows(
        catalog.describe_schema(spark, table),
        [(1, "a", "string", 1), (2, "b", "int", None)],
    )
    truncate_table(spark, table)
    assert spark.table(table).isEmpty()
    assert collect_rows(
        materialize_table(spark.sql("SELECT 2.5D AS other"), table)
    ) == [(2.5,)]


def test_lakehouse_catalog_is_listed_before_first_use(spark):
    conf = lakehouse_catalog(
        "lake", "http://catalog.invalid", endpoint="http://store.invalid"
    )
    assert (
        conf["spark.hadoop.fs.s3a.endpoint"]
        == conf["spark.sql.catalog.lake.s3.endpoint"]
    )
    session = spark.newSession()
    with settings(
        session, {key: value for key, value in conf.items() if ".catalog." in key}
    ):
        assert_rows(
            catalog.show_catalogs(session).select("catalog"),
            [("lake",), ("spark_catalog",)],
        )


def test_transactional_table_is_updated_without_staging(spark, table, monkeypatch):
    df = sales_frame(
        spark, [sale(), sale(), sale(retail_chain=None), sale(retail_chain="it's")]
    )
    materialize_table(df, table, ["retail_chain", "year"])
    monkeypatch.setattr(tables, "is_transactional", lambda *_: True)
    monkeypatch.setattr(tables, "Staged", None)
    tables.rewrite(
        tables.read_for_update(spark, table).filter("retail_chain = 'A'").distinct(),
        table,
    )
    assert spark.table(table).count() == 3

    # Parquet does not support the DELETE issued for transactional tables, so apply its predicate as a filter.
    (partitions,) = partition_batches(
        df.filter("retail_chain IS DISTINCT FROM 'A'").select("retail_chain", "year")
    )
    predicate = build_drop_partitions_sql(
        table, partitions, transactional=True
    ).removeprefix(f"DELETE FROM {table} WHERE ")
    assert_rows(
        spark.table(table).filter(predicate).select("retail_chain"),
        [(None,), ("it's",)],
    )


@pytest.mark.parametrize("connections", [1, 3, 50])
def test_partitioned_jdbc_read_returns_all_rows(spark, connections):
    database = Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=connections
    )
    rows = [
        (None, "ё "),
        (-5, None),
        (0, ""),
        (7, "x" * 50_000),
        (7, "y"),
        (10**12, "z"),
    ]
    for _ in range(2):
        jdbc_replace(
            spark.createDataFrame(rows, "id long, name string"), database, "stores"
        )
    assert_rows(jdbc_scan(spark, database, "stores", split_by="id"), rows)


def test_database_repr_omits_password():
    # Dummy credentials.
    assert "hunter2" not in repr(
        Database("jdbc:x://host?password=hunter2", "someone", "hunter2")
    )


def test_extracts_return_unmodified_source_rows(spark, snapshot):
    all_rows = Counter(connect_duckdb(snapshot).sql("FROM silver_sales").fetchall())
    chain_rows = Counter(
        {row: count for row, count in all_rows.items() if row[2] == DEFAULT_CHAIN}
    )
    staged_rows = Counter(collect_rows(mart_queries.stage_sales(spark, snapshot)))
    preview_rows = Counter(collect_rows(mart_queries.preview(spark, snapshot)))
    assert staged_rows <= chain_rows and staged_rows.total() == min(
        1000, chain_rows.total()
    )
    assert preview_rows <= all_rows and preview_rows.total() == 10


@pytest.mark.parametrize(
    "value", ["it's", "x' OR '1'='1", "\\", "\\'", "${spark.app.name}", "{a} :b ?"]
)
def test_sql_parameters_are_bound_as_literals(spark, value):
    sales = sales_frame(spark, [sale(), sale(retail_chain=value)])
    statement = "SELECT retail_chain, '{}' FROM sales WHERE retail_chain = :chain"
    assert collect_rows(
        sql.adhoc_sql(spark, statement, {"sales": sales}, {"chain": value})
    ) == [(value, "{}")]
    assert not spark.catalog.tableExists("sales")


def test_adhoc_sql_preserves_existing_temp_view(spark):
    spark.range(3).createOrReplaceTempView("mine")
    assert (
        sql.adhoc_sql(spark, "SELECT * FROM mine", {"mine": spark.range(1)}).count()
        == 1
    )
    assert spark.table("mine").count() == 3


def test_raw_lake_sql_exposes_all_csv_and_json_columns(spark, tmp_path):
    csv_files = {
        f"{n}": ",".join(f"h{n}.{i}" for i in range(100)) + "\n" + "x," * 100
        for n in range(6)
    }
    csv_root = put_files(
        tmp_path / "csv", {**csv_files, "own": "fields,fields_\n1,2\n"}
    )
    json_root = put_files(
        tmp_path / "json", {"own": '{"h5.99": 70.0, "file_format": true}\n{"cut'}
    )
    bronze_df = sql.raw_lake_sql(
        spark, {csv_root: "csv", json_root: "json"}, "SELECT * FROM bronze"
    )
    assert len(bronze_df.columns) == 4 + 600 + 3
    assert_rows(
        bronze_df.filter("object_key >= '5'").select(
            "file_format", "`h5.99`", "fields__", "fields_", "file_format_"
        ),
        [
            ("csv", "x", None, None, None),
            ("csv", None, "1", "2", None),
            ("json", "70.0", None, None, "true"),
        ],
    )


def test_raw_sql_headers_are_case_and_whitespace_sensitive(spark, tmp_path):
    root = put_files(tmp_path, {"a": "x,X,x.y \n1,2,3\n", "b": "X\n4\n"})
    result = sql.raw_sql(
        spark, root, "SELECT x AS a, X AS b, `x.y ` AS c, Brand FROM bronze"
    )
    assert_rows(result, [("1", "2", "3", None), (None, "4", None, None)])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_invalid_quality_check_does_not_block_other_checks(spark):
    report = quality_report(
        sales_frame(spark, [sale()] * 2),
        [not_null("nope"), not_null("id"), Unique(("year",))],
    )
    assert_rows(
        report,
        [("not_null", "nope", None), ("not_null", "id", 2), ("unique", "year", 1)],
    )


def test_detects_star_schema_integrity_violations(spark, namespace):
    warehouse.write_star(sales_frame(spark, [sale()]), namespace)
    truncate_table(spark, f"{namespace}.dim_date")
    partitioned_append(
        spark.table(f"{namespace}.dim_supplier"), f"{namespace}.dim_supplier"
    )
    with pytest.raises(warehouse.StarIntegrityError, match="dim_date.*dim_supplier"):
        warehouse.check_star(spark, namespace)


def test_data_vault_reconciles_with_silver_sales(spark, odd, namespace):
    sales = Snapshot(spark, odd).sales
    vault = data_vault_load(sales, namespace)
    joined = vault["sat_sale"].join(vault["link_sale"], "sale_key")
    for hub in ("product", "outlet", "supplier"):
        joined = joined.join(vault[f"hub_{hub}"], f"{hub}_key")
    statement = "SELECT supplier, trade_point, count(*), sum(sales_rub) FROM silver_sales GROUP BY ALL"
    assert_rows(
        joined.groupBy("supplier", "trade_point").sum("row_count", "total_sales_rub"),
        connect_duckdb(odd).sql(statement).fetchall(),
    )


def test_data_vault_keeps_history_and_appends_only_changes(spark, namespace):
    def load_vault(*cities):
        rows = [
            sale(trade_point="T", month=month, city=city)
            for month, city in enumerate(cities, 1)
        ]
        return data_vault_load(sales_frame(spark, rows), namespace)

    row_counts = {
        name: df.count() for name, df in load_vault("Тула", "Тула", "Орёл").items()
    }
    vault = load_vault("Тула", "Орёл", "Орёл")
    assert {name: df.count() for name, df in vault.items()} == {
        **row_counts,
        "sat_outlet": row_counts["sat_outlet"] + 2,
    }
    current = current_state(vault["sat_outlet"], ["outlet_key", "valid_from"]).select(
        "valid_from", "city"
    )
    assert_rows(current, [(date(2024, 1, 1), "Тула"), (date(2024, 2, 1), "Орёл")])


def test_cluster_session_requires_shared_scratch_directory():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(session)
    session.conf.get.return_value = "hdfs://lake/scratch/"
    assert scratch_root(session) == "hdfs://lake/scratch"

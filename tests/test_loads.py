"""Tests for the weekly refresh and full loads."""

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from shelflake.operators.normalize import LoadRules, fill_missing_columns
from shelflake.plans import weekly
from shelflake.plans.silver import (
    NoInputError,
    append_silver,
    load_json,
    quarantine_load,
    refresh_silver,
)
from shelflake.plans.weekly import weekly_refresh
from shelflake.schema import HEADER_ALIASES, LOCATION, PARTITION_COLUMNS, SILVER_SCHEMA
from shelflake.sources.catalog import partition_columns, show_tables, table_scan
from shelflake.sources.tables import materialize_table
from tests.builders import data_files, make_csv_export, put_files, sale, sales_frame
from tests.compare import assert_rows

# Synthetic exports with a late row, an invalid date, a decimal comma, swapped measures, a misspelled month and a return.
DELIVERIES = {
    "north_october_2024.csv": """,Период,Сеть ,Бренд,Граммовка,Вкус,"Продажи, шт","Продажи, руб","Себест., руб"
0,2024-10-01,Пятёрочка,Alpha,70,Сыр,10,1000.5,600
1,2024-11-01,Пятёрочка,Alpha,70,Сыр,5,499.5,300
2,01.10.2024,Пятёрочка,Beta,140,,"1,5",200,100
3,2024-10-01,Пятерочка,Alpha,70,Сыр,7,700,400
""",
    "south_ceptember_2024.csv": """,Сеть,Бренды,Вкусы,Граммовка,"Продажи, руб ","Продажи, шт ",Себест. Руб
0,Лавка,Alpha,Сыр,70,300,3,150
1,,Beta,Лук,140,n/a,2,80
""",
    "north_december_2024.csv": """\
,Сеть,Филиал ,Регион,Город ,Адрес,РЦ,ТТ,Бренд,Граммовка,Вкус,"Продажи, шт","Продажи, руб"
0,Пятёрочка,Центр,Тульская,Тула,"ул. Мира, 1",РЦ-1,T1,Alpha,70,Сыр,4,400
1,Пятёрочка,Центр,Тульская,Тула,"ул. Мира, 1",РЦ-1,T2,Alpha,70.0,Сыр,-1,-100
""",
}


def test_weekly_refresh_is_noop_without_csv_delivery(spark, tmp_path, namespace):
    folders = put_files(tmp_path / "in", {"a_may_2024.CSV": "x"}), put_files(
        tmp_path / "bronze", {"a": make_csv_export()}
    )
    assert weekly_refresh(spark, *folders, namespace) == {}
    assert show_tables(spark, namespace).isEmpty()


def test_refresh_reports_rejections_and_raises_on_empty_bronze(spark, tmp_path, table):
    bronze_dir = put_files(
        tmp_path / "bronze",
        {
            "good": make_csv_export(",A,1"),
            "b": "Город,brand,\n",
            "c": "Вкус,Вкусы\nx,y\n",
        },
    )
    refresh_silver(spark, bronze_dir, table)
    assert_rows(
        spark.table(f"{table}_rejections"),
        [("b", header, "unknown_header") for header in ("Город", "brand", "_c2")]
        + [("c", header, "duplicate_column") for header in ("Вкус", "Вкусы")],
    )
    with pytest.raises(NoInputError):
        refresh_silver(spark, str(tmp_path / "missing"), table)
    append_silver(spark, bronze_dir, table)
    assert_rows(spark.table(table).select("source_file"), [("good",), ("good",)])


def test_schema_aliases_and_months_can_be_extended(spark, tmp_path, table):
    schema = (
        StructType(list(SILVER_SCHEMA))
        .add("discount", "double")
        .add("shelves", "integer")
    )
    rules = LoadRules(
        {**HEADER_ALIASES, "Скидка": "discount", "Полки": "shelves"}, {"май": 5}, schema
    )
    refresh_silver(
        spark,
        put_files(tmp_path / "bronze", {"2024/май/a": "Полки,Скидка\n3,0.5\nx,y\n"}),
        table,
        rules,
    )
    assert table_scan(spark, table).columns == schema.names
    assert_rows(
        spark.table(table).select("month", "discount", "shelves"),
        [(5, 0.5, 3), (5, None, None)],
    )


def test_append_evolves_schema_only_from_accepted_files(spark, tmp_path, table):
    materialize_table(
        sales_frame(spark, [sale()]).drop(*LOCATION), table, PARTITION_COLUMNS
    )
    files_before = data_files(spark, table)
    bronze_dir = put_files(
        tmp_path / "bronze",
        {"a": "Регион,Sales RUB\nЮг,2\n", "b": "РЦ\n", "c": "Адрес,what\nx,y\n"},
    )
    assert append_silver(spark, bronze_dir, table) == ["region", "distribution_center"]
    assert_rows(
        spark.table(table).select("sales_rub", "region"), [(10.0, None), (2.0, "Юг")]
    )
    assert (
        files_before < data_files(spark, table)
        and "address" not in spark.table(table).columns
    )


def test_lenient_load_rejects_ambiguous_header(spark, tmp_path, table):
    rules = LoadRules(
        {"Name": "brand", "name ": "flavor", "Сеть": "retail_chain"}, lenient=True
    )
    refresh_silver(
        spark,
        put_files(tmp_path / "bronze", {"a": "Name\nx\n", "b": " СЕТЬ\nБ\n"}),
        table,
        rules,
    )
    assert_rows(spark.table(table).select("source_file", "retail_chain"), [("b", "Б")])


def test_quarantine_preserves_raw_lines(spark, tmp_path, table):
    invalid_lines = {
        "2024-01-01,A": "field_count",
        "2024-01-01,,1": "no_chain",
        "x,A,y": "no_month",
        '2024-01-01,A,"1,5"': "bad_number",
    }
    bronze_dir = put_files(
        tmp_path / "bronze",
        {"a": make_csv_export("2024-01-01,A,", *invalid_lines), "b": "what\n ever \n"},
    )
    for _ in range(2):
        quarantine_load(spark, bronze_dir, table)
    expected = [("a", line, reason) for line, reason in invalid_lines.items()] + [
        ("b", " ever ", "bad_header")
    ]
    assert_rows(spark.table(f"{table}_quarantine"), expected)
    assert spark.table(table).count() == 1


def test_every_malformed_json_line_is_quarantined(spark, tmp_path, table):
    json_dir = put_files(
        tmp_path / "json",
        {"a.json": '{"Retail": "A"}\n{"Ret\n\n{"Ret\n', "b.json": '{"x": 1}\n'},
    )
    load_json(spark, json_dir, table)
    assert_rows(
        spark.table(f"{table}_quarantine"), [("a.json", '{"Ret', "bad_json", 2)]
    )
    assert_rows(spark.table(f"{table}_rejections"), [("b.json", "x", "unknown_header")])


def test_fill_missing_columns_conforms_to_silver_schema(spark):
    result_df = fill_missing_columns(spark.sql("SELECT 'x' AS brand, 1 AS extra"))
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_SCHEMA
    ]


def test_default_aliases_match_supplied_alias_table(given):
    aliases = pd.read_parquet(given / "header_aliases.parquet")
    assert dict(zip(aliases.header, aliases.column_name)) == HEADER_ALIASES

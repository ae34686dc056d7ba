"""Tables derived from silver: staging, marts, cleaned sales, the star schema, and the serving database tables.

Every table is fully rebuilt from its source, so an interrupted job can be recovered by rerunning it.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions.sales import sum_columns
from shelflake.functions.text import sql_literal
from shelflake.operators import conform, gold, marts, star
from shelflake.schema import DEFAULT_CHAIN, PARTITION_COLUMNS
from shelflake.session import materialize, materialize_to_scratch
from shelflake.sources.catalog import listed, table_scan
from shelflake.sources.jdbc import (
    Database,
    jdbc_rename,
    jdbc_replace,
    jdbc_scan,
    jdbc_scan_by_hash,
)
from shelflake.sources.tables import materialize_table, materialize_tables

STAGING = "stg_sales"
PRODUCT_MART = "mart_1"
STORE_MART = "mart_2"
FACT = "fact_sales"
GOLD_TABLES = {
    "monthly_sales": gold.monthly_sales,
    "top_brands": gold.top_brands,
    "chain_comparison": gold.chain_comparison,
}

_STAR_KEYS = {
    **{dimension.table: [dimension.key] for dimension in star.DIMENSIONS},
    FACT: [dimension.key for dimension in star.DIMENSIONS],
}
_STAGING_SUFFIX = "_unpublished"


class StarIntegrityError(RuntimeError):
    """Raised when the stored star schema has a duplicate dimension key or an orphaned foreign key."""


def table_totals(tables: Mapping[str, DataFrame], *measures: str) -> DataFrame:
    """Return each table's name, row count and grand total per measure, whether raw or pre-aggregated."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        sum_exprs = [
            f"sum({'' if col in df.columns else 'total_'}{col}) AS total_{col}"
            for col in measures
        ]
        return df.selectExpr(
            f"{sql_literal(name)} AS table_name", "count(*) AS row_count", *sum_exprs
        )

    return reduce(
        DataFrame.union, (compute_totals(name, df) for name, df in tables.items())
    )


def refresh_marts(
    spark: SparkSession,
    source_table: str,
    namespace: str,
    chain: str = DEFAULT_CHAIN,
    limit: int | None = None,
) -> dict[str, DataFrame]:
    """Stage one chain, build both marts from the staged extract for consistency, and return all three tables."""
    extract = marts.stage_sales(table_scan(spark, source_table), chain, limit)
    staged = materialize_table(extract, f"{namespace}.{STAGING}")
    mart_tables = {
        PRODUCT_MART: marts.mart_product_sales(staged),
        STORE_MART: marts.mart_store_sales(staged),
    }
    return {STAGING: staged, **materialize_tables(spark, namespace, mart_tables)}


def read_marts(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Return the three tables written by ``refresh_marts``, or an empty dict if any of them is missing."""
    names = {
        name: f"{namespace}.{name}" for name in (STAGING, PRODUCT_MART, STORE_MART)
    }
    if not all(map(spark.catalog.tableExists, names.values())):
        return {}
    return {name: table_scan(spark, full_name) for name, full_name in names.items()}


def conform_sales(
    spark: SparkSession, source_table: str, products_table: str, target_table: str
) -> DataFrame:
    """Overwrite the cleaned sales table, partitioned like silver, and return it as stored. Silver is not modified."""
    cleaned = conform.conform_sales(
        table_scan(spark, source_table), table_scan(spark, products_table)
    )
    return listed(materialize_table(cleaned, target_table, PARTITION_COLUMNS))


def build_star_schema(
    spark: SparkSession, source_table: str, namespace: str
) -> DataFrame:
    """Rebuild the fact table and its four dimensions, validate them with ``check_star``, and return its report."""
    write_star(table_scan(spark, source_table), namespace)
    return check_star(spark, namespace)


def write_star(sales: DataFrame, namespace: str) -> None:
    """Overwrite the four dimension tables and the fact table."""
    dimensions = {
        dimension.table: build(sales) for dimension, build in star.DIMENSIONS.items()
    }
    materialize_tables(
        sales.sparkSession, namespace, {FACT: star.fact_sales(sales), **dimensions}
    )


def summarise_star(
    spark: SparkSession, namespace: str, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate row count, units and revenue from the stored star schema by the given dimension attributes."""
    dimensions = {
        dimension: spark.table(f"{namespace}.{dimension.table}")
        for dimension in star.DIMENSIONS
    }
    return star.star_summary(spark.table(f"{namespace}.{FACT}"), dimensions, group_by)


def _read_star(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    return {name: spark.table(f"{namespace}.{name}") for name in _STAR_KEYS}


def check_star(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each table's row count and revenue, raising on duplicate dimension keys or orphaned foreign keys."""
    return _check_keys(_read_star(spark, namespace))


def _check_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate key uniqueness and referential integrity, and return each table's row count and revenue.

    A dimension's revenue is the total of its matching fact rows. Matching uses a union and aggregation rather than
    a join, so skewed keys are partially aggregated before the shuffle.
    """
    fact = tables[FACT]

    def check_dimension(dimension: star.Dimension) -> DataFrame:
        return (
            fact.selectExpr(dimension.key, "0 AS members", "sales_rub")
            .union(tables[dimension.table].selectExpr(dimension.key, "1", "NULL"))
            .groupBy(dimension.key)
            .agg(*sum_columns("members", "sales_rub"))
            .selectExpr(
                f"'{dimension.table}' AS table_name",
                "count(*) AS row_count",
                "sum(sales_rub) AS total_sales_rub",
                "count_if(members != 1) AS bad_keys",
            )
        )

    report = materialize(reduce(DataFrame.union, map(check_dimension, star.DIMENSIONS)))
    if violations := dict(
        report.filter("bad_keys > 0").select("table_name", "bad_keys").collect()
    ):
        raise StarIntegrityError(f"Repeated or missing keys: {violations}")
    return table_totals({FACT: fact}, "sales_rub").union(report.drop("bad_keys"))


def _count_nulls_and_chars(name: str, df: DataFrame) -> DataFrame:
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in df.columns)
    string_columns = [
        column
        for column, dtype in df.dtypes
        if dtype == "string" and column not in _STAR_KEYS[name]
    ]
    char_count_expr = " + ".join(
        ["0L", *(f"ifnull(length({column}), 0)" for column in string_columns)]
    )
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"ifnull(sum({null_count_expr}), 0) AS null_count",
        f"ifnull(sum({char_count_expr}), 0) AS total_chars",
    )


def publish_star(
    spark: SparkSession, source_table: str, namespace: str, database: Database
) -> DataFrame:
    """Rebuild the star schema in the lake and replace it in the serving database.

    Uses write-audit-publish: all five tables are written under staging names, read back and validated before any
    is swapped in. Returns the row count, null count, character count and revenue of each published table.
    """

    def read_back(suffix: str) -> dict[str, DataFrame]:
        return {
            name: jdbc_scan_by_hash(spark, database, name + suffix, keys[0])
            for name, keys in _STAR_KEYS.items()
        }

    write_star(table_scan(spark, source_table), namespace)
    for name, df in _read_star(spark, namespace).items():
        key_types = ", ".join(f"{key} VARCHAR(32)" for key in _STAR_KEYS[name])
        jdbc_replace(df, database, name + _STAGING_SUFFIX, column_types=key_types)
    _check_keys(read_back(_STAGING_SUFFIX))
    jdbc_rename(spark, database, {name + _STAGING_SUFFIX: name for name in _STAR_KEYS})

    published = {name: materialize_to_scratch(df) for name, df in read_back("").items()}
    table_stats = reduce(
        DataFrame.union,
        (_count_nulls_and_chars(name, df) for name, df in published.items()),
    )
    report = _check_keys(published).join(table_stats, "table_name")
    return report.select(
        "table_name", "row_count", "null_count", "total_chars", "total_sales_rub"
    )


def publish_gold(
    spark: SparkSession, source_table: str, namespace: str, database: Database
) -> dict[str, DataFrame]:
    """Rebuild the gold tables in the lake, replace them in the serving database, and return the published tables.

    All three are materialized first, so dashboards only wait for the short copy step.
    """
    sales = table_scan(spark, source_table)
    tables = materialize_tables(
        spark, namespace, {name: build(sales) for name, build in GOLD_TABLES.items()}
    )
    for name, df in tables.items():
        jdbc_replace(df, database, name)
    return {name: jdbc_scan(spark, database, name) for name in tables}

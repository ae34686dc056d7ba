"""The staging extract and the marts built from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.sales import row_count, totals
from shelflake.schema import DEFAULT_CHAIN, PARTITION_COLUMNS

PRODUCT_GRAIN = ("brand", "grammage", "flavor")
STORE_GRAIN = ("branch", "region", "city", "address")
MONTHLY_GRAIN = (*PARTITION_COLUMNS, *PRODUCT_GRAIN)
# Measures produced by ``sales_summary``. They are additive, so summaries can be rolled up further.
SUMMARY_COLUMNS = ("row_count", "total_sales_units", "total_sales_rub")


def filter_chain(sales: DataFrame, chain: str = DEFAULT_CHAIN) -> DataFrame:
    """Filter sales to one chain by exact name. On the silver table, partition pruning skips other chains."""
    return sales.filter(F.col("retail_chain") == chain)


def stage_sales(
    sales: DataFrame, chain: str = DEFAULT_CHAIN, limit: int | None = 1000
) -> DataFrame:
    """Extract up to ``limit`` arbitrary rows of one chain with all columns, or every row if ``limit`` is None."""
    chain_sales = filter_chain(sales, chain)
    return chain_sales if limit is None else chain_sales.limit(limit)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows, scanning only as much data as needed."""
    return df.limit(n)


def distinct_chains(sales: DataFrame) -> DataFrame:
    """Return the distinct chain names, including spelling variants and null."""
    return sales.select("retail_chain").distinct()


def mart_product_sales(staged: DataFrame) -> DataFrame:
    """Aggregate units and revenue by brand, pack weight and flavor."""
    return staged.groupBy(*PRODUCT_GRAIN).agg(*totals())


def mart_store_sales(staged: DataFrame) -> DataFrame:
    """Aggregate units and revenue by branch, region, city and address. Rows without a location form one group."""
    return staged.groupBy(*STORE_GRAIN).agg(*totals())


def sales_summary(sales: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate row count, units and revenue by ``group_columns``."""
    return sales.groupBy(*group_columns).agg(row_count(), *totals())


def monthly_product_mart(sales: DataFrame) -> DataFrame:
    """Build the product mart for every chain at monthly grain."""
    return sales_summary(sales, *MONTHLY_GRAIN)

"""Queries for extracts, marts and gold tables."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import gold, marts, sampling
from shelflake.plans import warehouse
from shelflake.queries.snapshot import Snapshot
from shelflake.queries.sql_parts import SUMMARY, TOTALS


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows from silver."""
    return marts.preview(Snapshot(spark, data_dir).sales)


def distinct_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct retail chain names in silver."""
    return marts.distinct_chains(Snapshot(spark, data_dir).sales)


DISTINCT_CHAINS_SQL = "SELECT DISTINCT retail_chain FROM silver_sales"


def filter_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for the default chain."""
    return marts.filter_chain(Snapshot(spark, data_dir).sales)


FILTER_CHAIN_SQL = "SELECT * FROM silver_sales WHERE retail_chain = 'Пятёрочка'"


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a development extract of 1,000 arbitrary rows from the default chain."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.store(marts.stage_sales(snapshot.sales), warehouse.STAGING)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample, stratified by chain and month, as a representative development extract."""
    return sampling.stratified_sample(Snapshot(spark, data_dir).sales)


def mart_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the default chain's units and revenue by brand, pack weight and flavour."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.store(
        marts.mart_product_sales(marts.filter_chain(snapshot.sales)),
        warehouse.PRODUCT_MART,
    )


MART_PRODUCT_SALES_SQL = (
    f"SELECT brand, grammage, flavor, {TOTALS} FROM ({FILTER_CHAIN_SQL}) GROUP BY ALL"
)


def mart_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the default chain's units and revenue by branch, region, city and address."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.store(
        marts.mart_store_sales(marts.filter_chain(snapshot.sales)), warehouse.STORE_MART
    )


MART_STORE_SALES_SQL = f"SELECT branch, region, city, address, {TOTALS} FROM ({FILTER_CHAIN_SQL}) GROUP BY ALL"


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and both marts, and return each table's row count and grand totals."""
    snapshot = Snapshot(spark, data_dir)
    tables = warehouse.refresh_marts(
        spark, snapshot.register("silver_sales"), snapshot.namespace
    )
    return warehouse.table_totals(tables, "sales_units", "sales_rub")


REFRESH_MARTS_SQL = f"""
SELECT 'stg_sales' AS table_name, {SUMMARY} FROM ({FILTER_CHAIN_SQL})
UNION ALL SELECT 'mart_1', count(*), sum(total_sales_units), sum(total_sales_rub) FROM ({MART_PRODUCT_SALES_SQL})
UNION ALL SELECT 'mart_2', count(*), sum(total_sales_units), sum(total_sales_rub) FROM ({MART_STORE_SALES_SQL})"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly totals and average revenue per row."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.store(gold.monthly_sales(snapshot.sales), "monthly_sales")


MONTHLY_SALES_SQL = f"""
SELECT year, month, {TOTALS}, sum(sales_tons) AS total_sales_tons, sum(cost_rub) AS total_cost_rub,
    avg(sales_rub) AS avg_sales_rub
FROM silver_sales GROUP BY ALL"""


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the top ten brands by revenue."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.store(gold.top_brands(snapshot.sales), "top_brands")


TOP_BRANDS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(sum(sales_rub), 2) DESC NULLS LAST, brand NULLS LAST)::INT AS rank,
    brand, {TOTALS}
FROM silver_sales GROUP BY brand QUALIFY rank <= 10"""


def chain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each chain's units, revenue, revenue per unit and share of total revenue."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.store(gold.chain_comparison(snapshot.sales), "chain_comparison")


CHAIN_COMPARISON_SQL = f"""
SELECT retail_chain, {TOTALS}, sum(sales_rub) / nullif(sum(sales_units), 0) AS revenue_per_unit,
    sum(sales_rub) / nullif((SELECT sum(sales_rub) FROM silver_sales), 0) AS revenue_share
FROM silver_sales GROUP BY retail_chain"""


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three gold tables and return their row counts and revenue from the serving database."""
    snapshot = Snapshot(spark, data_dir)
    tables = warehouse.publish_gold(
        spark, snapshot.register("silver_sales"), snapshot.namespace, snapshot.database
    )
    return warehouse.table_totals(tables, "sales_rub")


PUBLISH_GOLD_SQL = f"""
SELECT 'monthly_sales' AS table_name, count(*) AS row_count, sum(total_sales_rub) AS total_sales_rub
FROM ({MONTHLY_SALES_SQL})
UNION ALL SELECT 'top_brands', count(*), sum(total_sales_rub) FROM ({TOP_BRANDS_SQL})
UNION ALL SELECT 'chain_comparison', count(*), sum(total_sales_rub) FROM ({CHAIN_COMPARISON_SQL})"""


def margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross margin percentage by chain and category."""
    return gold.margin_pct(Snapshot(spark, data_dir).sales)


MARGIN_PCT_SQL = """
SELECT retail_chain, category, count(*) AS row_count, sum(sales_rub) AS total_sales_rub,
    sum(cost_rub) AS total_cost_rub,
    100 * (total_sales_rub - total_cost_rub) / nullif(total_sales_rub, 0) AS margin_pct
FROM silver_sales WHERE sales_rub IS NOT NULL AND cost_rub IS NOT NULL GROUP BY retail_chain, category"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each chain."""
    return gold.top_products(Snapshot(spark, data_dir).sales)


TOP_PRODUCTS_SQL = f"""
SELECT retail_chain,
    row_number() OVER (PARTITION BY retail_chain ORDER BY round(sum(sales_rub), 2) DESC NULLS LAST, product)::INT
        AS rank,
    product, {TOTALS}
FROM (SELECT *, coalesce(uni_product_name, product_name) AS product FROM silver_sales)
WHERE product IS NOT NULL GROUP BY retail_chain, product QUALIFY rank <= 10"""


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales with subtotals at every level from address to grand total."""
    return gold.geo_rollup(Snapshot(spark, data_dir).sales)


GEO_ROLLUP_SQL = f"""
SELECT (5 - bit_count(grouping(retail_chain, branch, region, city, address)))::INT AS depth,
    retail_chain, branch, region, city, address, {SUMMARY}
FROM silver_sales GROUP BY ROLLUP (retail_chain, branch, region, city, address) HAVING count(*) > 0"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and outlet counts for every combination of the dashboard filters."""
    return gold.sales_cube(Snapshot(spark, data_dir).sales)


SALES_CUBE_SQL = f"""
SELECT grouping(retail_chain, category, supplier, year)::INT AS rolled_up, retail_chain, category, supplier, year,
    count(*) AS row_count, count(DISTINCT outlet) AS outlet_count, {TOTALS}
FROM (SELECT *, length(retail_chain) || ':' || retail_chain || trade_point AS outlet FROM silver_sales)
GROUP BY CUBE (retail_chain, category, supplier, year) HAVING count(*) > 0"""

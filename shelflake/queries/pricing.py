"""Pricing analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import price_levels, pricing
from shelflake.queries.snapshot import Snapshot
from shelflake.queries.sql_parts import TOTALS, SALES_WITH_PACK_WEIGHT


def pack_weight_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and price per kilogram by category and numeric pack weight."""
    return pricing.pack_weight_sales(Snapshot(spark, data_dir).sales)


PACK_WEIGHT_SALES_SQL = f"""
SELECT category, grams, {TOTALS}, 1000 * sum(sales_rub) / nullif(sum(sales_units) * grams, 0) AS rub_per_kg
FROM (SELECT *, CASE WHEN weight <= 1000000 THEN round(weight)::INT END AS grams FROM ({SALES_WITH_PACK_WEIGHT}))
WHERE sales_units > 0 AND sales_rub > 0 GROUP BY category, grams"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose unit price is an outlier relative to the product's median for that year."""
    return pricing.price_outliers(Snapshot(spark, data_dir).sales)


PRICE_OUTLIERS_SQL = """
SELECT source_file, id, retail_chain, uni_product_name, year, sales_rub / sales_units AS unit_price,
    median(sales_rub / sales_units) OVER w AS median_price
FROM silver_sales WHERE uni_product_name IS NOT NULL AND year IS NOT NULL AND sales_units > 0 AND sales_rub > 0
WINDOW w AS (PARTITION BY uni_product_name, year)
QUALIFY count(*) OVER w >= 5 AND (unit_price > 3 * median_price OR unit_price < median_price / 3)"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper unit price quantiles by category and month."""
    return pricing.approx_price_quantiles(Snapshot(spark, data_dir).sales)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from within-outlet price variation."""
    return pricing.price_elasticity(Snapshot(spark, data_dir).sales)


PRICE_ELASTICITY_SQL = """
WITH centred AS (
    SELECT uni_product_name, ln(sales_rub / sales_units) - avg(ln(sales_rub / sales_units)) OVER w AS x,
        ln(sales_units) - avg(ln(sales_units)) OVER w AS y
    FROM silver_sales
    WHERE retail_chain || trade_point || uni_product_name IS NOT NULL AND sales_units > 0 AND sales_rub > 0
    WINDOW w AS (PARTITION BY uni_product_name, retail_chain, trade_point))
SELECT uni_product_name, count(*) AS row_count, sum(x * y) / sum(x * x) AS elasticity
FROM centred GROUP BY ALL HAVING count(*) >= 30 AND sum(x * x) > 0.01"""


def chain_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's price level relative to the default chain."""
    return price_levels.chain_price_levels(Snapshot(spark, data_dir).sales)


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's units in discounted months with its non-promotional baseline in the same outlets."""
    return pricing.promotion_uplift(Snapshot(spark, data_dir).sales)


PROMOTION_UPLIFT_SQL = """
WITH months AS (
    SELECT retail_chain, trade_point, uni_product_name, year, sum(sales_units) AS units, sum(sales_rub) AS rub
    FROM silver_sales
    WHERE retail_chain || trade_point || uni_product_name || year || month IS NOT NULL
        AND sales_units > 0 AND sales_rub > 0
    GROUP BY retail_chain, trade_point, uni_product_name, year, month),
series AS (
    SELECT retail_chain, trade_point, uni_product_name, year, median(rub / units) AS regular
    FROM months GROUP BY ALL HAVING count(*) >= 4),
judged AS (SELECT *, round(rub / units / regular, 6) < 0.9 AS promoted FROM months NATURAL JOIN series),
ordinary AS (
    SELECT retail_chain, trade_point, uni_product_name, year, avg(units) AS baseline
    FROM judged WHERE NOT promoted GROUP BY ALL)
SELECT retail_chain, uni_product_name, year, count(*) AS promoted_months, sum(units) AS promoted_units,
    sum(rub) AS promoted_rub, sum(units * regular) AS at_regular_price_rub, sum(baseline) AS baseline_units,
    promoted_units / baseline_units AS uplift_ratio
FROM judged NATURAL JOIN ordinary WHERE promoted GROUP BY retail_chain, uni_product_name, year"""

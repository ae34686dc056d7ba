"""Growth, market share and revenue bridge queries."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import trends
from shelflake.queries.snapshot import Snapshot


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per chain and brand."""
    return trends.monthly_growth(Snapshot(spark, data_dir).sales)


MONTHLY_GROWTH_SQL = """
WITH monthly AS (
    SELECT retail_chain, brand, year, month, year * 12 + month AS m, sum(sales_rub) AS rub FROM silver_sales
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND sales_rub IS NOT NULL GROUP BY ALL)
SELECT a.retail_chain, a.brand, a.year, a.month, a.rub AS total_sales_rub,
    a.rub / sum(b.rub) FILTER (b.m = a.m - 1 AND round(b.rub, 2) != 0) AS month_ratio,
    a.rub / sum(b.rub) FILTER (b.m = a.m - 12 AND round(b.rub, 2) != 0) AS year_ratio,
    sum(b.rub) FILTER (b.year = a.year) AS year_to_date_rub, sum(b.rub) FILTER (b.m > a.m - 12) AS moving_annual_rub
FROM monthly a JOIN monthly b
    ON a.retail_chain IS NOT DISTINCT FROM b.retail_chain AND a.brand IS NOT DISTINCT FROM b.brand AND b.m <= a.m
GROUP BY 1, 2, 3, 4, 5"""


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly revenue share and rank within its category."""
    return trends.brand_market_share(Snapshot(spark, data_dir).sales)


BRAND_MARKET_SHARE_SQL = """
WITH brands AS (
    SELECT category, year, month, brand, sum(sales_rub) AS total_sales_rub FROM silver_sales
    WHERE category || brand IS NOT NULL AND year + month IS NOT NULL AND sales_rub > 0 GROUP BY ALL)
SELECT *, total_sales_rub / sum(total_sales_rub) OVER w AS revenue_share,
    rank() OVER (w ORDER BY round(total_sales_rub, 2) DESC)::INT AS rank,
    sum(total_sales_rub ** 2) OVER w / (sum(total_sales_rub) OVER w) ** 2 AS concentration
FROM brands WINDOW w AS (PARTITION BY category, year, month)"""


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each chain's products as A, B or C by cumulative revenue share."""
    return trends.abc_classes(Snapshot(spark, data_dir).sales)


ABC_CLASSES_SQL = """
WITH products AS (
    SELECT retail_chain, coalesce(uni_product_name, product_name) AS product, sum(sales_rub) AS total_sales_rub
    FROM silver_sales WHERE retail_chain || product IS NOT NULL AND sales_rub > 0 GROUP BY ALL)
SELECT *,
    coalesce(sum(total_sales_rub) OVER (
        w ORDER BY round(total_sales_rub, 2) DESC, product ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        / sum(total_sales_rub) OVER w AS share_before,
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM products WINDOW w AS (PARTITION BY retail_chain)"""


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth per chain and month for comparable outlets."""
    return trends.like_for_like_growth(Snapshot(spark, data_dir).sales)


LIKE_FOR_LIKE_GROWTH_SQL = """
WITH monthly AS (
    SELECT retail_chain, trade_point, year, month, sum(sales_rub) AS rub FROM silver_sales
    WHERE sales_rub > 0 GROUP BY ALL)
SELECT retail_chain, now.year, month, count(*) AS outlet_count, sum(now.rub) AS current_rub,
    sum(ago.rub) AS year_ago_rub, sum(now.rub) / sum(ago.rub) AS growth_ratio
FROM monthly now JOIN monthly ago USING (retail_chain, trade_point, month) WHERE now.year = ago.year + 1 GROUP BY ALL"""


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each chain's year-over-year revenue change into lost products, volume, price and new products."""
    return trends.price_volume_bridge(Snapshot(spark, data_dir).sales)


PRICE_VOLUME_BRIDGE_SQL = """
WITH now AS (
    SELECT retail_chain, uni_product_name, year, month, sum(sales_units) AS units, sum(sales_rub) AS rub
    FROM silver_sales
    WHERE retail_chain || uni_product_name IS NOT NULL AND year + month IS NOT NULL
        AND sales_units > 0 AND sales_rub > 0
    GROUP BY ALL),
ago AS (SELECT * REPLACE (year + 1 AS year) FROM now)
SELECT retail_chain, year, month, sum(ago.rub) AS year_ago_rub,
    coalesce(sum(ago.rub) FILTER (now.rub IS NULL), 0) AS lost_rub,
    coalesce(sum(now.units * (ago.rub / ago.units)), 0) AS at_old_prices_rub,
    coalesce(sum(now.rub) FILTER (ago.rub IS NULL), 0) AS new_rub, sum(now.rub) AS current_rub
FROM now FULL JOIN ago USING (retail_chain, uni_product_name, year, month)
GROUP BY ALL HAVING count(now.rub) > 0 AND count(ago.rub) > 0"""

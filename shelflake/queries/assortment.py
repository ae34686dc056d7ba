"""Queries on outlet product assortments."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import assortment, similarity
from shelflake.queries.snapshot import Snapshot


def product_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's numeric and revenue-weighted distribution across outlets, per chain and month."""
    return assortment.product_distribution(Snapshot(spark, data_dir).sales)


PRODUCT_DISTRIBUTION_SQL = """
WITH used AS (FROM silver_sales WHERE trade_point IS NOT NULL AND sales_units > 0 AND sales_rub > 0),
outlets AS (SELECT retail_chain, year, month, trade_point, sum(sales_rub) AS weight FROM used GROUP BY ALL),
chains AS (SELECT retail_chain, year, month, count(*) AS size, sum(weight) AS total FROM outlets GROUP BY ALL),
sold AS (SELECT DISTINCT retail_chain, year, month, trade_point, uni_product_name FROM used)
SELECT retail_chain, year, month, uni_product_name, count(*) AS outlet_count,
    count(*) / max(size) AS numeric_distribution, sum(weight) / max(total) AS weighted_distribution
FROM sold JOIN outlets USING (retail_chain, year, month, trade_point) JOIN chains USING (retail_chain, year, month)
WHERE uni_product_name IS NOT NULL GROUP BY ALL"""


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outlet's retained, new, reintroduced and dropped products from month to month."""
    return assortment.assortment_changes(Snapshot(spark, data_dir).sales)


ASSORTMENT_CHANGES_SQL = """
WITH ranges AS (
    SELECT retail_chain, trade_point, year, month, list(DISTINCT uni_product_name) AS now FROM silver_sales
    WHERE retail_chain || trade_point || uni_product_name IS NOT NULL AND year + month IS NOT NULL AND sales_units > 0
    GROUP BY ALL),
compared AS (
    SELECT *, coalesce(lag(now) OVER w, []) AS before,
        coalesce(flatten(list(now) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM ranges WINDOW w AS (PARTITION BY retail_chain, trade_point ORDER BY year, month))
SELECT retail_chain, trade_point, year, month, len(list_intersect(now, before)) AS kept_count,
    len(now) - len(list_intersect(now, ever)) AS new_count, len(now) - kept_count - new_count AS returned_count,
    len(before) - kept_count AS dropped_count
FROM compared"""


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a product's sales at an outlet during which the outlet remained active."""
    return assortment.sales_gaps(Snapshot(spark, data_dir).sales)


SALES_GAPS_SQL = """
WITH sold AS (
    SELECT DISTINCT retail_chain, trade_point, uni_product_name, make_date(year, month, 1) AS day,
        dense_rank() OVER (PARTITION BY retail_chain, trade_point ORDER BY year, month) AS trading_month
    FROM silver_sales
    WHERE retail_chain || trade_point IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
        AND sales_units > 0)
SELECT retail_chain, trade_point, uni_product_name, lag(day) OVER w AS last_sold, day AS sold_again,
    (trading_month - lag(trading_month) OVER w - 1)::INT AS missed_months
FROM sold WHERE uni_product_name IS NOT NULL
WINDOW w AS (PARTITION BY retail_chain, trade_point, uni_product_name ORDER BY day) QUALIFY missed_months >= 2"""


def frequent_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of brands sold by the same outlets."""
    return assortment.frequent_assortments(Snapshot(spark, data_dir).sales)


FREQUENT_ASSORTMENTS_SQL = """
WITH RECURSIVE carried AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY retail_chain, trade_point) AS outlet, brand FROM silver_sales
    WHERE retail_chain || trade_point || brand IS NOT NULL AND sales_units > 0),
singles AS (
    SELECT brand, list(outlet) AS sellers, (SELECT max(outlet) FROM carried) AS everyone FROM carried GROUP BY brand),
sets AS (
    SELECT [brand] AS brands, sellers AS outlets, everyone
    FROM singles WHERE len(sellers) * 10 >= greatest(100, everyone)
    UNION ALL
    SELECT list_append(brands, brand), list_intersect(outlets, sellers), sets.everyone
    FROM sets JOIN singles ON brand > brands[-1] AND len(sellers) * 10 >= singles.everyone
    WHERE len(list_intersect(outlets, sellers)) * 10 >= greatest(100, sets.everyone))
SELECT brands, len(brands)::INT AS brand_count, len(outlets) AS outlet_count, len(outlets) / everyone AS support
FROM sets"""


def approx_outlet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per brand and month, and use them to estimate monthly and yearly distinct outlet counts."""
    snapshot = Snapshot(spark, data_dir)
    return assortment.outlet_reach(
        snapshot.store(assortment.outlet_sketches(snapshot.sales), "outlet_sketches")
    )


def similar_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of outlets with nearly identical assortments."""
    return similarity.similar_outlets(Snapshot(spark, data_dir).sales)

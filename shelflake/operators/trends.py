"""Sales trend reports and revenue share by brand and product.

Each report first aggregates sales to monthly or per-product totals, so its window partitions hold at most one row
per month or per brand, regardless of the number of input rows in a group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.sales import (
    IS_PRICED,
    month_index,
    not_null_condition,
    product,
    sum_columns,
    totals,
)
from shelflake.operators.gold import by_revenue
from shelflake.operators.ranking import running_total
from shelflake.schema import OUTLET_KEY_COLUMNS


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Return monthly revenue per chain and brand, with month-on-month and year-on-year ratios and running totals.

    Comparisons use calendar months: a month without sales yields a null ratio instead of being skipped.
    """
    valid_sales = sales.filter(not_null_condition("year", "sales_rub")).filter(
        "month BETWEEN 1 AND 12"
    )
    monthly = valid_sales.groupBy("retail_chain", "brand", "year", "month").agg(
        *totals("sales_rub")
    )
    brand_window = Window.partitionBy("retail_chain", "brand").orderBy("month_index")
    ytd_window = Window.partitionBy("retail_chain", "brand", "year").orderBy("month")
    revenue = F.sum("total_sales_rub")

    def growth_ratio_expr(baseline_column: str) -> str:
        return f"CASE WHEN round({baseline_column}, 2) != 0 THEN total_sales_rub / {baseline_column} END"

    window_columns = {
        "last_month": revenue.over(brand_window.rangeBetween(-1, -1)),
        "last_year": revenue.over(brand_window.rangeBetween(-12, -12)),
        "moving_annual_rub": revenue.over(brand_window.rangeBetween(-11, 0)),
    }
    return (
        monthly.select("*", month_index())
        .withColumns(window_columns)
        .withColumn("year_to_date_rub", revenue.over(ytd_window))
        .selectExpr(
            *monthly.columns,
            f"{growth_ratio_expr('last_month')} AS month_ratio",
            f"{growth_ratio_expr('last_year')} AS year_ratio",
            "year_to_date_rub",
            "moving_annual_rub",
        )
    )


def brand_market_share(sales: DataFrame) -> DataFrame:
    """Return each brand's revenue share and rank per category and month, with that market's Herfindahl index."""
    keys = ("category", "year", "month")
    market_window = Window.partitionBy(*keys)
    valid_sales = sales.filter(not_null_condition(*keys, "brand")).filter(
        "sales_rub > 0"
    )
    return (
        valid_sales.groupBy(*keys, "brand")
        .agg(*totals("sales_rub"))
        .withColumn(
            "revenue_share",
            F.col("total_sales_rub") / F.sum("total_sales_rub").over(market_window),
        )
        .withColumn("rank", F.rank().over(market_window.orderBy(by_revenue())))
        .withColumn(
            "concentration",
            F.expr("sum(revenue_share * revenue_share)").over(market_window),
        )
    )


def abc_classes(
    sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Classify each chain's products as A, B or C by the cumulative revenue share of higher-ranked products."""
    valid_sales = sales.filter("retail_chain IS NOT NULL AND sales_rub > 0")
    products = (
        valid_sales.groupBy("retail_chain", product())
        .agg(*totals("sales_rub"))
        .filter(not_null_condition("product"))
    )
    ranked = running_total(
        products, ["retail_chain"], [by_revenue(), "product"], "total_sales_rub"
    )
    share = F.expr("total_before / group_total")
    abc_class = F.when(share < a_share, "A").when(share < b_share, "B").otherwise("C")
    return ranked.select(
        *products.columns, share.alias("share_before"), abc_class.alias("abc_class")
    )


def like_for_like_growth(sales: DataFrame) -> DataFrame:
    """Return year-on-year revenue growth per chain and month, for outlets with sales in both periods."""
    valid_sales = sales.filter(
        not_null_condition(*OUTLET_KEY_COLUMNS, "year", "month")
    ).filter("sales_rub > 0")
    prior_year_window = (
        Window.partitionBy(*OUTLET_KEY_COLUMNS, "month")
        .orderBy(F.expr("bigint(year)"))
        .rangeBetween(-1, -1)
    )
    return (
        valid_sales.groupBy(*OUTLET_KEY_COLUMNS, "year", "month")
        .agg(F.expr("sum(sales_rub) AS current_rub"))
        .withColumn("year_ago_rub", F.sum("current_rub").over(prior_year_window))
        .filter(not_null_condition("year_ago_rub"))
        .groupBy("retail_chain", "year", "month")
        .agg(
            F.expr("count(*) AS outlet_count"),
            *sum_columns("current_rub", "year_ago_rub"),
        )
        .withColumn("growth_ratio", F.expr("current_rub / year_ago_rub"))
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose the year-on-year revenue change per chain and month into price, volume and assortment effects.

    Start from ``year_ago_rub`` minus ``lost_rub`` (products no longer sold). The change from there to
    ``at_old_prices_rub`` is the volume effect. After adding ``new_rub`` (products not sold a year ago), the
    remaining difference to ``current_rub`` is the price effect.
    """
    keys = ("retail_chain", "uni_product_name", "month")
    monthly = (
        sales.filter(not_null_condition(*keys, "year"))
        .filter(IS_PRICED)
        .groupBy(*keys, "year")
        .agg(*totals())
    )
    # Emit each month twice: as the current period for its own year and as the baseline for the next year.
    stack_expr = """stack(2,
        year + 0L, total_sales_units, total_sales_rub, NULL, NULL,
        year + 1L, NULL, NULL, total_sales_units, total_sales_rub) AS (year, units, rub, old_units, old_rub)"""
    products = (
        monthly.selectExpr(*keys, stack_expr)
        .groupBy(*keys, "year")
        .agg(*sum_columns("units", "rub", "old_units", "old_rub"))
    )
    bridge = products.groupBy("retail_chain", "year", "month").agg(
        F.expr("sum(old_rub) AS year_ago_rub"),
        F.expr("sum(if(rub IS NULL, old_rub, 0)) AS lost_rub"),
        F.expr("sum(coalesce(units * old_rub / old_units, 0)) AS at_old_prices_rub"),
        F.expr("sum(if(old_rub IS NULL, rub, 0)) AS new_rub"),
        F.expr("sum(rub) AS current_rub"),
    )
    return bridge.filter(not_null_condition("year_ago_rub", "current_rub")).withColumn(
        "year", F.expr("int(year)")
    )

"""Unit price analytics: price per kilogram, quantiles, outliers, elasticity and promotion uplift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.parsing import parse_rounded_grams
from shelflake.functions.sales import (
    IS_PRICED,
    not_null_condition,
    row_count,
    sum_columns,
    totals,
)
from shelflake.joins import prepare_lookup
from shelflake.operators.ranking import running_total
from shelflake.schema import OUTLET_KEY_COLUMNS

# Histogram bins per unit of ln(value), which makes each bin about 1.6% wide.
_BANDS = 64


def pack_weight_sales(sales: DataFrame) -> DataFrame:
    """Compute sales and price per kilogram by category and pack weight, normalized to whole grams."""
    grammage_totals = (
        sales.filter(IS_PRICED).groupBy("category", "grammage").agg(*totals())
    )
    return (
        grammage_totals.groupBy(
            "category", parse_rounded_grams("grammage").alias("grams")
        )
        .agg(*sum_columns("total_sales_units", "total_sales_rub"))
        .withColumn(
            "rub_per_kg",
            F.expr("try_divide(1000 * total_sales_rub, total_sales_units * grams)"),
        )
    )


def exact_median(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` and ``row_count`` of a positive column for each group with non-null keys.

    A log-scale histogram locates the bins containing each group's median. Only values in those bins are
    sorted, across tasks, so an entire group never has to be sorted or held in memory.
    """
    binned = df.selectExpr(*by, column, f"floor(ln({column}) * {_BANDS}) AS band")
    window = Window.partitionBy(*by)
    median_bins = (
        binned.groupBy(*by, "band")
        .agg(F.expr("count(*) AS n"))
        .withColumns(
            {
                "upto": F.sum("n").over(window.orderBy("band")),
                "row_count": F.sum("n").over(window),
            }
        )
        .filter("2 * (upto - n) <= row_count AND row_count <= 2 * upto")
        .select(
            *by,
            "band",
            "row_count",
            F.expr("min(upto - n)").over(window).alias("skipped"),
        )
    )
    value_counts = (
        binned.join(prepare_lookup(median_bins), [*by, "band"])
        .groupBy(*by, "row_count", "skipped", column)
        .agg(F.expr("count(*) AS n"))
    )
    middle_values = running_total(value_counts, by, [column], "n").filter(
        "2 * (skipped + total_before) <= row_count AND row_count <= 2 * (skipped + total_before + n)"
    )
    return middle_values.groupBy(*by, "row_count").agg(F.avg(column).alias("median"))


def price_outliers(
    sales: DataFrame, factor: float = 3.0, min_rows: int = 5
) -> DataFrame:
    """Return rows whose unit price is more than ``factor`` times above or below the product's yearly median."""
    keys = ["uni_product_name", "year"]
    valid_sales = sales.filter(not_null_condition(*keys)).filter(IS_PRICED)
    prices = valid_sales.selectExpr(
        "source_file",
        "id",
        "retail_chain",
        *keys,
        "sales_rub / sales_units AS unit_price",
    )
    medians = exact_median(prices, keys, "unit_price").filter(
        F.col("row_count") >= min_rows
    )
    price = F.col("unit_price")
    median = F.col("median")
    return (
        prices.join(prepare_lookup(medians.drop("row_count")), keys)
        .filter((price > median * factor) | (price < median / factor))
        .selectExpr(*prices.columns, "median AS median_price")
    )


def approx_price_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 unit prices per category and month, with a relative rank error of 1/``accuracy``."""
    quantiles = F.percentile_approx(
        F.expr("sales_rub / sales_units"), [0.1, 0.5, 0.9], accuracy
    )
    groups = (
        sales.filter(IS_PRICED)
        .groupBy("category", "year", "month")
        .agg(row_count(), quantiles.alias("q"))
    )
    return groups.selectExpr(
        "* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )


def price_elasticity(
    sales: DataFrame, min_rows: int = 30, min_variation: float = 0.01
) -> DataFrame:
    """Estimate each product's price elasticity by regressing log units on log price with outlet fixed effects.

    The fixed effects control for differences in size and price level between outlets.
    Products with too few rows or too little price variation are excluded.
    """
    valid_sales = sales.filter(
        not_null_condition(*OUTLET_KEY_COLUMNS, "uni_product_name")
    ).filter(IS_PRICED)
    log_sales = valid_sales.selectExpr(
        "uni_product_name",
        *OUTLET_KEY_COLUMNS,
        "ln(sales_rub / sales_units) AS x",
        "ln(sales_units) AS y",
    )
    return (
        log_sales.groupBy("uni_product_name", *OUTLET_KEY_COLUMNS)
        .agg(
            row_count(), F.expr("regr_sxx(y, x) AS xx"), F.expr("regr_sxy(y, x) AS xy")
        )
        .groupBy("uni_product_name")
        .agg(*sum_columns("row_count", "xx", "xy"))
        .filter((F.col("row_count") >= min_rows) & (F.col("xx") > min_variation))
        .selectExpr("uni_product_name", "row_count", "xy / xx AS elasticity")
    )


def promotion_uplift(
    sales: DataFrame, below: float = 0.9, min_months: int = 4
) -> DataFrame:
    """Compare sales in promotional months with baseline sales, per chain, product and year.

    A product's regular price in an outlet is its median monthly price that year, requiring at least ``min_months``
    months. A month is promotional if its price is under ``below`` times the regular price. The baseline is the mean
    units in non-promotional months. Sales are aggregated by month first, so each window holds at most 12 rows.
    """
    keys = [*OUTLET_KEY_COLUMNS, "uni_product_name", "year"]
    window = Window.partitionBy(*keys)
    monthly = (
        sales.filter(not_null_condition(*keys, "month"))
        .filter(IS_PRICED)
        .groupBy(*keys, "month")
        .agg(*totals())
    )
    return (
        monthly.withColumn("price", F.expr("total_sales_rub / total_sales_units"))
        .withColumns(
            {
                "regular": F.median("price").over(window),
                "months": F.count("*").over(window),
            }
        )
        .withColumn("promoted", F.round(F.try_divide("price", "regular"), 6) < below)
        .withColumn(
            "baseline",
            F.avg(F.when(~F.col("promoted"), F.col("total_sales_units"))).over(window),
        )
        .filter(F.col("promoted") & (F.col("months") >= min_months))
        .groupBy("retail_chain", "uni_product_name", "year")
        .agg(
            F.expr("count(*) AS promoted_months"),
            F.expr("sum(total_sales_units) AS promoted_units"),
            F.expr("sum(total_sales_rub) AS promoted_rub"),
            F.expr("sum(total_sales_units * regular) AS at_regular_price_rub"),
            F.expr("sum(baseline) AS baseline_units"),
        )
        .withColumn("uplift_ratio", F.try_divide("promoted_units", "baseline_units"))
    )

"""Assortment analytics: product distribution, assortment changes, likely stock-outs and frequent brand sets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.sales import (
    HAS_VALID_YEAR_MONTH,
    IS_PRICED,
    month_index,
    not_null_condition,
)
from shelflake.joins import join_group_aggregates
from shelflake.schema import OUTLET_KEY_COLUMNS
from shelflake.session import materialize, task_slots


def product_distribution(sales: DataFrame) -> DataFrame:
    """Compute the share of a chain's outlets that sold each product per month, unweighted and revenue-weighted.

    One product row per outlet is flagged so that each outlet is counted once. The chain's outlet count and revenue
    can then be derived from the per-product aggregates without a second pass.
    """
    chain_month_keys = ("retail_chain", "year", "month")
    outlet_window = Window.partitionBy(*chain_month_keys, "trade_point")
    chain_window = Window.partitionBy(*chain_month_keys)
    outlet_sales = (
        sales.filter(not_null_condition(*chain_month_keys, "trade_point"))
        .filter(IS_PRICED)
        .groupBy(*chain_month_keys, "trade_point", "uni_product_name")
        .agg(F.expr("sum(sales_rub) AS rub"))
        .withColumn(
            "stands_for_outlet",
            F.row_number().over(outlet_window.orderBy("uni_product_name")) == 1,
        )
        .withColumn("weight", F.sum("rub").over(outlet_window))
    )
    product_totals = outlet_sales.groupBy(*chain_month_keys, "uni_product_name").agg(
        F.expr("count(*) AS outlet_count"),
        F.expr("sum(weight) AS weight"),
        F.expr("count_if(stands_for_outlet) AS own_outlets"),
        F.expr("sum(rub) AS own_weight"),
    )
    return (
        product_totals.withColumns(
            {
                f"all_{name}": F.sum(f"own_{name}").over(chain_window)
                for name in ("outlets", "weight")
            }
        )
        .filter(not_null_condition("uni_product_name"))
        .selectExpr(
            *chain_month_keys,
            "uni_product_name",
            "outlet_count",
            "outlet_count / all_outlets AS numeric_distribution",
            "least(weight / all_weight, 1D) AS weighted_distribution",
        )
    )


def assortment_changes(sales: DataFrame) -> DataFrame:
    """Count each outlet's retained, new, returning and dropped products since its previous month with sales."""
    valid_sales = sales.filter(
        not_null_condition(*OUTLET_KEY_COLUMNS, "uni_product_name", "year", "month")
    ).filter("sales_units > 0")
    product_window = Window.partitionBy(
        *OUTLET_KEY_COLUMNS, "uni_product_name"
    ).orderBy("sold")
    outlet_window = Window.partitionBy(*OUTLET_KEY_COLUMNS).orderBy("sold")
    counts_by_last_sale = (
        valid_sales.selectExpr(*OUTLET_KEY_COLUMNS, "uni_product_name", "year", "month")
        .distinct()
        .withColumn("sold", F.struct("year", "month"))
        .withColumn("last_sold", F.lag("sold").over(product_window))
        .groupBy(*OUTLET_KEY_COLUMNS, "year", "month", "sold", "last_sold")
        .agg(F.expr("count(*) AS products"))
    )
    # Only the products with the latest last_sold can have been in the previous assortment.
    assortments = counts_by_last_sale.groupBy(
        *OUTLET_KEY_COLUMNS, "year", "month", "sold"
    ).agg(
        F.expr("sum(products) AS size"),
        F.expr("sum(if(last_sold IS NULL, products, 0)) AS new_count"),
        F.expr("max(last_sold) AS most_recent"),
        F.expr("max_by(products, last_sold) AS recent_products"),
    )
    retained_count = F.when(
        F.col("most_recent") == F.lag("sold").over(outlet_window),
        F.col("recent_products"),
    )
    return assortments.withColumns(
        {
            "kept_count": retained_count.otherwise(0),
            "previous_size": F.lag("size", 1, 0).over(outlet_window),
        }
    ).selectExpr(
        *OUTLET_KEY_COLUMNS,
        "year",
        "month",
        "kept_count",
        "new_count",
        "size - kept_count - new_count AS returned_count",
        "previous_size - kept_count AS dropped_count",
    )


def sales_gaps(sales: DataFrame, min_missed: int = 2) -> DataFrame:
    """Find likely stock-outs: gaps of at least ``min_missed`` trading months between an outlet's sales of a product.

    Months in which the outlet reported no sales at all do not count toward a gap.
    """
    valid_sales = (
        sales.filter(not_null_condition(*OUTLET_KEY_COLUMNS))
        .filter(HAS_VALID_YEAR_MONTH)
        .filter("sales_units > 0")
    )
    product_months = valid_sales.select(
        *OUTLET_KEY_COLUMNS, "uni_product_name", month_index()
    )
    months_by_outlet = (
        product_months.drop("uni_product_name").distinct().groupBy(*OUTLET_KEY_COLUMNS)
    )
    calendars = months_by_outlet.agg(
        F.expr("sort_array(collect_list(month_index)) AS trading")
    )
    product_window = Window.partitionBy(
        *OUTLET_KEY_COLUMNS, "uni_product_name"
    ).orderBy("month_index")
    candidate_gaps = (
        product_months.filter(not_null_condition("uni_product_name"))
        .distinct()
        .withColumn("before", F.lag("month_index").over(product_window))
        .filter(F.expr("month_index - before") > min_missed)
    )
    gaps = join_group_aggregates(
        candidate_gaps, calendars, OUTLET_KEY_COLUMNS
    ).selectExpr(
        *OUTLET_KEY_COLUMNS,
        "uni_product_name",
        "add_months(make_date(0, 1, 1), before) AS last_sold",
        "add_months(make_date(0, 1, 1), month_index) AS sold_again",
        "int(array_position(trading, month_index) - array_position(trading, before) - 1) AS missed_months",
    )
    return gaps.filter(F.col("missed_months") >= min_missed)


def frequent_assortments(
    sales: DataFrame, min_outlets: int = 10, min_share: float = 0.1
) -> DataFrame:
    """Mine the frequent brand sets carried by at least ``min_outlets`` outlets and ``min_share`` of all outlets."""
    valid_sales = sales.filter(not_null_condition(*OUTLET_KEY_COLUMNS, "brand")).filter(
        "sales_units > 0"
    )
    outlet_brands = valid_sales.select(*OUTLET_KEY_COLUMNS, "brand").distinct()
    baskets = materialize(
        outlet_brands.groupBy(*OUTLET_KEY_COLUMNS)
        .agg(F.expr("collect_list(brand) AS items"))
        .select("items")
    )
    outlet_count = max(baskets.count(), 1)
    min_count = max(min_outlets, math.ceil(round(min_share * outlet_count, 6)), 1)
    # FPGrowth converts minSupport back into a count; subtracting 0.5 guards against floating-point error.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / outlet_count, 1.0),
        numPartitions=task_slots(sales.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"freq >= {min_count}")
        .selectExpr(
            "sort_array(items) AS brands",
            "array_size(items) AS brand_count",
            "freq AS outlet_count",
            f"freq / {outlet_count} AS support",
        )
    )


def outlet_sketches(sales: DataFrame, precision: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of the selling outlets per brand and month, with about 1% error by default."""
    valid_sales = sales.filter(
        not_null_condition("brand", *OUTLET_KEY_COLUMNS, "year", "month")
    ).filter("sales_units > 0")
    sketch = F.hll_sketch_agg(F.xxhash64(*OUTLET_KEY_COLUMNS), precision)
    return valid_sales.groupBy("brand", "year", "month").agg(sketch.alias("sketch"))


def outlet_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each brand's distinct outlets per month and per year (null month) from the monthly sketches."""
    yearly_sketches = sketches.groupBy("brand", "year").agg(
        F.expr("hll_union_agg(sketch) AS sketch")
    )
    all_sketches = sketches.unionByName(yearly_sketches, allowMissingColumns=True)
    return all_sketches.selectExpr(
        "brand", "year", "month", "hll_sketch_estimate(sketch) AS outlet_estimate"
    )

"""Cost imputation for sales lines from sources that do not report costs.

Shelf prices fluctuate with promotions while purchase costs change slowly, so the model fits a unit cost per
product and one global inflation rate. Unknown products fall back to the cost-to-revenue ratio of their brand,
then to that of all sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.sales import IS_PRICED
from shelflake.joins import prepare_lookup
from shelflake.session import materialize

# A single infinite or extreme value in the training data would corrupt every estimate.
_IN_VALID_RANGE = "greatest(abs(cost_rub), sales_rub, sales_units) < 1e15 AND least(sales_rub, sales_units) > 1e-15"


def cost_imputation(sales: DataFrame, holdout_year: int) -> DataFrame:
    """Estimate the cost of every priced line that has a null cost or dates from ``holdout_year`` or later.

    The model is trained only on earlier years, so later lines with a reported cost can be used to evaluate it.
    """
    month_offset = F.expr(
        f"(year - {holdout_year}D) * 12 + if(month BETWEEN 1 AND 12, month, 6.5D)"
    )
    priced_lines = sales.filter(IS_PRICED).withColumn("age", month_offset)
    product_stats = materialize(
        priced_lines.filter(
            f"year < {holdout_year} AND cost_rub IS NOT NULL AND {_IN_VALID_RANGE}"
        )
        .withColumn("y", F.expr("ln(cost_rub / sales_units)"))
        .groupBy("uni_product_name", "product_name", "brand")
        .agg(
            *[
                F.expr(f"regr_{stat}(y, age) AS {stat}")
                for stat in ("count", "avgx", "avgy", "sxx", "sxy")
            ],
            F.expr("sum(cost_rub) AS cost"),
            F.expr("sum(sales_rub) AS rub"),
        )
    )
    inflation, overall_cost_ratio = product_stats.selectExpr(
        "ifnull(try_divide(sum(sxy), sum(sxx)), 0)", "ifnull(sum(cost) / sum(rub), 1)"
    ).first()

    def estimate_log_unit_costs(key_col: str) -> DataFrame:
        intercept = F.expr(
            f"try_divide(sum(count * (avgy - {inflation}D * avgx)), sum(count)) AS by_{key_col}"
        )
        return prepare_lookup(product_stats.groupBy(key_col).agg(intercept))

    brand_cost_ratios = prepare_lookup(
        product_stats.groupBy("brand").agg(
            F.expr("sum(cost) / sum(rub) AS brand_share")
        )
    )
    # Clamp the inflation adjustment to a factor of e either way, so a mistyped year cannot cause an extreme estimate.
    drift = f"if(age IS NULL, 0, greatest(-1, least(1, {inflation}D * age)))"
    cost_from_units = (
        f"sales_units * exp(coalesce(by_uni_product_name, by_product_name) + {drift})"
    )
    cost_from_revenue = (
        f"sales_rub * greatest(coalesce(brand_share, {overall_cost_ratio}D), 0)"
    )
    return (
        priced_lines.filter(f"cost_rub IS NULL OR year >= {holdout_year}")
        .join(estimate_log_unit_costs("uni_product_name"), "uni_product_name", "left")
        .join(estimate_log_unit_costs("product_name"), "product_name", "left")
        .join(brand_cost_ratios, "brand", "left")
        .selectExpr(
            *("source_file", "id", "year", "sales_units", "sales_rub", "cost_rub"),
            f"coalesce({cost_from_units}, {cost_from_revenue}) AS estimated_cost_rub",
        )
    )

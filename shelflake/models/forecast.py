"""Monthly demand forecasts per chain and category, modelled as a level times a seasonal curve.

A single chain's series is too short and noisy to estimate seasonality, so the curve and its growth are fitted
per category across all chains. The level is a weighted median, making it robust to a missing or duplicated file.
The full history is used, with exponentially decaying weights for older months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.sales import month_index, not_null_condition, year_and_month
from shelflake.joins import prepare_lookup
from shelflake.session import materialize

_SERIES_KEYS = ["retail_chain", "category"]
# Decay factors for observation weights: per year for the seasonal curve, per month for the level.
_SEASON_DECAY = 0.5
_LEVEL_DECAY = 0.85
_CURVE = "coalesce(coalesce(try_element_at(season, pmod(step, 12)), usual) * pow(growth, step / 12), 1)"


def _fit_seasonal_curves(history: DataFrame) -> DataFrame:
    """Fit each category's yearly ``growth`` and ``season``, the detrended units for each month of the year."""
    category_window = Window.partitionBy("category")
    prior_year_units = F.sum("units").over(
        category_window.orderBy("step").rangeBetween(-12, -12)
    )
    growth = F.exp(
        F.zeroifnull(F.median(F.expr("ln(units / year_ago)")).over(category_window))
    )
    weighted_units = F.sum(F.expr(f"pow({_SEASON_DECAY}, -step / 12) * units"))
    weighted_trend = F.sum(F.expr(f"pow({_SEASON_DECAY} / growth, -step / 12)"))
    return (
        history.groupBy("category", "step")
        .agg(F.expr("sum(units) AS units"))
        .filter("units > 0")
        .withColumn("year_ago", prior_year_units)
        .withColumn("growth", F.greatest(F.lit(0.5), F.least(F.lit(2.0), growth)))
        .groupBy("category", "growth", F.expr("pmod(step, 12) AS slot"))
        .agg(F.try_divide(weighted_units, weighted_trend).alias("units"))
        .filter("units > 0")
        .groupBy("category", "growth")
        .agg(
            F.expr("map_from_entries(collect_list(struct(slot, units))) AS season"),
            F.expr("avg(units) AS usual"),
        )
    )


def _estimate_levels(history: DataFrame, curves: DataFrame) -> DataFrame:
    """Estimate each series' level as the weighted median of its units-to-curve ratio since its first month.

    Missing months all have a ratio of zero, so they are represented by a single row with the remaining weight.
    """
    monthly_ratios = history.join(curves, "category", "left").selectExpr(
        *_SERIES_KEYS,
        "step",
        f"ifnull(try_divide(units, {_CURVE}), 0) AS ratio",
        f"pow({_LEVEL_DECAY}, -step) AS weight",
    )
    remaining_weight = f"greatest((1 - pow({_LEVEL_DECAY}, 1 - min(step))) / (1 - {_LEVEL_DECAY}) - sum(weight), 0) AS weight"
    missing_months = monthly_ratios.groupBy(_SERIES_KEYS).agg(
        F.expr("0D AS ratio"), F.expr(remaining_weight)
    )
    series_window = Window.partitionBy(_SERIES_KEYS)
    reaches_median = 2 * F.sum("weight").over(series_window.orderBy("ratio")) >= F.sum(
        "weight"
    ).over(series_window)
    upper_half = (
        monthly_ratios.drop("step")
        .union(missing_months)
        .withColumn("reaches_middle", reaches_median)
        .filter("reaches_middle")
    )
    return upper_half.groupBy(_SERIES_KEYS).agg(
        F.expr("greatest(min(ratio), 0) AS level")
    )


def demand_forecast(
    sales: DataFrame, year: int, month: int, horizon: int = 3
) -> DataFrame:
    """Return forecast and actual units for the ``horizon`` months after the given cutoff month.

    The model is fitted on sales up to and including the cutoff, and covers every chain and category with rows in
    that period. A month without rows is treated as zero units.
    """
    cutoff_index = year * 12 + month - 1
    valid_sales = sales.filter(
        not_null_condition(*_SERIES_KEYS, "year", "sales_units")
    ).filter("month BETWEEN 1 AND 12")
    monthly = valid_sales.groupBy(*_SERIES_KEYS, month_index()).agg(
        F.expr("sum(sales_units) AS units")
    )
    monthly = materialize(
        monthly.selectExpr(
            *_SERIES_KEYS, f"month_index - {cutoff_index} AS step", "units"
        )
    )
    history = monthly.filter("step <= 0").withColumn(
        "units", F.expr("if(abs(units) < double('inf'), units, 0)")
    )
    curves = prepare_lookup(_fit_seasonal_curves(history))
    return (
        _estimate_levels(history, curves)
        .join(curves, "category", "left")
        .withColumn("step", F.expr(f"explode(sequence(1L, {horizon}L))"))
        .selectExpr(*_SERIES_KEYS, "step", f"level * {_CURVE} AS forecast_units")
        .join(
            monthly.filter(f"step BETWEEN 1 AND {horizon}"),
            [*_SERIES_KEYS, "step"],
            "left",
        )
        .withColumn("month_index", F.col("step") + cutoff_index)
        .select(
            *_SERIES_KEYS,
            *year_and_month(),
            "forecast_units",
            F.expr("ifnull(units, 0) AS actual_units"),
        )
    )

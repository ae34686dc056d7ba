"""Model queries. Predictive models train on earlier snapshot data, holding out the rest for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.models import (
    categories,
    costs,
    forecast,
    matching,
    recommendations,
    segments,
)
from shelflake.queries.snapshot import Snapshot

HOLDOUT_YEAR = 2025
LAST_TRAINING_MONTH = 5


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units by chain and category for June to August 2025 from earlier months, alongside the actuals."""
    return forecast.demand_forecast(
        Snapshot(spark, data_dir).sales, HOLDOUT_YEAR, LAST_TRAINING_MONTH
    )


def cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate costs for rows with a missing cost and for holdout rows from 2025 onward."""
    return costs.cost_imputation(Snapshot(spark, data_dir).sales, HOLDOUT_YEAR)


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from each product name and return it with the reported category."""
    return categories.category_classifier(Snapshot(spark, data_dir).sales)


def unified_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product name's reported unified name and its suggested match from the product catalog."""
    snapshot = Snapshot(spark, data_dir)
    return matching.unified_name_matching(
        snapshot.sales, snapshot.read("product_catalog")
    )


def outlet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into five segments by category mix."""
    return segments.outlet_segments(Snapshot(spark, data_dir).sales)


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products to add to each outlet's assortment, based on sales before 2025."""
    return recommendations.assortment_recommendations(
        Snapshot(spark, data_dir).sales.filter(f"year < {HOLDOUT_YEAR}")
    )

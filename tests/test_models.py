"""Tests that models beat naive baselines on held-out data and are free of target leakage."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelflake.models import segments
from shelflake.models.categories import category_classifier
from shelflake.models.costs import cost_imputation
from shelflake.models.forecast import demand_forecast
from shelflake.models.matching import unified_name_matching
from shelflake.queries import models
from shelflake.queries.snapshot import Snapshot
from tests.builders import sale, sales_frame
from tests.compare import assert_rows, connect_duckdb, collect_rows

OUTLET_KEY = ["retail_chain", "trade_point"]


def read_sales(snapshot) -> pd.DataFrame:
    return pd.read_parquet(snapshot / "silver_sales.parquet")


def test_forecast_beats_last_month_baseline(spark, snapshot, given):
    forecast_df = models.demand_forecast(spark, snapshot).toPandas()
    sales_df = read_sales(snapshot).dropna(
        subset=["retail_chain", "category", "year", "sales_units"]
    )
    monthly_units = (
        sales_df[sales_df.month.between(1, 12)]
        .groupby(["retail_chain", "category", "year", "month"])
        .sales_units.sum()
    )
    series_keys = {key[:2] for key in monthly_units.index if key[2:] <= (2025, 5)}
    assert_rows(
        forecast_df.drop(columns="forecast_units").itertuples(index=False),
        [
            (*key, 2025, month, float(monthly_units.get((*key, 2025, month), 0)))
            for key in series_keys
            for month in (6, 7, 8)
        ],
    )
    assert (
        np.isfinite(forecast_df.forecast_units).all()
        and (forecast_df.forecast_units >= 0).all()
    )
    if snapshot == given:
        may_units = np.array(
            [
                monthly_units.get((*key, 2025, 5), 0)
                for key in zip(forecast_df.retail_chain, forecast_df.category)
            ]
        )
        model_error, baseline_error = (
            np.abs(predicted - forecast_df.actual_units).sum()
            for predicted in (forecast_df.forecast_units, may_units)
        )
        assert model_error < 0.85 * baseline_error


def test_forecast_ignores_months_after_cutoff(spark, odd):
    sales_df = Snapshot(spark, odd).sales
    train_df = sales_df.where("year < 2025 OR month < 6")
    forecasts = [
        demand_forecast(df, 2025, 5).drop("actual_units") for df in (sales_df, train_df)
    ]
    assert_rows(*forecasts)


def test_seasonality_uses_history_older_than_three_years(spark):
    def forecast_june(first_june_units):
        later_rows = [
            sale(category="c", year=2021 + n // 12, month=n % 12 + 1, sales_units=100.0)
            for n in range(6, 53)
        ]
        sales_df = sales_frame(
            spark,
            [
                sale(category="c", year=2021, month=6, sales_units=first_june_units),
                *later_rows,
            ],
        )
        return demand_forecast(sales_df, 2025, 5, horizon=1).first().forecast_units

    # The four June observations have weights 1, 2, 4 and 8, from oldest to newest.
    assert [forecast_june(100.0), forecast_june(1600.0)] == pytest.approx([100, 200])


def test_cost_imputation_beats_global_ratio_baseline(spark, snapshot, given):
    result_df = models.cost_imputation(spark, snapshot)
    statement = """SELECT source_file, id, year, sales_units, sales_rub, cost_rub FROM silver_sales
        WHERE sales_units > 0 AND sales_rub > 0 AND (cost_rub IS NULL OR year >= 2025)"""
    assert_rows(
        result_df.drop("estimated_cost_rub"),
        connect_duckdb(snapshot).sql(statement).fetchall(),
    )
    imputed_df = result_df.toPandas()
    assert (
        np.isfinite(imputed_df.estimated_cost_rub).all()
        and (imputed_df.estimated_cost_rub >= 0).all()
    )
    if snapshot == given:
        train_df = read_sales(snapshot).query(
            "sales_units > 0 and sales_rub > 0 and year < 2025 and cost_rub.notna()"
        )
        baseline = (
            imputed_df.sales_rub * train_df.cost_rub.sum() / train_df.sales_rub.sum()
        )
        assert (
            imputed_df.estimated_cost_rub - imputed_df.cost_rub
        ).abs().sum() < 0.3 * (baseline - imputed_df.cost_rub).abs().sum()


def test_cost_imputation_ignores_held_out_costs(spark, odd):
    sales_df = Snapshot(spark, odd).sales
    altered_df = sales_df.withColumn(
        "cost_rub", F.expr("if(year >= 2025, 999, cost_rub)")
    )
    assert_rows(
        *[cost_imputation(df, 2025).drop("cost_rub") for df in (sales_df, altered_df)]
    )


def most_frequent_values(snapshot, column: str, condition: str) -> list[tuple]:
    statement = f"""
        SELECT product_name, (
            SELECT {column} FROM silver_sales s WHERE s.product_name = names.product_name AND {condition}
            GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1)
        FROM (SELECT DISTINCT product_name FROM silver_sales WHERE product_name IS NOT NULL) names"""
    return connect_duckdb(snapshot).sql(statement).fetchall()


def accuracy(rows) -> float:
    return np.mean(
        [label == predicted for _, label, predicted in rows if label is not None]
    )


def test_categories_are_predicted_from_names(spark, snapshot, given):
    rows = collect_rows(models.category_classifier(spark, snapshot))
    assert_rows(
        [row[:2] for row in rows],
        most_frequent_values(snapshot, "category", "category IS NOT NULL"),
    )
    assert {row[2] for row in rows} <= set(read_sales(snapshot).category.dropna())
    if snapshot == given:
        assert accuracy(rows) > 0.8


def test_category_classifier_has_no_target_leakage(spark):
    other_labels = dict.fromkeys(["чипсы сыр", "чипсы лук", "чипсы краб"], "Чипсы")
    other_labels |= dict.fromkeys(["орехи соль", "ОРЕХ. мёд"], "Орехи")
    for target_label in ("Чипсы", "Своя", None):
        labels = {**other_labels, "орехи редкие": target_label, "": target_label}
        sales_df = sales_frame(
            spark,
            [
                sale(product_name=name, category=category)
                for name, category in labels.items()
            ],
        )
        assert (
            category_classifier(sales_df)
            .where("product_name = 'орехи редкие'")
            .first()
            .predicted_category
            == "Орехи"
        )


def test_names_are_matched_to_product_catalog(spark, snapshot, given):
    rows = collect_rows(models.unified_name_matching(spark, snapshot))
    in_catalog = "uni_product_name IN (SELECT uni_product_name FROM product_catalog)"
    assert_rows(
        [row[:2] for row in rows],
        most_frequent_values(snapshot, "uni_product_name", in_catalog),
    )
    catalog_names = pd.read_parquet(
        snapshot / "product_catalog.parquet"
    ).uni_product_name
    assert {row[2] for row in rows} - {None} <= set(catalog_names)
    if snapshot == given:
        assert accuracy(rows) > 0.85


def test_matching_handles_abbreviations_transliteration_and_typos_without_target_leakage(
    spark,
):
    catalog_names = [
        "Щёлкин чипсы паприка 70 г",
        "Щёлкин чипсы паприка 140 г",
        "Щёлкин чипсы сметана 70 г",
    ]
    catalog_names += [
        "Хрумка орехи соль 40 г",
        "Бумка орехи соль 40 г",
        "суперхрустящиекартофельносметанныеломтики",
    ]
    expected = {
        "ЩЁЛКИН ЧИПС.СМЕТ 70Г": catalog_names[2],
        "Schelkin паприка 140g": catalog_names[1],
        "x" * 5000 + " Хрумкв орехи соль": catalog_names[3],
        "суперхрустящиекартофельносметанныеломтикии": catalog_names[5],
        "нечто иное": None,
    }
    sales_df = sales_frame(
        spark,
        [
            sale(product_name=name, uni_product_name=catalog_names[0])
            for name in expected
        ],
    )
    products_df = spark.createDataFrame(
        [(name,) for name in catalog_names], "uni_product_name string"
    )
    assert (
        dict(unified_name_matching(sales_df, products_df).drop("known_name").collect())
        == expected
    )


def test_segments_converge_with_low_within_cluster_variance(spark, snapshot):
    result_df = (
        models.outlet_segments(spark, snapshot)
        .toPandas()
        .set_index(OUTLET_KEY)
        .sort_index()
    )
    sales_df = read_sales(snapshot).query("sales_rub > 0")
    revenue = sales_df.pivot_table(
        "sales_rub", OUTLET_KEY, "category", "sum", fill_value=0
    ).sort_index()
    profiles = revenue.div(revenue.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_df.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(result_df.index) == list(profiles.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert np.allclose(result_df.total_sales_rub, revenue.sum(axis=1))
    assert np.allclose(
        result_df.distance,
        distances[np.arange(len(result_df)), result_df.segment],
        atol=1e-9,
    )
    assert (result_df.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (result_df.distance**2).sum() < 0.65 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segments_avoid_feature_collisions_with_hundreds_of_categories(spark):
    colliding_categories = (
        spark.range(5000)
        .selectExpr("'c' || id AS name")
        .where("pmod(hash(name), 256) = 0")
        .take(5)
    )
    rows = [
        sale(
            trade_point=f"{n % 5}.{n}",
            category=colliding_categories[n % 5].name,
            sales_rub=90.0,
        )
        for n in range(300)
    ]
    rows += [sale(trade_point=f"{n % 5}.{n}", category=f"rare {n}") for n in range(300)]
    result = segments.outlet_segments(sales_frame(spark, rows)).collect()
    assert (
        len({(row.trade_point[0], row.segment) for row in result})
        == len({row.segment for row in result})
        == 5
    )


def test_five_distinct_profiles_produce_five_segments(spark):
    rows = [sale(trade_point=f"T{n}", category=f"c{min(n, 4)}") for n in range(60)]
    result = collect_rows(
        segments.outlet_segments(sales_frame(spark, rows)).select("segment", "distance")
    )
    assert sorted(Counter(segment for segment, _ in result).values()) == [
        1,
        1,
        1,
        1,
        56,
    ]
    assert all(math.isclose(distance, 0, abs_tol=1e-12) for _, distance in result)


def test_recommendations_beat_popularity_baseline(spark, snapshot, given):
    outlet_groups = (
        models.assortment_recommendations(spark, snapshot)
        .toPandas()
        .sort_values("rank")
        .groupby(OUTLET_KEY)
    )
    recommendations = dict(outlet_groups.uni_product_name.agg(set))
    ranks = dict(outlet_groups["rank"].agg(list))
    sales_df = (
        read_sales(snapshot)
        .query("sales_units > 0")
        .dropna(subset=[*OUTLET_KEY, "uni_product_name", "year"])
    )
    train_products = dict(
        sales_df.query("year < 2025").groupby(OUTLET_KEY).uni_product_name.agg(set)
    )
    held_out_products = dict(
        sales_df.query("year >= 2025").groupby(OUTLET_KEY).uni_product_name.agg(set)
    )
    outlet_counts = Counter(
        product for products in train_products.values() for product in products
    )
    popularity_ranking = sorted(
        outlet_counts, key=lambda product: (-outlet_counts[product], product)
    )

    model_hits = baseline_hits = 0
    for outlet, sold_products in train_products.items():
        candidates = [
            product for product in popularity_ranking if product not in sold_products
        ]
        recommended = recommendations.get(outlet, set())
        assert recommended <= set(candidates) and len(recommended) == min(
            5, len(candidates)
        )
        assert ranks.get(outlet, []) == list(range(1, len(recommended) + 1))
        model_hits += len(recommended & held_out_products.get(outlet, set()))
        baseline_hits += len(set(candidates[:5]) & held_out_products.get(outlet, set()))
    assert set(recommendations) <= set(train_products)
    if snapshot == given:
        assert model_hits >= 2 * baseline_hits


@pytest.mark.parametrize(
    "query",
    [
        models.demand_forecast,
        models.cost_imputation,
        models.category_classifier,
        models.unified_name_matching,
        models.outlet_segments,
        models.assortment_recommendations,
    ],
)
def test_empty_input_returns_empty_result(spark, empty, query):
    assert query(spark, empty).isEmpty()

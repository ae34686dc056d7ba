"""Tests for reports against hand-computed results, covering nulls, ties and boundary values."""

from datetime import date

import pytest

from shelflake.operators import assortment, master_data, pricing, trends
from shelflake.operators.conform import conform_sales
from tests.builders import sale, sales_frame
from tests.compare import assert_rows


@pytest.fixture
def sales(spark):
    """Return a factory that builds a silver DataFrame from space-separated column names and one tuple per row."""
    return lambda cols, *rows: sales_frame(
        spark, [sale(**dict(zip(cols.split(), row, strict=True))) for row in rows]
    )


def test_monthly_growth_is_null_when_previous_month_is_missing(sales):
    rows = [
        (2024, 1, 10.0),
        (2024, 2, 0.004),
        (2024, 3, 30.0),
        (2024, 12, 40.0),
        (2025, 1, 20.0),
        (2025, 13, 1.0),
    ]
    assert_rows(
        trends.monthly_growth(sales("year month sales_rub", *rows)).drop(
            "retail_chain", "brand", "total_sales_rub"
        ),
        [
            (2024, 1, None, None, 10.0, 10.0),
            (2024, 2, 0.0004, None, 10.004, 10.004),
            (2024, 3, None, None, 40.004, 40.004),
            (2024, 12, None, None, 80.004, 80.004),
            (2025, 1, 0.5, 2.0, 20.0, 90.004),
        ],
    )


def test_brands_with_equal_revenue_share_a_rank(sales):
    rows = [
        ("c", "a", 40.0),
        ("c", "b", 40.0),
        ("c", "d", 20.0),
        ("c", "d", -20.0),
        ("c", None, 50.0),
    ]
    shares = trends.brand_market_share(sales("category brand sales_rub", *rows))
    expected = [("a", 0.4, 1, 0.36), ("b", 0.4, 1, 0.36), ("d", 0.2, 3, 0.36)]
    assert_rows(
        shares.select("brand", "revenue_share", "rank", "concentration"), expected
    )


def test_product_on_abc_boundary_gets_lower_class(sales):
    df = sales(
        "product_name sales_rub",
        ("b", 40.0),
        ("a", 40.0),
        ("c", 15.0),
        ("d", 5.0),
        ("e", 0.0),
    )
    expected = [("a", 0.0, "A"), ("b", 0.4, "A"), ("c", 0.8, "B"), ("d", 0.95, "C")]
    assert_rows(
        trends.abc_classes(df).select("product", "share_before", "abc_class"), expected
    )


def test_like_for_like_excludes_new_and_closed_outlets(sales):
    rows = [
        ("T", 2024, 10.0),
        ("T", 2025, 15.0),
        ("shut", 2024, 7.0),
        ("shut", 2025, 0.0),
        ("new", 2025, 9.0),
    ]
    df = sales(
        "trade_point year sales_rub", *rows, (None, 2024, 1.0), (None, 2025, 1.0)
    )
    assert_rows(trends.like_for_like_growth(df), [("A", 2025, 1, 1, 15.0, 10.0, 1.5)])


def test_price_volume_bridge_values_current_units_at_prior_year_prices(sales):
    rows = [
        ("kept", 2024, 2.0, 20.0),
        ("kept", 2025, 3.0, 36.0),
        ("lost", 2024, 1.0, 7.0),
        ("new", 2025, 1.0, 9.0),
    ]
    df = sales("uni_product_name year sales_units sales_rub", *rows)
    assert_rows(
        trends.price_volume_bridge(df), [("A", 2025, 1, 27.0, 7.0, 30.0, 9.0, 45.0)]
    )


def test_distribution_is_weighted_by_total_outlet_revenue(sales):
    rows = [
        ("T1", "p", 10.0),
        ("T1", "p", 10.0),
        ("T1", None, 40.0),
        ("T2", "q", 20.0),
        ("T3", "p", 0.0),
    ]
    result = assortment.product_distribution(
        sales("trade_point uni_product_name sales_rub", *rows)
    )
    assert_rows(
        result, [("A", 2024, 1, "p", 1, 0.5, 0.75), ("A", 2024, 1, "q", 1, 0.5, 0.25)]
    )


def test_assortment_changes_and_sales_gaps_count_only_active_months(sales):
    products_by_month = {1: "pq", 2: "q", 5: "r", 6: "pq"}
    rows = [
        ("T", month, product)
        for month, products in products_by_month.items()
        for product in products
    ]
    df = sales("trade_point month uni_product_name", *rows, rows[0])
    changes = assortment.assortment_changes(df).drop(
        "retail_chain", "trade_point", "year"
    )
    assert_rows(
        changes, [(1, 0, 2, 0, 0), (2, 1, 0, 0, 1), (5, 0, 1, 0, 1), (6, 0, 0, 2, 1)]
    )
    assert_rows(
        assortment.sales_gaps(df),
        [("A", "T", "p", date(2024, 1, 1), date(2024, 6, 1), 2)],
    )


def test_frequent_assortments_require_min_support_of_ten_outlets(sales):
    rows = [
        (f"T{n}", brand)
        for brand, outlet_count in {"b": 20, "a": 10, "c": 9}.items()
        for n in range(outlet_count)
    ]
    expected = [(["b"], 1, 20, 1.0), (["a"], 1, 10, 0.5), (["a", "b"], 2, 10, 0.5)]
    assert_rows(
        assortment.frequent_assortments(sales("trade_point brand", *rows)), expected
    )


def test_price_outlier_thresholds_are_exclusive(sales):
    rows = (
        [("p", price) for price in (3.9, 4.0, 10.0, 14.0, 36.0, 36.1)]
        + [("few", 1.0)] * 3
        + [("few", 99.0)]
    )
    result = pricing.price_outliers(sales("uni_product_name sales_rub", *rows))
    assert_rows(
        result.select("unit_price", "median_price"), [(3.9, 12.0), (36.1, 12.0)]
    )


def test_pack_weights_are_normalized_before_grouping(sales):
    df = sales(
        "grammage",
        ["70"],
        ["0,07 кг"],
        ["2x35"],
        ["69.5гр"],
        ["вес"],
        ["1001 кг"],
        ["0"],
    )
    expected = [
        (None, 70, 4.0, 40.0, 1000 / 7),
        (None, None, 2.0, 20.0, None),
        (None, 0, 1.0, 10.0, None),
    ]
    assert_rows(pricing.pack_weight_sales(df), expected)


def test_elasticity_ignores_differences_between_outlets(sales):
    observations = [
        ("T1", 4.0, 4.0),
        ("T1", 1.0, 2.0),
        ("T2", 40.0, 400.0),
        ("T2", 10.0, 200.0),
        ("T3", 1.0, 1.0),
    ] * 6
    rows = [("p", *row) for row in observations] + [
        ("short", *row) for row in observations[1:]
    ]
    result = pricing.price_elasticity(
        sales("uni_product_name trade_point sales_units sales_rub", *rows)
    )
    assert_rows(result, [("p", 30, -2.0)])


def test_promotion_requires_discount_above_ten_percent(sales):
    months = [
        (1, 2.0, 20.0),
        (2, 4.0, 40.0),
        (3, 4.0, 40.0),
        (4, 10.0, 90.0),
        (5, 6.0, 48.0),
        (5, 6.0, 48.0),
    ]
    rows = [("p", "T", *month) for month in months] + [
        ("p", "short", *month) for month in months[2:]
    ]
    result = pricing.promotion_uplift(
        sales("uni_product_name trade_point month sales_units sales_rub", *rows)
    )
    assert_rows(result, [("A", "p", 2024, 1, 12.0, 96.0, 120.0, 5.0, 2.4)])


def test_conform_sales_deduplicates_before_standardizing(spark, sales):
    rows = [("Ёж", "70", "p", "own")] * 2 + [
        ("еж ", "0,07 кг", "p", "own"),
        ("Я", "вес", "p", None),
    ]
    df = sales(
        "brand grammage uni_product_name category", *rows, (None, None, None, None)
    )
    catalog_rows = [
        (2, "p", "later", "later"),
        (1, "p", "first", None),
        (0, None, "nameless", None),
    ]
    products = spark.createDataFrame(
        catalog_rows, ["product_id", "uni_product_name", "category", "category_2"]
    )
    assert_rows(
        conform_sales(df, products).select(
            "brand", "grammage", "category", "category_2", "changed_count"
        ),
        [
            ("Ёж", "70", "own", None, 0),
            ("Ёж", "70", "own", None, 2),
            ("Я", "вес", "first", None, 1),
            (None, None, None, None, 0),
        ],
    )


def test_outlet_history_creates_new_version_when_city_reverts(sales):
    rows = [(1, "x"), (2, "x"), (2, "y"), (4, "y"), (4, "y"), (4, "x"), (9, "x")]
    history = master_data.outlet_history(
        sales("trade_point month city", *(("T", *row) for row in rows))
    )
    january, april, september = (date(2024, month, 1) for month in (1, 4, 9))
    expected = [
        (1, "x", january, april),
        (2, "y", april, september),
        (3, "x", september, None),
    ]
    assert_rows(history.select("version", "city", "valid_from", "valid_to"), expected)


def test_entity_resolution_matches_within_chain_and_ignores_null_keys(sales):
    names = [
        ("A", "n", "b"),
        ("A", "n", "c"),
        ("B", "m", "c"),
        ("B", "m", "a"),
        ("C", "n", "d"),
        ("A", None, "d"),
    ]
    products = master_data.product_identity_groups(
        sales("retail_chain product_name uni_product_name", *names)
    )
    assert_rows(products, [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)])
    outlets = [
        ("A", "2", "r"),
        ("A", "1", "r"),
        ("B", "0", "r"),
        ("A", "3", None),
        ("A", "4", None),
    ]
    df = sales(
        "retail_chain trade_point region city address",
        *((*outlet, "c", "a") for outlet in outlets),
    )
    expected = [
        ("A", "1", "1", 2),
        ("A", "2", "1", 2),
        ("B", "0", "0", 1),
        ("A", "3", "3", 1),
        ("A", "4", "4", 1),
    ]
    assert_rows(master_data.outlet_identity_groups(df), expected)

"""Tests for distributed and approximate algorithms against brute-force reference results."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelflake.operators import price_levels, sampling, similarity
from shelflake.operators.assortment import outlet_reach, outlet_sketches
from shelflake.operators.graph import find_linked_groups
from shelflake.operators.pricing import exact_median
from shelflake.operators.ranking import running_total, with_previous
from shelflake.queries import assortment, marts, pricing
from shelflake.schema import DEFAULT_CHAIN
from shelflake.session import settings
from tests.builders import sale, sales_frame
from tests.compare import assert_rows, connect_duckdb, collect_rows


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_running_total_and_lag_cross_partition_boundaries(spark, many_slices):
    groups = {"hot": range(500), None: range(90), "lone": range(1)}
    df = spark.createDataFrame(
        [(key, n) for key, values in groups.items() for n in values],
        "key string, n long",
    )
    assert_rows(
        running_total(df, ["key"], [F.desc("n")], "n").select(
            "key", "n", "total_before", "group_total"
        ),
        [
            (key, n, cumulative_sum - n, sum(values))
            for key, values in groups.items()
            for n, cumulative_sum in zip(values[::-1], accumulate(values[::-1]))
        ],
    )
    assert_rows(
        with_previous(df, ["key"], ["n"], ["n"]).select("key", "n", "previous.n"),
        [
            (key, n, n - 1 if n else None)
            for key, values in groups.items()
            for n in values
        ],
    )


def test_medians_are_exact(spark, many_slices):
    rng = random.Random(1)
    groups = [[1.0, 1000.0], [5.0], [2.0, 2.0, 2.0, 9.0], [1e-300, 1.0, 1e300]]
    groups += [[rng.uniform(10, 10.1) for _ in range(1000)]]
    groups += [
        [rng.choice([1.0, 1.001, 2.0, 3.0]) for _ in range(size)]
        for size in range(1, 30)
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = spark.createDataFrame(rows, "key int, x double")
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in enumerate(groups)
    ]
    assert sorted(collect_rows(exact_median(df, ["key"], "x"))) == expected


def test_connected_components_handle_long_paths_and_hot_keys(spark):
    path_nodes = list(range(100, 228))
    random.Random(2).shuffle(path_nodes)
    node_links = [
        (node, position + offset)
        for position, node in enumerate(path_nodes)
        for offset in (0, 1)
    ]
    node_links += [(node, -1) for node in range(1000, 1400)] + [(1, None), (2, None)]
    assert_rows(
        find_linked_groups(
            spark.createDataFrame(node_links, "node long, link long"), ["link"]
        ),
        [
            (node, min(group), len(group))
            for group in (path_nodes, range(1000, 1400), [1], [2])
            for node in group
        ],
    )


def check_similar_pairs(actual, outlet_products):
    assortments = defaultdict(set)
    for chain, code, product in outlet_products:
        assortments[chain, code].add(product)
    eligible_outlets = sorted(
        outlet for outlet, products in assortments.items() if len(products) >= 10
    )
    jaccard_scores = {
        (*a, *b): len(assortments[a] & assortments[b])
        / len(assortments[a] | assortments[b])
        for a, b in combinations(eligible_outlets, 2)
    }
    expected = {
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.6
    }
    assert expected and len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_similar_outlets_query(spark, snapshot):
    statement = """SELECT retail_chain, trade_point, uni_product_name FROM silver_sales
        WHERE retail_chain || trade_point || uni_product_name IS NOT NULL AND sales_units > 0"""
    outlet_products = connect_duckdb(snapshot).sql(statement).fetchall()
    check_similar_pairs(
        collect_rows(assortment.similar_outlets(spark, snapshot)), outlet_products
    )


def test_tiling_large_buckets_preserves_similar_pair_recall(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_SIZE", 3)
    rng = random.Random(3)
    assortments = [range(12)] * 15 + [rng.sample(range(16), 12) for _ in range(30)]
    outlet_products = [
        ("A", f"T{code}", str(product))
        for code, products in enumerate(assortments)
        for product in products
    ]
    sales_df = sales_frame(
        spark,
        [
            sale(trade_point=code, uni_product_name=product)
            for _, code, product in outlet_products
        ],
    )
    check_similar_pairs(
        collect_rows(similarity.similar_outlets(sales_df)), outlet_products
    )


def test_price_levels_satisfy_geary_khamis_equations(spark, snapshot):
    result_pdf = (
        pricing.chain_price_levels(spark, snapshot).toPandas().set_index("retail_chain")
    )
    sales_pdf = pd.read_parquet(snapshot / "silver_sales.parquet").query(
        "sales_units > 0 and sales_rub > 0"
    )
    sales_pdf = sales_pdf.dropna(subset=["retail_chain", "uni_product_name"])
    is_connected = sales_pdf.retail_chain.isin(result_pdf.index)
    assert not set(sales_pdf.uni_product_name[is_connected]) & set(
        sales_pdf.uni_product_name[~is_connected]
    )
    sales_pdf = sales_pdf[is_connected].assign(
        deflated=lambda df: df.sales_rub / df.retail_chain.map(result_pdf.price_level)
    )
    by_product = sales_pdf.groupby("uni_product_name")
    common_price = by_product.deflated.transform(
        "sum"
    ) / by_product.sales_units.transform("sum")
    sales_pdf["at_common_prices"] = sales_pdf.sales_units * common_price
    by_chain = sales_pdf.groupby("retail_chain")
    assert dict(
        by_chain.sales_rub.sum() / by_chain.at_common_prices.sum()
    ) == pytest.approx(dict(result_pdf.price_level))
    assert dict(by_chain.uni_product_name.nunique()) == dict(result_pdf.product_count)
    assert result_pdf.price_level[DEFAULT_CHAIN] == 1


def test_price_levels_propagate_across_many_chains_and_enforce_memory_limit(spark):
    expected_levels = {f"{n}": 1 + n % 7 / 4 for n in range(600)}
    rows = [
        sale(
            retail_chain=chain,
            uni_product_name=f"{product}",
            sales_rub=level * (10 + product),
        )
        for chain, level in expected_levels.items()
        for product in (int(chain), int(chain) + 1)
    ]
    result_df = price_levels.chain_price_levels(sales_frame(spark, rows), "0")
    assert dict(result_df.drop("product_count").collect()) == pytest.approx(
        expected_levels
    )
    with pytest.raises(MemoryError):
        price_levels.chain_price_levels(
            sales_frame(spark, rows), "0", matrix_bytes=1 << 20
        )


def test_price_levels_propagate_through_shared_products(spark):
    prices = [
        ("A", "x", 10.0),
        ("B", "x", 20.0),
        ("B", "y", 6.0),
        ("C", "y", 9.0),
        ("alone", "z", 1.0),
    ]
    sales_df = sales_frame(
        spark,
        [
            sale(retail_chain=c, uni_product_name=p, sales_rub=rub)
            for c, p, rub in prices
        ],
    )
    assert_rows(
        price_levels.chain_price_levels(sales_df, "A"),
        [("A", 1.0, 1), ("B", 2.0, 2), ("C", 3.0, 1)],
    )
    assert_rows(price_levels.chain_price_levels(sales_df, "alone"), [("alone", 1.0, 1)])
    assert price_levels.chain_price_levels(sales_df, "absent").isEmpty()


def test_approx_outlet_reach_is_within_tolerance(spark, snapshot):
    statement = """SELECT brand, year, month, count(DISTINCT (retail_chain, trade_point)) FROM silver_sales
        WHERE brand || retail_chain || trade_point IS NOT NULL AND year + month IS NOT NULL AND sales_units > 0
        GROUP BY brand, year, ROLLUP (month)"""
    exact_counts = {
        row[:3]: row[3] for row in connect_duckdb(snapshot).sql(statement).fetchall()
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(assortment.approx_outlet_reach(spark, snapshot))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_yearly_outlet_reach_deduplicates_across_months(spark):
    constant_exprs = [
        "'b' AS brand",
        "'A' AS retail_chain",
        "2024 AS year",
        "1 AS sales_units",
    ]
    varying_exprs = ["string(id % 150000) AS trade_point", "id DIV 100000 + 1 AS month"]
    sales_df = spark.range(200_000).selectExpr(*constant_exprs, *varying_exprs)
    estimates = dict(
        outlet_reach(outlet_sketches(sales_df))
        .select("month", "outlet_estimate")
        .collect()
    )
    assert estimates == pytest.approx({1: 100_000, 2: 100_000, None: 150_000}, rel=0.05)


def test_approx_price_quantiles_are_within_rank_error(spark, snapshot):
    statement = """SELECT category, year, month, list_sort(list(sales_rub / sales_units)) FROM silver_sales
        WHERE sales_units > 0 AND sales_rub > 0 GROUP BY ALL"""
    prices_by_group = {
        row[:3]: np.array(row[3])
        for row in connect_duckdb(snapshot).sql(statement).fetchall()
    }
    actual = collect_rows(pricing.approx_price_quantiles(spark, snapshot))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for row in actual:
        prices = prices_by_group[row[:3]]
        for quantile, price in zip((0.1, 0.5, 0.9), row[4:]):
            ranks = np.flatnonzero(prices == price) + 1
            assert (
                np.abs(ranks - quantile * len(prices)).min() <= 0.01 * len(prices) + 1
            )


def test_sample_meets_quota_for_every_stratum(spark, snapshot):
    population = Counter(connect_duckdb(snapshot).sql("FROM silver_sales").fetchall())
    sample_df = marts.stratified_sample(spark, snapshot)
    assert Counter(row[:-1] for row in collect_rows(sample_df)) <= population
    statement = """SELECT retail_chain, year, month, (count(*) + 99) // 100, count(*)::DOUBLE
        FROM silver_sales GROUP BY ALL"""
    stratum_totals_df = sample_df.groupBy("retail_chain", "year", "month").agg(
        F.count("*"), F.sum("weight")
    )
    assert_rows(stratum_totals_df, connect_duckdb(snapshot).sql(statement).fetchall())


def test_sample_is_deterministic_per_seed_and_unbiased_for_duplicates(
    spark, many_slices
):
    population_df = spark.range(180_000).selectExpr(
        "if(id < 179000, -1, id % 20) AS stratum", "if(id < 60000, 0, id) AS value"
    )

    def collect_sample(df, **options):
        return Counter(
            collect_rows(sampling.stratified_sample(df, ["stratum"], **options))
        )

    sample = collect_sample(population_df)
    assert (
        sample
        == collect_sample(population_df.repartition(5), margin=0.0)
        != collect_sample(population_df, seed=1)
    )
    assert sample[-1, 0, 100.0] == pytest.approx(600, abs=80)


@pytest.mark.parametrize(
    "query",
    [
        assortment.similar_outlets,
        assortment.approx_outlet_reach,
        pricing.chain_price_levels,
        marts.stratified_sample,
    ],
)
def test_empty_input_returns_empty_result(spark, empty, query):
    assert query(spark, empty).isEmpty()

"""Find outlets with similar assortments, using MinHash LSH to avoid comparing all pairs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.sales import not_null_condition
from shelflake.joins import join_group_aggregates
from shelflake.schema import OUTLET_KEY_COLUMNS
from shelflake.session import materialize, task_slots

# Target rows per tile (salt bucket). Larger groups are salted to spread the join across tasks.
TILE_SIZE = 500


def outlet_products(sales: DataFrame) -> DataFrame:
    """Return the distinct unified product names sold by each outlet, one row per pair."""
    valid_sales = sales.filter(
        not_null_condition(*OUTLET_KEY_COLUMNS, "uni_product_name")
    ).filter("sales_units > 0")
    return valid_sales.select(*OUTLET_KEY_COLUMNS, "uni_product_name").distinct()


def outlet_assortments(products: DataFrame) -> DataFrame:
    """Collect each outlet's products into ``items``, a sorted array of 64-bit hashes (8 bytes per product)."""
    return products.groupBy(*OUTLET_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_list(xxhash64(uni_product_name))) AS items")
    )


def minhash_buckets(
    assortments: DataFrame, bands: int, rows_per_band: int, min_partitions: int = 1
) -> DataFrame:
    """Assign a ``bucket`` per assortment and band. At Jaccard similarity s, P(collision) = s ** rows_per_band."""
    minhashes = [
        f"array_min(transform(items, item -> xxhash64(item, band, {row})))"
        for row in range(rows_per_band)
    ]
    return (
        assortments.repartition(
            max(min_partitions, task_slots(assortments.sparkSession))
        )
        .withColumn("band", F.expr(f"explode(sequence(1, {bands}))"))
        .withColumn("bucket", F.expr(f"xxhash64(band, {', '.join(minhashes)})"))
        .drop("band")
    )


def _assign_tiles(
    df: DataFrame, group_key: str, row_key: str, min_size: int = 1
) -> DataFrame:
    """Salt groups of at least ``min_size`` rows, adding the group's salt count (``tiles``) and row salt (``tile``)."""
    sizes = df.groupBy(group_key).count().filter(f"count >= {min_size}")
    tiles = sizes.selectExpr(group_key, f"ceil(count / {TILE_SIZE}) AS tiles")
    return join_group_aggregates(df, tiles, [group_key]).withColumn(
        "tile", F.expr(f"pmod(xxhash64({row_key}), tiles)")
    )


def _find_similar_assortments(
    assortments: DataFrame, threshold: float, recall: float, rows_per_band: int
) -> DataFrame:
    band_miss_probability = max(1 - threshold**rows_per_band, 1e-12)
    bands = math.ceil(math.log(1 - recall) / math.log(band_miss_probability))
    hashed = minhash_buckets(assortments, bands, rows_per_band).selectExpr(
        "bucket", "id", "array_size(items) AS size"
    )
    buckets = materialize(
        _assign_tiles(materialize(hashed), "bucket", "id", min_size=2)
    )
    left = buckets.selectExpr(
        "bucket", "id AS a", "size AS size_a", "explode(sequence(0, tiles - 1)) AS tile"
    )
    right = buckets.selectExpr("bucket", "id AS b", "size AS size_b", "tile")
    candidates = (
        left.join(right, ["bucket", "tile"])
        .filter(
            f"a < b AND least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}D"
        )
        .select("a", "b")
        .distinct()
    )
    return (
        candidates.join(assortments.toDF("a", "items_a"), "a")
        .join(assortments.toDF("b", "items_b"), "b")
        .withColumn("shared", F.expr("array_size(array_intersect(items_a, items_b))"))
        .selectExpr(
            "a",
            "b",
            "shared / (array_size(items_a) + array_size(items_b) - shared) AS similarity",
        )
        .filter(f"similarity >= {threshold}D")
    )


def similar_outlets(
    sales: DataFrame,
    threshold: float = 0.6,
    min_products: int = 10,
    recall: float = 0.99,
    rows_per_band: int = 5,
) -> DataFrame:
    """Find outlet pairs, within and across chains, whose assortments have Jaccard similarity >= ``threshold``.

    Returned similarities are exact. A pair at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. Identical assortments are deduplicated for the search, then joined back to outlets.
    """
    outlets = materialize(
        outlet_assortments(outlet_products(sales))
        .filter(F.array_size("items") >= min_products)
        .select(
            F.xxhash64("items").alias("id"),
            F.struct(*OUTLET_KEY_COLUMNS).alias("outlet"),
            "items",
        )
    )
    assortments = outlets.select("id", "items").distinct()
    matches = _find_similar_assortments(
        assortments, threshold, recall, rows_per_band
    ).union(assortments.selectExpr("id", "id", "1D"))
    salted_outlets = materialize(_assign_tiles(outlets.drop("items"), "id", "outlet"))
    tiles = salted_outlets.selectExpr("id AS b", "tile").distinct()
    return (
        matches.join(tiles, "b")
        .join(salted_outlets.selectExpr("id AS a", "outlet AS one"), "a")
        .join(
            salted_outlets.selectExpr("id AS b", "tile", "outlet AS other"),
            ["b", "tile"],
        )
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other", "similarity"
        )
        .select("one.*", "other.*", "similarity")
        .toDF("chain_a", "trade_point_a", "chain_b", "trade_point_b", "similarity")
    )

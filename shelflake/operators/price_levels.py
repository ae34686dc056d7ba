"""Geary-Khamis price index for comparing chains with different assortments.

A product's reference price is its revenue per unit, deflated by each chain's price level. A chain's price level is
its revenue divided by the value of its units at reference prices. Both sets of equations are solved simultaneously.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.sales import IS_PRICED, not_null_condition
from shelflake.functions.text import map_literal
from shelflake.schema import DEFAULT_CHAIN
from shelflake.session import materialize

_PRODUCTS_PER_BLOCK = 512


def chain_price_levels(
    sales: DataFrame, base: str = DEFAULT_CHAIN, matrix_bytes: int = 256 << 20
) -> DataFrame:
    """Compute the price level (``base`` = 1) of every chain connected to ``base`` through shared products.

    Spark aggregates sales into one linear equation per chain, and the driver solves the system exactly. Raises
    ``MemoryError`` if the matrix exceeds ``matrix_bytes``; the default is enough for 5,792 chains.
    """
    valid_sales = sales.filter(
        not_null_condition("retail_chain", "uni_product_name")
    ).filter(IS_PRICED)
    product_totals = materialize(
        valid_sales.groupBy("retail_chain", "uni_product_name").agg(
            F.expr("sum(sales_units) AS units"), F.expr("sum(sales_rub) AS rub")
        )
    )
    product_counts = materialize(
        product_totals.groupBy("retail_chain").agg(F.expr("count(*) AS product_count"))
    )
    if (n_bytes := 8 * product_counts.count() ** 2) > matrix_bytes:
        raise MemoryError(
            f"The chains' equations need {n_bytes} bytes. Raise matrix_bytes, or merge spellings first."
        )
    chains = sorted(row.retail_chain for row in product_counts.collect())
    levels = (
        _solve_price_levels(
            _build_revenue_matrix(product_totals, chains), chains.index(base)
        )
        if base in chains
        else {}
    )
    level_rows = [(chains[chain_index], level) for chain_index, level in levels.items()]
    levels_df = sales.sparkSession.createDataFrame(
        level_rows, "retail_chain string, price_level double"
    )
    return levels_df.join(product_counts, "retail_chain")


def _build_revenue_matrix(product_totals: DataFrame, chains: list[str]) -> np.ndarray:
    """Build a matrix whose entry (i, j) is chain i's unit share times chain j's revenue, summed over products."""
    num_chains = len(chains)

    def compute_partial_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((num_chains, num_chains))
        for batch in batches:
            for start in range(0, batch.num_rows, _PRODUCTS_PER_BLOCK):
                block = batch["sellers"].slice(start, _PRODUCTS_PER_BLOCK)
                chain_indices, *measures = (
                    field.to_numpy() for field in block.flatten().flatten()
                )
                indices = (
                    np.repeat(np.arange(len(block)), block.value_lengths()),
                    chain_indices,
                )
                units, revenue = np.zeros((2, len(block), num_chains))
                units[indices], revenue[indices] = measures
                matrix += (units / units.sum(axis=1, keepdims=True)).T @ revenue
        nonzero_indices = np.flatnonzero(matrix)
        yield pa.record_batch(
            {"cell": nonzero_indices, "flow": matrix.flat[nonzero_indices]}
        )

    chain_index = F.try_element_at(
        map_literal({chain: i for i, chain in enumerate(chains)}, "int"), "retail_chain"
    )
    chain_sales = F.collect_list(
        F.struct(chain_index.alias("chain"), "units", "rub")
    ).alias("sellers")
    products = (
        product_totals.groupBy("uni_product_name").agg(chain_sales).select("sellers")
    )
    sums = (
        products.mapInArrow(compute_partial_matrix, "cell long, flow double")
        .groupBy("cell")
        .sum("flow")
        .toArrow()
    )
    matrix = np.zeros((num_chains, num_chains))
    matrix.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return matrix


def _solve_price_levels(matrix: np.ndarray, base: int) -> dict[int, float]:
    """Solve for price levels. Eliminating product prices leaves one equation per connected chain, linear in 1/level."""
    np.fill_diagonal(matrix, 0)
    connected = frontier = np.arange(len(matrix)) == base
    while (frontier := (matrix[frontier] != 0).any(axis=0) & ~connected).any():
        connected = connected | frontier
    non_base = [
        int(chain_index)
        for chain_index in np.flatnonzero(connected)
        if chain_index != base
    ]
    coefficients = -matrix[np.ix_(non_base, non_base)]
    np.fill_diagonal(coefficients, matrix.sum(axis=0)[non_base])
    return {
        base: 1.0,
        **dict(
            zip(
                non_base,
                (1 / np.linalg.solve(coefficients, matrix[non_base, base])).tolist(),
            )
        ),
    }

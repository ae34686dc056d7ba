"""Data Vault loads. All tables are append-only, so any historical state can be reconstructed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.keys import surrogate_key
from shelflake.joins import join_group_aggregates
from shelflake.operators import vault
from shelflake.session import (
    materialize,
    run_concurrently,
    small_tasks,
    estimate_task_count,
)
from shelflake.sources.catalog import create_namespace, create_partitioned_table
from shelflake.sources.tables import append_new, partitioned_append, read_for_update


def current_state(satellite: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest satellite row per key, excluding deleted keys."""
    non_key_columns = [name for name in satellite.columns if name not in keys]
    latest = satellite.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_columns), "load_number").alias("latest")
    )
    return latest.select(*keys, "latest.*").filter("NOT is_deleted")


def _load_hub_or_link(rows: DataFrame, table: str, key: str) -> None:
    """Append the rows whose keys are not already in the hub or link."""
    append_new(rows.withColumn("loaded_at", F.current_timestamp()), table, [key])


def _load_satellite(rows: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Append new and changed rows, plus a tombstone for each key that is no longer in the source."""
    spark = rows.sparkSession
    payload_columns = [name for name in rows.columns if name not in keys]
    rows = rows.withColumns(
        {"hash_diff": surrogate_key(*payload_columns), "is_deleted": F.lit(False)}
    )
    load_metadata = {"load_number": F.lit(1), "loaded_at": F.current_timestamp()}
    create_partitioned_table(spark, table, rows.withColumns(load_metadata).schema)
    existing = read_for_update(spark, table)
    if last_load_number := existing.selectExpr("max(load_number)").first()[0]:
        rows, version_keys = materialize(rows), [*keys, "hash_diff"]
        current = materialize(
            current_state(
                existing.select(*version_keys, "is_deleted", "load_number"), keys
            )
        )
        changed = join_group_aggregates(
            rows, current.select(*version_keys), version_keys, "left_anti"
        )
        deleted_keys = join_group_aggregates(
            current.select(*keys), rows.select(*keys), keys, "left_anti"
        )
        rows = changed.unionByName(
            deleted_keys.withColumn("is_deleted", F.lit(True)), allowMissingColumns=True
        )
        load_metadata["load_number"] = F.lit(last_load_number + 1)
    partitioned_append(rows.withColumns(load_metadata), table)


def data_vault_load(sales: DataFrame, namespace: str) -> dict[str, DataFrame]:
    """Load the current state of silver into the vault and return the vault tables. The load is idempotent."""
    with small_tasks(sales.sparkSession, estimate_task_count(sales.count())):
        return _load_tables(sales, namespace)


def _load_tables(sales: DataFrame, namespace: str) -> dict[str, DataFrame]:
    measures = materialize(vault.aggregate_sale_measures(sales))
    key_tables = {
        f"hub_{hub.name}": (vault.build_hub(measures, hub), hub.key)
        for hub in vault.HUBS
    }
    key_tables["link_sale"] = (vault.build_link(measures), vault.SALE.key)
    satellites = {
        "sat_product": (
            vault.build_attribute_satellite(sales, vault.PRODUCT),
            [vault.PRODUCT.key, "valid_from"],
        ),
        "sat_outlet": (
            vault.build_attribute_satellite(sales, vault.STORE),
            [vault.STORE.key, "valid_from"],
        ),
        "sat_supplier": (
            vault.build_supplier_satellite(measures),
            [vault.SUPPLIER.key, "year", "month"],
        ),
        "sat_sale": (
            vault.build_sale_satellite(measures),
            [vault.SALE.key, "year", "month", "record_source"],
        ),
    }
    spark = sales.sparkSession
    create_namespace(spark, namespace)
    loads = [
        partial(_load_hub_or_link, rows, f"{namespace}.{name}", key)
        for name, (rows, key) in key_tables.items()
    ]
    loads += [
        partial(_load_satellite, rows, f"{namespace}.{name}", keys)
        for name, (rows, keys) in satellites.items()
    ]
    run_concurrently(spark, loads)
    return {
        name: spark.table(f"{namespace}.{name}") for name in [*key_tables, *satellites]
    }

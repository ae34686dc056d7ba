"""The weekly pipeline, from delivered files to the marts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions.keys import is_csv_name
from shelflake.operators.normalize import STRICT_RULES, LoadRules
from shelflake.plans.landing import read_deliveries, store_deliveries
from shelflake.plans.silver import refresh_silver
from shelflake.plans.warehouse import refresh_marts, read_marts
from shelflake.schema import DEFAULT_CHAIN

log = logging.getLogger(__name__)


def weekly_refresh(
    spark: SparkSession,
    landing_dir: str,
    bronze_root: str,
    namespace: str,
    chain: str = DEFAULT_CHAIN,
    rules: LoadRules = STRICT_RULES,
) -> dict[str, DataFrame]:
    """Ingest the deliveries, rebuild ``<namespace>.sales`` from all of bronze, and rebuild the chain's marts.

    Returns the staging table and the marts by name. If no ``.csv`` file has landed, nothing is changed and the
    existing tables, if any, are returned. A failed stage stops the downstream stages. Each stage rebuilds its output
    from the previous one, so any failed or interrupted run can be recovered by rerunning it.
    """
    deliveries = read_deliveries(spark, landing_dir)
    if deliveries.filter(is_csv_name("file_name")).isEmpty():
        log.warning("No .csv file has landed in %s; nothing was changed.", landing_dir)
        return read_marts(spark, namespace)
    store_deliveries(deliveries, landing_dir, bronze_root, f"{namespace}.landing")
    refresh_silver(spark, bronze_root, f"{namespace}.sales", rules)
    return refresh_marts(spark, f"{namespace}.sales", namespace, chain)

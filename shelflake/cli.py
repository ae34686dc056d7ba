"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Each command is a function below. Positional parameters become CLI arguments and keyword-only parameters become options.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shelflake.models import (
    categories,
    costs,
    forecast,
    matching,
    recommendations,
    segments,
)
from shelflake.operators import (
    assortment,
    bronze_audit,
    gold,
    marts,
    master_data,
    price_levels,
    pricing,
    quality,
    sampling,
    silver_audit,
    similarity,
    sql,
    trends,
)
from shelflake.operators.landing import landing_keys
from shelflake.operators.normalize import LoadRules
from shelflake.plans import (
    corrections,
    incremental,
    landing,
    maintenance,
    raw_parquet,
    silver,
    vault,
    warehouse,
    weekly,
)
from shelflake.plans.master_data import product_catalog_upsert, store_directory_upsert
from shelflake.schema import DEFAULT_CHAIN, HEADER_ALIASES
from shelflake.session import build_session
from shelflake.sources.catalog import format_setting_key, table_scan
from shelflake.sources.csv import CsvFolder
from shelflake.sources.files import list_files_with_fingerprints, list_files
from shelflake.sources.jdbc import Database
from shelflake.sources.lakehouse import lakehouse_catalog
from shelflake.sources.tables import materialize_table
from shelflake.streaming import monitoring
from shelflake.streaming.folder import folder_deliveries, stream_folder_to_gold
from shelflake.streaming.ingest import ingest_on_arrival
from shelflake.streaming.inputs import run_on_trigger
from shelflake.streaming.marts import stream_product_mart


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


SALES_REPORTS = _index_by_name(
    marts.preview,
    marts.distinct_chains,
    gold.monthly_sales,
    gold.top_brands,
    gold.chain_comparison,
    gold.margin_pct,
    gold.top_products,
    gold.geo_rollup,
    gold.sales_cube,
    trends.monthly_growth,
    trends.brand_market_share,
    trends.abc_classes,
    trends.like_for_like_growth,
    trends.price_volume_bridge,
    pricing.pack_weight_sales,
    pricing.price_outliers,
    pricing.approx_price_quantiles,
    pricing.price_elasticity,
    pricing.promotion_uplift,
    price_levels.chain_price_levels,
    assortment.product_distribution,
    assortment.assortment_changes,
    assortment.sales_gaps,
    assortment.frequent_assortments,
    similarity.similar_outlets,
    master_data.outlet_history,
    master_data.product_identity_groups,
    master_data.outlet_identity_groups,
    silver_audit.column_profile,
    silver_audit.misfiled_periods,
    silver_audit.volume_anomalies,
    silver_audit.tonnage_check,
    silver_audit.spelling_variants,
    sampling.stratified_sample,
    categories.category_classifier,
    segments.outlet_segments,
    recommendations.assortment_recommendations,
)
BRONZE_AUDITS = _index_by_name(
    bronze_audit.header_audit, bronze_audit.schema_drift, bronze_audit.cast_loss_report
)
LOADS = {
    "refresh": silver.refresh_silver,
    "append": silver.append_silver,
    "merge": corrections.merge_corrected_files,
    "incremental": incremental.incremental_load,
    "quarantine": silver.quarantine_load,
    "json": silver.load_json,
}
_CHOICES = {"mode": LOADS, "report": SALES_REPORTS, "audit": BRONZE_AUDITS}


def _build_load_rules(aliases: str | None, lenient: bool = False) -> LoadRules:
    extra_aliases = (
        json.loads(Path(aliases).read_text(encoding="utf-8")) if aliases else {}
    )
    return LoadRules({**HEADER_ALIASES, **extra_aliases}, lenient=lenient)


def run_weekly(
    spark: SparkSession,
    landing_dir: str,
    bronze: str,
    namespace: str,
    *,
    chain: str = DEFAULT_CHAIN,
    aliases: str | None = None,
    lenient: bool = False,
) -> DataFrame | None:
    """Land the deliveries, rebuild silver, and rebuild one chain's marts."""
    tables = weekly.weekly_refresh(
        spark,
        landing_dir,
        bronze,
        namespace,
        chain,
        _build_load_rules(aliases, lenient),
    )
    return (
        warehouse.table_totals(tables, "sales_units", "sales_rub") if tables else None
    )


def run_land(
    spark: SparkSession, landing_dir: str, bronze: str, record_table: str
) -> DataFrame:
    """Copy new deliveries to their object keys in bronze, and record the landed files."""
    return landing.land_bronze(spark, landing_dir, bronze, record_table)


def run_load(
    spark: SparkSession,
    mode: str,
    folder: str,
    table: str,
    *,
    aliases: str | None = None,
    lenient: bool = False,
) -> None:
    """Load raw files into a silver table."""
    LOADS[mode](spark, folder, table, _build_load_rules(aliases, lenient))


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    *,
    aliases: str | None = None,
    every: str | None = None,
) -> None:
    """Ingest deliveries received since the last run, once or on an interval such as --every "20 seconds"."""

    def ingest_new_deliveries() -> None:
        deliveries = folder_deliveries(spark, landing_dir, f"{checkpoint}/deliveries")
        ingest_on_arrival(
            deliveries, table, f"{checkpoint}/stream", _build_load_rules(aliases)
        )

    run_on_trigger(spark, ingest_new_deliveries, every)


def run_watch(
    spark: SparkSession,
    landing_dir: str,
    bronze: str,
    namespace: str,
    *,
    aliases: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sync bronze, silver and the monthly totals with a landing folder, once or continuously with --every."""
    return stream_folder_to_gold(
        spark, landing_dir, bronze, namespace, _build_load_rules(aliases), every
    )


def run_monitor(
    spark: SparkSession,
    landing_dir: str,
    namespace: str,
    checkpoint: str,
    *,
    aliases: str | None = None,
) -> DataFrame:
    """Update the weekly volumes, file versions and alerts with deliveries received since the last run."""
    deliveries = folder_deliveries(spark, landing_dir, f"{checkpoint}/deliveries")
    monitoring.stream_weekly_deliveries(
        deliveries, f"{namespace}.weekly_deliveries", f"{checkpoint}/weeks"
    )
    monitoring.stream_delivery_dedup(
        deliveries, f"{namespace}.file_versions", f"{checkpoint}/versions"
    )
    monitoring.stream_quality_alerts(
        deliveries,
        f"{namespace}.alerts",
        f"{checkpoint}/alerts",
        _build_load_rules(aliases),
    )
    return table_scan(spark, f"{namespace}.alerts").orderBy(
        "arrived_at", ascending=False
    )


def run_follow(
    spark: SparkSession,
    table: str,
    mart: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> None:
    """Update the product mart for all chains with rows appended to a silver table since the last run."""
    stream_product_mart(spark.readStream.table(table), mart, checkpoint, every=every)


def run_convert(
    spark: SparkSession, folder: str, table: str, *, json_lines: bool = False
) -> None:
    """Convert raw CSV or JSON Lines files to Parquet, preserving the source column names."""
    (raw_parquet.json_to_parquet if json_lines else raw_parquet.csv_to_parquet)(
        spark, folder, table
    )


def run_conform(spark: SparkSession, table: str, products: str, target: str) -> None:
    """Rebuild the cleaned sales table for reporting."""
    warehouse.conform_sales(spark, table, products, target)


def run_marts(
    spark: SparkSession,
    table: str,
    namespace: str,
    *,
    chain: str = DEFAULT_CHAIN,
    limit: int | None = None,
) -> DataFrame:
    """Rebuild one chain's staging table and marts."""
    tables = warehouse.refresh_marts(spark, table, namespace, chain, limit)
    return warehouse.table_totals(tables, "sales_units", "sales_rub")


def run_star(spark: SparkSession, table: str, namespace: str) -> DataFrame:
    """Rebuild and validate the star schema."""
    return warehouse.build_star_schema(spark, table, namespace)


def run_vault(spark: SparkSession, table: str, namespace: str) -> DataFrame:
    """Load changes from silver into the Data Vault."""
    return warehouse.table_totals(
        vault.data_vault_load(table_scan(spark, table), namespace)
    )


def run_publish(
    spark: SparkSession,
    table: str,
    namespace: str,
    url: str,
    *,
    user: str | None = None,
    table_options: str = "",
    star: bool = False,
) -> DataFrame:
    """Replace the gold tables or star schema in the serving database. Set the password in SHELFLAKE_DB_PASSWORD."""
    password = os.environ.get("SHELFLAKE_DB_PASSWORD")
    database = Database(
        url, user, password, options={"createTableOptions": table_options}
    )
    if star:
        return warehouse.publish_star(spark, table, namespace, database)
    return warehouse.table_totals(
        warehouse.publish_gold(spark, table, namespace, database), "sales_rub"
    )


def run_lists(spark: SparkSession, table: str, products: str, stores: str) -> None:
    """Upsert the product catalog and store directory from the sales table."""
    product_catalog_upsert(table_scan(spark, table), products)
    store_directory_upsert(table_scan(spark, table), stores)


def run_dedupe(spark: SparkSession, table: str) -> None:
    """Remove duplicate rows from a silver table."""
    maintenance.dedupe_silver(spark, table)


def run_compact(
    spark: SparkSession,
    table: str,
    *,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a silver table's small data files."""
    return maintenance.compact_silver(spark, table, target_bytes)


def run_migrate(spark: SparkSession, table: str, provider: str) -> None:
    """Migrate a table to another format, such as orc, keeping its name."""
    maintenance.migrate_table_format(spark, table, provider)


def run_quality(
    spark: SparkSession, table: str, products: str, stores: str
) -> DataFrame:
    """Run the standard data quality checks on a silver table."""
    checks = quality.silver_checks(
        table_scan(spark, products), table_scan(spark, stores)
    )
    return quality.quality_report(table_scan(spark, table), checks)


def run_audit(
    spark: SparkSession, audit: str, bronze: str, *, aliases: str | None = None
) -> DataFrame:
    """Audit the files in bronze."""
    return BRONZE_AUDITS[audit](CsvFolder(spark, bronze), _build_load_rules(aliases))


def run_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Preview the landing action for each delivered file."""
    return landing_keys(landing.read_deliveries(spark, landing_dir))


def run_copies(spark: SparkSession, bronze: str) -> DataFrame:
    """Find duplicate files in bronze."""
    return bronze_audit.find_duplicate_objects(
        list_files_with_fingerprints(spark, bronze)
    )


def run_reconcile(spark: SparkSession, bronze: str, table: str) -> DataFrame:
    """Reconcile each bronze file's line count with its row count in a silver table."""
    return bronze_audit.load_reconciliation(
        CsvFolder(spark, bronze), table_scan(spark, table)
    )


def run_missing(spark: SparkSession, bronze: str, table: str) -> DataFrame:
    """List the months for which a sender has no file."""
    return silver_audit.find_missing_deliveries(
        table_scan(spark, table), list_files(spark, bronze)
    )


def run_report(spark: SparkSession, report: str, table: str) -> DataFrame:
    """Compute a report from a silver table."""
    return SALES_REPORTS[report](table_scan(spark, table))


def run_forecast(
    spark: SparkSession, table: str, year: int, month: int, *, horizon: int = 3
) -> DataFrame:
    """Forecast units per chain and category for the months after the given one."""
    return forecast.demand_forecast(table_scan(spark, table), year, month, horizon)


def run_costs(spark: SparkSession, table: str, holdout_year: int) -> DataFrame:
    """Impute missing costs from those reported before the holdout year."""
    return costs.cost_imputation(table_scan(spark, table), holdout_year)


def run_match(spark: SparkSession, table: str, products: str) -> DataFrame:
    """Suggest a unified name from the product catalog for each retailer's product name."""
    return matching.unified_name_matching(
        table_scan(spark, table), table_scan(spark, products)
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    *,
    sales: str | None = None,
    bronze: str | None = None,
    exports: str | None = None,
    parameters: str = "{}",
) -> DataFrame:
    """Run SQL, with a table exposed as "sales", or CSV and JSON folders as "bronze". Parameters are a JSON object."""
    if folders := {
        root: file_format
        for root, file_format in ((bronze, "csv"), (exports, "json"))
        if root
    }:
        return sql.raw_lake_sql(spark, folders, statement, json.loads(parameters))
    return sql.adhoc_sql(
        spark,
        statement,
        {"sales": table_scan(spark, sales)} if sales else {},
        json.loads(parameters),
    )


COMMANDS = (
    run_weekly,
    run_land,
    run_load,
    run_ingest,
    run_watch,
    run_monitor,
    run_follow,
    run_convert,
    run_conform,
    run_marts,
    run_star,
    run_vault,
    run_publish,
    run_lists,
    run_dedupe,
    run_compact,
    run_migrate,
    run_quality,
    run_audit,
    run_deliveries,
    run_copies,
    run_reconcile,
    run_missing,
    run_report,
    run_forecast,
    run_costs,
    run_match,
    run_sql,
)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(
            parameter.name, type=arg_type, choices=_CHOICES.get(parameter.name)
        )
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(option, type=arg_type, default=parameter.default)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="shelflake", description="Retail sales analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        summary = function.__doc__
        command = commands.add_parser(
            function.__name__.removeprefix("run_"), help=summary, description=summary
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(command, parameter)
        command.add_argument(
            "--output", metavar="TABLE", help="replace this table with the whole result"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.add_argument(
            "--format",
            help="the format of new tables outside a lakehouse; parquet by default",
        )
        command.add_argument(
            "--lakehouse",
            metavar="NAME=URI",
            help="attach an Iceberg REST catalog under this name",
        )
        command.add_argument(
            "--endpoint",
            metavar="URL",
            help="the lakehouse's S3 store, if it is self-hosted",
        )
        command.set_defaults(function=function)
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and print any result, saving it first if ``--output`` is set."""
    param_names = list(inspect.signature(args.function).parameters)[1:]
    result_df = args.function(
        spark, **{name: getattr(args, name) for name in param_names}
    )
    if result_df is not None:
        output_df = (
            materialize_table(result_df, args.output) if args.output else result_df
        )
        output_df.show(args.show, truncate=False)


def session_settings(args: argparse.Namespace) -> dict[str, str]:
    """Build the Spark config for a command. Tables use the Hive metastore so they persist across sessions."""
    conf = {"spark.sql.catalogImplementation": "hive"}
    if args.format:
        conf[format_setting_key("spark_catalog")] = args.format
    if args.lakehouse:
        conf |= lakehouse_catalog(*args.lakehouse.split("=", 1), args.endpoint)
    return conf | dict(setting.split("=", 1) for setting in args.conf)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    with build_session(overrides=session_settings(args)) as spark:
        execute(spark, args)

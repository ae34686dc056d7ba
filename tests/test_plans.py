"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from shelflake.joins import join_group_aggregates, prepare_lookup
from shelflake.operators import marts, trends
from shelflake.operators.normalize import match_headers, silver_rows
from shelflake.queries.snapshot import Snapshot
from shelflake.schema import PARTITION_COLUMNS
from shelflake.session import materialize_with_metrics, settings, run_concurrently
from shelflake.sources.csv import CsvFolder
from shelflake.sources.partitions import filter_partitions, partition_batches
from shelflake.sources.tables import materialize_table, materialize_tables
from tests.builders import data_files, put_files, sale, sales_frame

# Lower the broadcast and AQE thresholds so that a few megabytes behave like terabytes.
SMALL_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": 32,
}


def final_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def create_skewed_df(spark):
    """Create a skewed DataFrame in which a third of the rows share one key."""
    ids_df = spark.range(150_000, numPartitions=8)
    return ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS text"
    )


def test_all_layouts_load_in_one_scan_without_python_udfs_or_shuffle(spark, given):
    source = CsvFolder(spark, Snapshot(spark, given).restore_files())
    plan = final_plan(silver_rows(source, match_headers(source.files)))
    assert plan.count("FileScan csv") == 1
    assert not re.search("Python|MapInArrow|Exchange (hash|range|Round)", plan)


def test_tens_of_thousands_of_files_load_without_python_udfs(spark, tmp_path):
    files = {f"2024/{n % 12}/{n}": f"Sales RUB\n{n}\n" for n in range(20_500)}
    source = CsvFolder(spark, put_files(tmp_path, files))
    totals_df = silver_rows(source, match_headers(source.files)).selectExpr(
        "count(*)", "sum(sales_rub)"
    )
    assert not re.search("Python|MapInArrow", final_plan(totals_df))
    assert tuple(totals_df.collect()[0]) == (len(files), sum(range(len(files))))


def test_mart_scan_prunes_partitions_and_columns(spark, table):
    table_df = materialize_table(
        sales_frame(spark, [sale(), sale(retail_chain="B")]), table, PARTITION_COLUMNS
    )
    plan = final_plan(marts.mart_product_sales(marts.filter_chain(table_df, "A")))
    assert re.search(r"\(1 paths\).*PartitionFilters: \[.*retail_chain#\d+ = A", plan)
    assert (
        "struct<brand:string,grammage:string,flavor:string,sales_units:double,sales_rub:double>"
        in plan
    )


def test_filter_partitions_scans_only_requested_partitions(spark, table):
    rows = [
        sale(retail_chain=chain, month=month)
        for chain in ("A", None)
        for month in (1, 2)
    ]
    table_df = materialize_table(sales_frame(spark, rows), table, PARTITION_COLUMNS)
    (target_partitions,) = partition_batches(
        sales_frame(spark, [rows[0], rows[3]]).select(*PARTITION_COLUMNS)
    )
    assert "(2 paths)" in final_plan(filter_partitions(table_df, target_partitions))


@pytest.mark.parametrize(
    "report", [trends.price_volume_bridge, trends.like_for_like_growth]
)
def test_reports_scan_once_without_joins_or_single_partition_shuffle(
    spark, odd, report
):
    plan = final_plan(report(Snapshot(spark, odd).sales))
    assert plan.count("FileScan") == 1
    assert not re.search("SinglePartition|Join", plan)


def test_lookup_uses_broadcast_below_threshold_and_skew_join_above(spark):
    def build_join():
        key_counts_df = prepare_lookup(create_skewed_df(spark).groupBy("key").count())
        return (
            create_skewed_df(spark)
            .join(key_counts_df, "key")
            .agg(F.max("text"), F.max("count"))
        )

    assert "BroadcastHashJoin" in final_plan(build_join())
    with settings(spark, SMALL_DATA_CONF):
        assert "SortMergeJoin(skew=true)" in final_plan(build_join())


def test_materialize_with_metrics_runs_a_single_job(spark):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    df, metrics = materialize_with_metrics(
        spark.range(1000), "count(*)", "count_if(id < 10)", "max(int(id))"
    )
    assert scheduler.numTotalJobs() == jobs_before + 1
    assert metrics == [1000, 10, 999] and df.count() == 1000


def test_metrics_are_zero_for_input_found_empty_at_planning_or_runtime(spark):
    runtime_empty_df = spark.range(10).filter("id > 10").groupBy("id").count()
    for empty_df in (
        spark.range(0),
        spark.range(10).limit(0),
        runtime_empty_df,
        spark.range(10).join(runtime_empty_df, "id"),
    ):
        assert materialize_with_metrics(empty_df, "count(*)", "max(id)")[1] == [0, 0]


def test_join_group_aggregates_uses_skew_join(spark):
    with settings(spark, SMALL_DATA_CONF):
        joined_df = join_group_aggregates(
            create_skewed_df(spark),
            create_skewed_df(spark).groupBy("key").count(),
            ["key"],
        )
        assert "SortMergeJoin(skew=true)" in final_plan(
            joined_df.agg(F.max("text"), F.max("count"))
        )


def test_write_splits_only_skewed_partitions_across_tasks(spark, table):
    with settings(spark, SMALL_DATA_CONF):
        materialize_table(
            create_skewed_df(spark).filter("key IN (0, 2)"), table, ["key"]
        )
    files = data_files(spark, table)
    assert (
        sum("key=0" in path for path in files)
        > 1
        == sum("key=2" in path for path in files)
    )


def test_jobs_restore_session_config(spark, namespace):
    conf_before = spark.conf.getAll
    materialize_table(
        sales_frame(spark, [sale()]), f"{namespace}.sales", PARTITION_COLUMNS
    )
    materialize_tables(
        spark,
        namespace,
        {f"t{exponent}": spark.range(10**exponent) for exponent in range(6)},
    )
    with pytest.raises(ZeroDivisionError), settings(
        spark, {"spark.sql.caseSensitive": True}
    ):
        run_concurrently(spark, [lambda: 1 / 0])
    assert spark.conf.getAll == conf_before

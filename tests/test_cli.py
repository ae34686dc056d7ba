"""Tests for the command-line interface."""

import json
import uuid

import pytest

from shelflake.cli import build_parser, execute, session_settings
from shelflake.queries.snapshot import Snapshot
from shelflake.session import settings
from shelflake.sources.catalog import default_provider
from tests.builders import make_csv_export, put_files
from tests.compare import assert_rows


@pytest.fixture
def run(spark):
    return lambda *argv: execute(spark, build_parser().parse_args(map(str, argv)))


def test_land_load_and_query_end_to_end(spark, run, tmp_path, namespace, table, capsys):
    landing_dir = put_files(
        tmp_path / "in", {"a_may_2024.csv": 'Chain,Sales RUB\nA,"1,5"\nB,2\n'}
    )
    aliases_path = tmp_path / "aliases.json"
    aliases_path.write_text(json.dumps({"Chain": "retail_chain"}))
    run("land", landing_dir, tmp_path / "bronze", f"{namespace}.landing")
    run("audit", "header_audit", tmp_path / "bronze")
    assert "|Chain " in capsys.readouterr().out
    run(
        "load",
        "refresh",
        tmp_path / "bronze",
        table,
        "--aliases",
        aliases_path,
        "--lenient",
    )
    statement = "SELECT month, sales_rub FROM sales WHERE retail_chain = :chain"
    run(
        "sql",
        statement,
        "--sales",
        table,
        "--parameters",
        '{"chain": "A"}',
        "--output",
        f"{namespace}.answer",
    )
    assert_rows(spark.table(f"{namespace}.answer"), [(5, 1.5)])


def test_options_are_passed_to_jobs(spark, run, odd, namespace, capsys):
    table = Snapshot(spark, odd).register("silver_sales")
    run("marts", table, namespace, "--limit", 7)
    assert spark.table(f"{namespace}.stg_sales").count() == 7
    run(
        "forecast", table, 2024, 12, "--horizon", 1, "--output", f"{namespace}.forecast"
    )
    assert_rows(
        spark.table(f"{namespace}.forecast").select("year", "month").distinct(),
        [(2025, 1)],
    )
    run(
        "publish", table, namespace, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    assert "chain_comparison" in capsys.readouterr().out


def test_streaming_commands_populate_mart_and_alerts(
    spark, run, tmp_path, namespace, table
):
    landing_dir = put_files(
        tmp_path / "in",
        {
            "a_may_2024.csv": make_csv_export(",A,1", ",A,2"),
            "misnamed.csv": make_csv_export(),
        },
    )
    run("ingest", landing_dir, table, tmp_path / "ingest")
    run("follow", table, f"{namespace}.mart", tmp_path / "follow")
    run("monitor", landing_dir, namespace, tmp_path / "monitor")
    assert_rows(
        spark.table(f"{namespace}.mart").select("retail_chain", "total_sales_rub"),
        [("A", 3.0)],
    )
    assert_rows(
        spark.table(f"{namespace}.alerts").select("file_name", "alert"),
        [("misnamed.csv", "bad_name")],
    )


def test_audit_commands_run_on_real_directories(spark, run, tmp_path, empty, namespace):
    def run_audit(*argv):
        run(*argv, "--output", f"{namespace}.result")
        return spark.table(f"{namespace}.result")

    landing_dir = put_files(
        tmp_path / "in", {"a_may_2024.csv": "", "1@5/a_may_2024.csv": ""}
    )
    assert_rows(
        run_audit("deliveries", landing_dir).select("upload_id", "status"),
        [(None, "current"), (1, "superseded")],
    )
    bronze_dir = put_files(
        tmp_path / "bronze",
        dict.fromkeys(["2024/april/a", "2024/june/a"], make_csv_export(",A,1")),
    )
    table = Snapshot(spark, empty).register("silver_sales")
    assert_rows(
        run_audit("copies", bronze_dir).select("object_key", "original_key"),
        [("2024/june/a", "2024/april/a")],
    )
    assert_rows(
        run_audit("reconcile", bronze_dir, table).select("bronze_lines", "status"),
        [(1, "not_loaded")] * 2,
    )
    assert_rows(run_audit("missing", bronze_dir, table), [("a", 2024, 5)])


def test_default_table_format_is_resolved_per_catalog(spark):
    argv = [
        "dedupe",
        "sales",
        "--format",
        "orc",
        "--lakehouse",
        "lake=http://catalog.invalid",
    ]
    conf = session_settings(build_parser().parse_args(argv))
    assert conf["spark.sql.catalog.lake.uri"] == "http://catalog.invalid"
    with settings(
        spark,
        {
            key: value
            for key, value in conf.items()
            if key.startswith("spark.shelflake.")
        },
    ):
        assert [
            default_provider(spark, name)
            for name in ("lake.silver.sales", "lake.sales")
        ] == ["iceberg", "orc"]


def test_rejects_unknown_report(run):
    with pytest.raises(SystemExit):
        run("report", "no_such_report", "sales")

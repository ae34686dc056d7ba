"""Streaming jobs produce the same tables regardless of micro-batch boundaries, arrival order and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from shelflake.operators.marts import PRODUCT_GRAIN, sales_summary
from shelflake.queries import streams
from shelflake.schema import SILVER_SCHEMA
from shelflake.session import settings
from shelflake.sources import tables
from shelflake.streaming import folder, ingest, marts, monitoring
from shelflake.streaming.folder import folder_deliveries
from shelflake.streaming.inputs import DELIVERY_SCHEMA, parquet_stream, run_on_trigger
from tests.builders import (
    SimulatedCrash,
    make_csv_export,
    put_files,
    sale,
    sales_frame,
    stopped_at,
    stopped_while_swapping,
    write_table,
)
from tests.compare import assert_rows, connect_duckdb, collect_rows
from tests.odd_data import START


class DeliveryLog:
    """A streaming source of deliveries, stored as one Parquet file per micro-batch."""

    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.folder = tmp_path / "log"
        self.batches = 0
        self.checkpoint = str(tmp_path / "checkpoint")

    def add(self, *deliveries):
        rows = [
            {
                "upload_id": upload_id,
                "file_name": name,
                "arrived_at": START + timedelta(days=days),
                "content": content,
            }
            for upload_id, name, days, content in deliveries
        ]
        self.batches += 1
        write_table(self.folder / f"{self.batches}.parquet", "landing_files", rows)

    def run(self, job, table):
        job(
            parquet_stream(self.spark, self.folder, DELIVERY_SCHEMA, files_per_batch=1),
            table,
            self.checkpoint,
        )


def wait_for(path):
    deadline = time.monotonic() + 90
    while not path.exists():
        assert time.monotonic() < deadline, f"{path} did not appear"
        time.sleep(0.1)


def test_ingest_keeps_latest_delivery_across_batches_and_replay(spark, tmp_path, table):
    log = DeliveryLog(spark, tmp_path)
    log.add(
        *[
            (n, f"{sender}_may_2024.csv", 5, make_csv_export("2024-05-01,A,1"))
            for n, sender in enumerate("abc")
        ]
    )
    log.run(ingest.ingest_on_arrival, table)
    log.add(
        (4, "a_may_2024.csv", 1, make_csv_export("2024-05-01,A,2")),
        (5, "b_may_2024.csv", 5, make_csv_export("2024-06-01,B,3")),
        (6, "c_may_2024.csv", 6, "what\n1\n"),
        (7, "misnamed.csv", 6, ""),
    )
    with stopped_at(
        ingest, "apply_indexed_correction", ingest.apply_indexed_correction
    ):
        log.run(ingest.ingest_on_arrival, table)
    log.run(ingest.ingest_on_arrival, table)
    assert_rows(
        spark.table(table).select("source_file", "sales_rub"),
        [("2024/may/a", 1.0), ("2024/may/b", 3.0)],
    )
    rejections = spark.table(f"{table}_deliveries_rejections")
    assert_rows(
        rejections,
        [
            (6, "c_may_2024.csv", "what", "unknown_header"),
            (7, "misnamed.csv", None, "bad_name"),
        ],
    )


def test_ingest_loads_new_and_overwritten_files(spark, tmp_path, table):
    initial = {
        "1@10/a b_may_2024.csv": 1,
        "c_june_2024.csv": 3,
        "d_june_2024.csv": 4,
        "e_june_2024.csv": 5,
    }
    updates = {
        "2@20/a b_may_2024.csv": 2,
        "d_june_2024.csv": 9,
        "e_june_2024.csv": None,
    }
    for revenues in (initial, updates):
        files = {
            name: f"Sales RUB\n{revenue}\n" if revenue else ""
            for name, revenue in revenues.items()
        }
        landing_dir = put_files(tmp_path / "in", files)
        # Simulate a copy that preserves timestamps: the correction has an older mtime than the file it replaces.
        os.utime(f"{landing_dir}/d_june_2024.csv", (len(revenues),) * 2)
        deliveries = folder_deliveries(spark, landing_dir, str(tmp_path / "log"))
        ingest.ingest_on_arrival(deliveries, table, str(tmp_path / "checkpoint"))
    expected = [("2024/may/a b", 2.0), ("2024/june/c", 3.0), ("2024/june/d", 9.0)]
    assert_rows(spark.table(table).select("source_file", "sales_rub"), expected)


def test_run_on_trigger_repeats_until_action_fails(spark):
    action = mock.Mock(side_effect=[None, None, SimulatedCrash("stopped by the test")])
    with pytest.raises(Exception, match="stopped by the test"):
        run_on_trigger(spark, action, "100 milliseconds")
    assert action.call_count == 3


def test_product_mart_aggregates_each_row_exactly_once(spark, tmp_path, table):
    batches = [
        [sale(), sale(retail_chain=""), sale(brand="b")],
        [sale(), sale(retail_chain=None, sales_rub=None)],
    ]

    def run_stream():
        stream = parquet_stream(spark, tmp_path / "rows", SILVER_SCHEMA)
        marts.stream_product_mart(
            stream, table, str(tmp_path / "checkpoint"), buckets=2
        )

    sales_frame(spark, batches[0]).write.parquet(
        str(tmp_path / "rows"), "append", ["brand"]
    )
    run_stream()
    sales_frame(spark, batches[1]).write.parquet(
        str(tmp_path / "rows"), "append", ["brand"]
    )
    with stopped_while_swapping(table):
        run_stream()
    run_stream()
    expected = sales_summary(
        sales_frame(spark, batches[0] + batches[1]), "retail_chain", *PRODUCT_GRAIN
    )
    assert_rows(spark.table(table).drop("bucket"), expected)


def test_late_deliveries_are_aggregated_by_utc_event_week(spark, tmp_path, table):
    log = DeliveryLog(spark, tmp_path)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        log.add((1, "a.csv", 0, "я"), (2, "b.txt", 50, "x" * 1_000_001))
        log.run(monitoring.stream_weekly_deliveries, table)
        log.add((3, "a.csv", -6, "xy"))
        log.run(monitoring.stream_weekly_deliveries, table)
    assert_rows(
        spark.table(table),
        [(date(2026, 1, 26), 2, 2, 4, 0), (date(2026, 3, 23), 1, 0, 1_000_001, 1)],
    )


def test_dedup_drops_duplicate_deliveries_regardless_of_lateness(
    spark, tmp_path, table
):
    log = DeliveryLog(spark, tmp_path)
    log.add((1, "a.csv", 0, "x"))
    log.run(monitoring.stream_delivery_dedup, table)
    log.add(
        (2, "a.csv", 400, "x"),
        (3, "b.csv", 400, "x"),
        (4, "a.csv", 400, ""),
        (5, "a.txt", 0, "y"),
    )
    log.run(monitoring.stream_delivery_dedup, table)
    assert_rows(spark.table(table).select("upload_id"), [(1,), (3,), (4,)])


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path, table):
    log = DeliveryLog(spark, tmp_path)
    log.add((1, "a.csv", 0, "x"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            log.run, partial(monitoring.stream_delivery_dedup, every="1 second"), table
        )
        try:
            wait_for(Path(log.checkpoint, "commits", "0"))
            log.add((2, "a.csv", 1, "y"))
            wait_for(Path(log.checkpoint, "commits", "1"))
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert_rows(spark.table(table).select("upload_id"), [(1,), (2,)])


def test_dedup_emits_each_file_version_in_snapshot_once(spark, snapshot):
    emitted_rows = collect_rows(streams.stream_delivery_dedup(spark, snapshot))
    statement = """SELECT file_name, sha256(content), strlen(content), upload_id
        FROM landing_files WHERE ends_with(file_name, '.csv')"""
    deliveries = set(connect_duckdb(snapshot).sql(statement).fetchall())
    assert set(emitted_rows) <= deliveries
    assert_rows([row[:2] for row in emitted_rows], {row[:2] for row in deliveries})


def test_replayed_batch_does_not_duplicate_alerts(spark, tmp_path, table):
    log = DeliveryLog(spark, tmp_path)
    log.add(
        (1, "a.csv", 0, make_csv_export(",A,1")),
        (2, "a_may_2024.csv", 0, make_csv_export(",A,1")),
    )
    log.add((3, "a_may_2024.csv", 0, make_csv_export(",A,x")))
    with stopped_at(monitoring, "append_new", tables.append_new):
        log.run(monitoring.stream_quality_alerts, table)
    log.run(monitoring.stream_quality_alerts, table)
    assert_rows(
        spark.table(table).select("upload_id", "alert"),
        [(1, "bad_name"), (3, "lost_values")],
    )

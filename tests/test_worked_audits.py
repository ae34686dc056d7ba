"""Tests for audit queries on small synthetic datasets, with hand-computed expected results."""

from datetime import timedelta

import pytest

from shelflake.queries import audits, landing, master_data
from tests.builders import make_csv_export, sale, write_snapshot
from tests.compare import assert_rows
from tests.odd_data import START

DATED_CSV = make_csv_export("2024-01-01,A,1", '1.1.2024,A,"1,5"', "2024-02-30,A,")
FILES = {
    "2024/january/a": DATED_CSV,
    "2024/april/a": "Сеть,Brand\nA,b\n",
    "2024/may/a": "Retail,Сеть, BRAND\n",
    "copy": DATED_CSV,
    "empty": "",
    "void": "",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a snapshot built from FILES and the given tables."""
    objects = [
        {"object_key": key, "modified_at": START, "content": content}
        for key, content in FILES.items()
    ]

    def run_query(query, **tables):
        return query(
            spark,
            write_snapshot(tmp_path / query.__name__, bronze_objects=objects, **tables),
        )

    return run_query


def test_reports_header_mappings_and_schema_drift(run):
    assert_rows(
        run(audits.header_audit),
        [
            ("Period", 2, "period", None, 0),
            ("Retail", 3, "retail_chain", None, 1),
            ("Sales RUB", 2, "sales_rub", None, 0),
            ("Сеть", 2, "retail_chain", None, 1),
            ("Brand", 1, "brand", None, 0),
            (" BRAND", 1, None, "brand", 0),
        ],
    )
    changes = [("brand", "added"), ("period", "dropped"), ("sales_rub", "dropped")]
    assert_rows(
        run(audits.schema_drift),
        [("a", "2024/april/a", "2024/january/a", *change) for change in changes],
    )


def test_detects_cast_failures_and_duplicate_files(run):
    cast_failures = run(audits.cast_loss_report).filter("source_file = 'copy'")
    assert_rows(
        cast_failures,
        [("copy", "period", 3, 2, "1.1.2024"), ("copy", "sales_rub", 2, 1, "1,5")],
    )
    assert_rows(
        run(audits.duplicate_objects), [("copy", "2024/january/a", 2, len(DATED_CSV))]
    )


def test_reconciles_source_files_with_silver_rows(run):
    rows = [
        sale(),
        sale(source_file="2024/april/a", month=5),
        sale(source_file="2024/March/a", year=2023, month=12),
    ]
    assert_rows(
        run(audits.load_reconciliation, silver_sales=rows).filter("source_file < 'd'"),
        [
            ("2024/january/a", 3, 1, "differs"),
            ("2024/april/a", 1, 1, "equal"),
            ("2024/may/a", 0, 0, "equal"),
            ("2024/March/a", None, 1, "no_object"),
            ("copy", 3, 0, "not_loaded"),
        ],
    )
    expected_misfiled = [
        ("2024/april/a", 2024, 5, -1, 1, 10.0),
        ("2024/March/a", 2023, 12, 3, 1, 10.0),
    ]
    assert_rows(run(audits.misfiled_periods, silver_sales=rows), expected_misfiled)
    assert_rows(run(audits.missing_deliveries, silver_sales=rows), [("a", 2024, 2)])


def test_volume_anomaly_thresholds_are_exclusive(run):
    counts = {
        "january": 4,
        "february": 40,
        "march": 4,
        "april": 2,
        "may": 6,
        "june": 1,
        "july": 7,
    }
    rows = [
        sale(source_file=f"2024/{month}/a")
        for month, count in counts.items()
        for _ in range(count)
    ]
    expected = [("a", 2024, 6, 1, 4.0, "low"), ("a", 2024, 7, 7, 4.0, "high")]
    assert_rows(run(audits.volume_anomalies, silver_sales=rows), expected)


def test_detects_tonnage_mismatches_and_spelling_variants(run):
    reported = [
        ("500 кг", 0.52, "Ёж"),
        ("500 кг", 0.53, "еж "),
        ("вес", 9.0, "Уж"),
        ("500 кг", None, None),
    ]
    rows = [
        sale(grammage=weight, sales_tons=tons, brand=brand)
        for weight, tons, brand in reported
    ]
    assert_rows(
        run(audits.tonnage_check, silver_sales=rows),
        [("2024/january/a", 2, 1, 1.05, 1.0)],
    )
    assert_rows(
        run(audits.spelling_variants, silver_sales=rows),
        [("brand", "Ёж", "Ёж", 1), ("brand", "еж ", "Ёж", 1)],
    )


def test_nulls_fail_only_not_null_checks(run):
    rows = [sale(id="1", uni_product_name="listed")] * 3 + [
        sale(month=None, sales_rub=0.0)
    ]
    rows += [
        sale(month=13, sales_units=-1.0, uni_product_name="Listed", trade_point="T")
    ]
    tables = {
        "silver_sales": rows,
        "product_catalog": [{"product_id": 1, "uni_product_name": "listed"}],
    }
    assert_rows(
        run(audits.quality_report, **tables).filter("failures > 0"),
        [
            ("not_null", "id", 2),
            ("not_null", "month", 1),
            ("non_negative", "sales_units", 1),
            ("accepted_values", "month", 1),
            ("unique", "source_file,id", 1),
            ("relationship", "uni_product_name", 1),
            ("relationship", "retail_chain,trade_point", 1),
        ],
    )
    assert_rows(
        run(audits.column_profile, **tables).filter(
            "column_name IN ('id', 'month', 'city')"
        ),
        [
            ("id", 5, 2, 1, 1, None, None),
            ("month", 5, 1, 2, None, 1.0, 13.0),
            ("city", 5, 5, 0, None, None, None),
        ],
    )


def test_upload_id_breaks_arrival_time_ties(run):
    uploads = [
        (3, "a_may_1.csv", 0, "h\nx\nx\ny"),
        (1, "a_may_1.csv", 1, "h\nx\nx\nx"),
        (2, "a_may_1.csv", 1, ""),
    ]
    deliveries = [
        {
            "upload_id": upload_id,
            "file_name": name,
            "arrived_at": START + timedelta(days),
            "content": content,
        }
        for upload_id, name, days, content in [
            *uploads,
            (4, "a__1.csv", 0, ""),
            (5, "a_may_1.CSV", 0, ""),
        ]
    ]
    statuses = run(landing.landing_keys, landing_files=deliveries).select(
        "upload_id", "status"
    )
    assert_rows(
        statuses,
        enumerate(["superseded", "current", "superseded", "rejected", "ignored"], 1),
    )
    differences = run(landing.redelivery_diff, landing_files=deliveries).drop(
        "file_name"
    )
    assert_rows(differences, [(1, 3, 2, 1, 1, False), (2, 1, 0, 0, 3, True)])


def test_lookup_uses_lowest_id_and_upsert_applies_to_all_matches(run):
    outlet = {"retail_chain": "A", "trade_point": "T"}
    tables = {
        "silver_sales": [
            sale(**outlet, uni_product_name="p", city="old"),
            sale(**outlet, month=2, city="new"),
        ],
        "product_catalog": [
            {"product_id": n, "uni_product_name": "p", "category": f"c{n}"}
            for n in (2, 1)
        ],
        "store_directory": [
            {"store_id": 1, **outlet, "city": "new"},
            {"store_id": 2, **outlet, "region": "r"},
        ],
    }
    expected_totals = [
        (2024, "c1", None, 1, 1.0, 10.0),
        (2024, None, None, 1, 1.0, 10.0),
    ]
    assert_rows(run(master_data.cross_catalog_sales, **tables), expected_totals)
    stores = run(master_data.store_directory_upsert, **tables).select(
        "store_id", "region", "city", "action"
    )
    assert_rows(stores, [(1, None, "new", "unchanged"), (2, "r", "new", "updated")])

"""Validate each deterministic query against its reference DuckDB SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelflake import queries
from shelflake.plans.silver import NoInputError
from shelflake.queries import loading
from tests.compare import assert_matches_sql

QUERY_MODULES = [
    importlib.import_module(info.name)
    for info in pkgutil.iter_modules(queries.__path__, "shelflake.queries.")
]
QUERIES_WITH_SQL = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL") and callable(query)
]
FULL_REBUILDS = (
    loading.refresh_silver,
    loading.lenient_load,
    loading.quarantine_load,
    loading.json_scan,
    loading.csv_to_parquet,
    loading.json_to_parquet,
)


def check(spark, query, statement, data_dir, is_empty):
    session = spark.newSession()
    if is_empty and query in FULL_REBUILDS:
        with pytest.raises(NoInputError):
            query(session, str(data_dir))
    else:
        assert_matches_sql(query(session, str(data_dir)), statement, data_dir)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since a single query on small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            check,
            spark,
            case["query"],
            case["statement"],
            request.getfixturevalue(case["tables"]),
            case["tables"] == "empty",
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
def test_result(checks, tables, query, statement):
    checks[query, tables].result()

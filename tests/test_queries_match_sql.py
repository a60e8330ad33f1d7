"""Check that each query with a reference SQL statement matches DuckDB's result for that SQL."""

import importlib
import inspect
import pkgutil

import pytest

import ebbline.queries
from tests.comparing import assert_same_table, run_sql

MODULES = [
    importlib.import_module(f"ebbline.queries.{module.name}")
    for module in pkgutil.iter_modules(ebbline.queries.__path__)
]
QUERIES_WITH_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module")
def run_case(spark, spark_at_scale, data_root, odd_dir, empty_dir):
    datasets = {
        "sample": (spark, data_root / "sf0.01"),
        "odd": (spark_at_scale, odd_dir),
        "empty": (spark, empty_dir),
    }

    def run(case):
        (session, data_dir), (query, sql) = datasets[case[0]], QUERIES_WITH_SQL[case[1]]
        return query(session, str(data_dir)).toArrow(), run_sql(sql, data_dir)

    return run


@pytest.mark.parametrize(
    "case",
    [
        (dataset, name)
        for dataset in ("sample", "odd", "empty")
        for name in QUERIES_WITH_SQL
    ],
    ids="-".join,
)
def test_query_matches_reference_sql(outcome):
    assert_same_table(*outcome)

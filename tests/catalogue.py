"""Reference SQL for the queries, and a helper for running query checks concurrently."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tidemark import plans, queries

_MAX_CONCURRENCY = 6


def _collect_sql_statements() -> dict[str, str]:
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name.lower(): statement
        for module in modules
        if module.name.endswith(".sql")
        for name, statement in vars(importlib.import_module(module.name)).items()
        if name.lower() in queries.BY_NAME
    }


SQL_STATEMENTS = _collect_sql_statements()


def assert_matches_statement(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = getattr(queries, name)(spark, data_dir)
    columns, expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert result_df.columns == columns, f"{result_df.columns} instead of {columns}"
    assert_same_rows(collect_sorted_rows(result_df), expected)


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    check: Callable[[SparkSession, str], None],
) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently for the `name` parameter of each selected test in the module.

    A single query leaves most cores idle on small inputs. Each check gets its own Spark session.
    Yields futures keyed by name, so each test can wait on its own `result()`.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected_tests
        if "name" in item.fixturenames
    )
    # The first `foreachBatch` in a process starts the callback server, but that isn't thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        yield {name: pool.submit(check, spark.newSession(), name) for name in names}
        pool.shutdown(cancel_futures=True)

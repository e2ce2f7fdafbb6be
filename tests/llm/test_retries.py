"""Test that results are unchanged when Python tasks fail partway through and Spark retries them."""

import uuid
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import PandasCogroupedOps
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm import queries
from tidemark.session import build_session

QUERIES = (
    "packed_pieces",
    "near_duplicate_components",
    "stored_token_digests",
    "nearest_embeddings",
    "language_model_scores",
    "benchmark_contamination",
    "secret_findings",
)


@contextmanager
def _fail_first_attempts(deaths: Path):
    """Fail the first attempt of each `mapInArrow` or cogrouped `applyInArrow` task.

    Each injected failure writes a marker file to the `deaths` directory.
    """
    map_in_arrow = DataFrame.mapInArrow
    apply_in_arrow = PandasCogroupedOps.applyInArrow
    deaths.mkdir()

    def fail_once() -> None:
        if TaskContext.get().attemptNumber() == 0:
            (deaths / uuid.uuid4().hex).touch()
            raise OSError("this task dies on purpose")

    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            fail_once()

    def flaky_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(fail_after_first_batch(batches)), schema
        )

    def flaky_apply_in_arrow(cogrouped, func, schema):
        return apply_in_arrow(
            cogrouped, lambda left, right: fail_once() or func(left, right), schema
        )

    with (
        patch.object(DataFrame, "mapInArrow", flaky_map_in_arrow),
        patch.object(PandasCogroupedOps, "applyInArrow", flaky_apply_in_arrow),
    ):
        yield


def _run_twice(data_dir: str, folder: Path) -> dict[str, tuple[list, list]]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.ui.showConsoleProgress": "false",
    }
    results = {}
    with build_session("retries", "local[4,2]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        for name in QUERIES:
            query = getattr(queries, name)
            baseline = collect_sorted_rows(query(spark, data_dir))
            with _fail_first_attempts(folder / name):
                results[name] = collect_sorted_rows(query(spark, data_dir)), baseline
        assert any(folder.rglob("tokens-*.bin")) and not any(folder.rglob("_draft-*"))
    return results


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("retries")


@pytest.fixture(scope="module")
def results(data_root, folder):
    """Run the queries in a subprocess, because the shared test session does not retry tasks."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run_twice, str(data_root / "sf0.001"), folder).result()


@pytest.mark.parametrize("name", QUERIES)
def test_task_retries_do_not_change_results(results, folder, name):
    assert any((folder / name).iterdir())
    assert_same_rows(*results[name])

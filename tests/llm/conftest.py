import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import in_order


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Yield a function that runs DuckDB SQL on the corpus and returns (columns, sorted rows)."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )

        def run_query(statement: str) -> tuple[list[str], list[tuple]]:
            result = connection.sql(statement)
            return result.columns, in_order(result.fetchall())

        yield run_query

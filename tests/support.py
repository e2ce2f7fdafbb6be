"""Helpers for building test inputs and comparing results."""

import json
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.recordings import RECORDINGS
from tidemark.streaming.job import Job

START = datetime(2025, 3, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return the UTC timestamp for a time like `12:05` or `12:05:30.5`, `day` days after START."""
    return datetime.fromisoformat(f"{START:%Y-%m-%d} {time_of_day}Z") + timedelta(
        days=day
    )


def text(timestamp: datetime) -> str:
    return (
        timestamp.replace(tzinfo=None)
        .isoformat(" ", "milliseconds")
        .removesuffix(".000")
    )


def word(time_of_day: str, token: str, day: int = 0) -> str:
    return f"{text(at(time_of_day, day))},{token}"


def device_payload(
    user_id, time_of_day: str, resource="home", kind="iPhone", day: int = 0
) -> str:
    event_time = text(at(time_of_day, day))
    return json.dumps(
        {
            "id": user_id,
            "eventTime": event_time,
            "clickedResource": resource,
            "deviceType": kind,
        }
    )


def impression_payload(
    ad_id: str, time_of_day: str, campaign="spring", day: int = 0
) -> str:
    event_time = text(at(time_of_day, day))
    return json.dumps(
        {
            "impressionAdId": ad_id,
            "impressionTime": event_time,
            "impressionName": campaign,
        }
    )


def click_payload(ad_id: str, time_of_day: str, user_id="u1", day: int = 0) -> str:
    return json.dumps(
        {"userId": user_id, "clickAdId": ad_id, "clickTime": text(at(time_of_day, day))}
    )


def messages(payloads, first_id: int = 0) -> list[tuple]:
    """Wrap payloads in message rows with sequential IDs, offsets and arrival times."""
    return [
        (n, 0, n, START + timedelta(seconds=n), None, payload)
        for n, payload in enumerate(payloads, first_id)
    ]


def messages_on_day(days, payloads) -> list[tuple]:
    """Wrap payloads in message rows that arrive at noon on the given day offsets from START."""
    return [
        (n, 0, n, at("12:00", day), None, payload)
        for n, (day, payload) in enumerate(zip(days, payloads, strict=True))
    ]


def create_arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[n] for row in rows], _ARROW_TYPES[data_type])
            for n, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_recordings(folder: Path, **tables) -> str:
    """Write each recording to Parquet, using an empty table for any not in `tables`."""
    for name, recording in RECORDINGS.items():
        table = create_arrow_table(tables.get(name, []), recording.schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class ParquetSource:
    """A streaming source backed by a directory that tests append Parquet files to."""

    def __init__(self, spark: SparkSession, folder: Path, recording_name: str):
        folder.mkdir()
        self.folder = folder
        self.schema = RECORDINGS[recording_name].schema
        self.stream = spark.readStream.schema(self.schema).parquet(str(folder))
        self.row_count = 0

    def add_rows(self, *rows: tuple) -> None:
        staging_path = self.folder / "_incoming"
        pq.write_table(create_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"from-{self.row_count}.parquet")
        self.row_count += len(rows)

    def add(self, *payloads) -> None:
        self.add_rows(*messages(payloads, self.row_count))


def run_once(job: Job, plan, *sources: ParquetSource, **options):
    """Start the plan from its checkpoint, process all available input and stop it."""
    restarted_job = job.again()
    result = plan(restarted_job, *[source.stream for source in sources], **options)
    restarted_job.catch_up()
    return result


def remove_last_commits(job: Job) -> None:
    """Delete each stream's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(urlparse(job.checkpoint).path).rglob("commits"):
        if batch_ids := [
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        ]:
            for name in (f"{max(batch_ids)}", f".{max(batch_ids)}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


def get_physical_plan(query: DataFrame | StreamingQuery) -> str:
    """Return the physical plan, including adaptive changes from the last execution, if any."""
    with redirect_stdout(StringIO()) as stdout:
        query.explain()
    return stdout.getvalue()


def _normalize_value(value):
    is_naive = isinstance(value, datetime) and value.tzinfo is None
    return value.replace(tzinfo=UTC) if is_naive else value


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def in_order(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(data_dir, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the recordings in `data_dir`; return column names and sorted rows."""
    with duckdb.connect() as conn:
        for name in RECORDINGS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(statement)
        return result.columns, in_order(result.fetchall())


def sql_rows(data_dir, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that sorted rows are equal, tolerating rounding error in floating-point sums."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

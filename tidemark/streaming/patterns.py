"""Streaming patterns shared by several plans."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros, when
from pyspark.sql.types import StructType

from tidemark.functions.times import DAY, to_micros, utc_date
from tidemark.sources.decoding import accepted, rejected_messages
from tidemark.streaming.job import Job
from tidemark.streaming.tables import DELETED_COLUMN, BatchTable, UpsertTable, changes
from tidemark.workspace import cached, materialize

Transform = Callable[[DataFrame], DataFrame]

# A micro-batch that affects more periods than this triggers a recompute of all periods.
_MAX_LISTED_PERIODS = 10_000


class Destination(NamedTuple):
    """Which rows and columns of a micro-batch go to a table, and how it is partitioned."""

    select: Transform
    partition_by: Sequence[str] = ()


def fan_out(
    job: Job, name: str, df: DataFrame, destinations: Mapping[str, Destination]
) -> list[BatchTable]:
    """Write to several tables from a single read of the source, with exactly-once semantics.

    When a micro-batch is retried, tables that already contain it are skipped.
    """
    tables = [
        BatchTable(
            job.spark,
            job.path(table_name),
            destination.select(df).schema,
            partition_by=destination.partition_by,
        )
        for table_name, destination in destinations.items()
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for table, destination in zip(tables, destinations.values(), strict=True):
                if not table.has_batch(batch_id):
                    table.write(destination.select(batch_df), batch_id)

    job.each_batch(name, df, write_batch, tables)
    return tables


class RoutedMessages(NamedTuple):
    """Two tables that together hold every message exactly once, plus an optional counts table."""

    accepted: BatchTable
    rejected: BatchTable
    tally: BatchTable | None = None


def route_messages(
    job: Job,
    name: str,
    decoded_df: DataFrame,
    columns: Sequence[str],
    tally: Transform | None = None,
) -> RoutedMessages:
    """Write valid messages' `columns` to `name/accepted` and invalid payloads to `name/rejected`.

    After a micro-batch is written to both, its `tally` aggregate is appended to `name/tally`.
    """
    output_columns = "msg_id", "arrived_at", *columns
    rejected_payload = when(col("reason").isNotNull(), col("payload")).alias("payload")
    destinations = {
        f"{name}/accepted": Destination(
            lambda batch_df: accepted(batch_df).select(*output_columns)
        ),
        f"{name}/rejected": Destination(rejected_messages),
    }
    if tally is not None:
        destinations[f"{name}/tally"] = Destination(tally)
    messages_df = decoded_df.select(*output_columns, rejected_payload, "reason")
    return RoutedMessages(*fan_out(job, name, messages_df, destinations))


def maintain_summary(
    job: Job,
    name: str,
    df: DataFrame,
    *,
    to_facts: Transform,
    summarise: Transform,
    period: str,
    keys: Sequence[str],
    reads_twice: bool = False,
    groups_vanish: bool = False,
) -> UpsertTable:
    """Incrementally maintain a non-additive per-period aggregate, without dropping late data.

    Distinct counts and joins without a watermark would keep every row in state indefinitely.
    Instead, `to_facts` reduces each micro-batch to fact rows, which are partitioned by the date of
    their `period`, and only the affected periods are recomputed and upserted. This suits trigger
    intervals of minutes.

    Set `reads_twice` if `to_facts` scans its input twice; the micro-batch is then materialised so
    that it is decoded only once. Set `groups_vanish` to delete groups that are no longer present
    in a recomputed period; `period` must then be one of the `keys`.
    """

    def build_facts(batch_df: DataFrame) -> DataFrame:
        period_columns = {
            "period_micros": unix_micros(period),
            "period_date": utc_date(period),
        }
        return to_facts(batch_df).withColumns(period_columns)

    fact_table = BatchTable(
        job.spark,
        job.path(f"{name}_facts"),
        build_facts(df).schema,
        partition_by=["period_date"],
    )
    schema = summarise(fact_table.read()).schema
    if groups_vanish:
        schema = StructType([*schema]).add(DELETED_COLUMN, "boolean")
    summary_table = UpsertTable(job.spark, job.path(name), schema, keys=keys)

    def refresh_summary(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_facts(materialize(batch_df) if reads_twice else batch_df)
        ) as new_facts_df:
            fact_table.write(
                new_facts_df.sortWithinPartitions("period_date", "period_micros"),
                batch_id,
            )
            period_rows = (
                new_facts_df.select("period_micros")
                .distinct()
                .take(_MAX_LISTED_PERIODS + 1)
            )
        period_starts = [start for (start,) in period_rows]
        date_filter = _isin_literals(
            "unix_date(period_date)",
            [start // to_micros(DAY) for start in period_starts],
        )
        updates_df = summarise(
            fact_table.read().where(
                date_filter & _isin_literals("period_micros", period_starts)
            )
        )
        if groups_vanish:
            existing_df = summary_table.read(
                batch_id, where=_isin_literals(f"unix_micros({period})", period_starts)
            )
            updates_df = changes(existing_df, updates_df, keys)
        summary_table.write(updates_df, batch_id)

    job.each_batch(name, df, refresh_summary, [fact_table, summary_table])
    return summary_table


def _isin_literals(expression: str, values: list[int]) -> Column:
    """Build a literal IN filter, which unlike a join allows partition and row group pruning."""
    if not 0 < len(values) <= _MAX_LISTED_PERIODS:
        return lit(bool(values))
    return expr(f"{expression} IN ({', '.join(map(str, set(values)))})")


def skip_backlog(job: Job, plan: Callable[..., object], *inputs: object) -> None:
    """Make a job that has never run skip the files already in its source folders.

    This is the file source equivalent of Kafka's `startingOffsets=latest`. It has no effect on a
    job with checkpointed offsets, which still catches up on whatever arrived while it was down.
    """
    start_marker = job.checkpoint_of("_backlog/begun")
    done_marker = job.checkpoint_of("_backlog/finished")
    if not job.checkpoint_of("").find("*"):
        start_marker.create()
    if start_marker.exists() and not done_marker.exists():
        dry_run = job.again()
        dry_run.run_no = 0
        plan(dry_run, *map(_filter_out_all_rows, inputs))
        dry_run.catch_up()
        done_marker.create()


def _filter_out_all_rows(given: object) -> object:
    if not (isinstance(given, DataFrame) and given.isStreaming):
        return given
    try:
        # A filter on file metadata marks the files as processed without opening them.
        return given.where(col("_metadata.file_size") < 0)
    except AnalysisException as error:
        raise ValueError(
            "only sources that are folders have a backlog to skip"
        ) from error

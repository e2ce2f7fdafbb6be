"""Running word counts: exact with unbounded state, or approximate with bounded state.

Text is split on spaces, preserving case and punctuation; see `split_words`. The exact count stores
and rewrites the whole vocabulary in every micro-batch, so prefer the frequent-items summary for an
unbounded stream of free text.
"""

from bisect import bisect_left
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.functions.times import DAY, utc_date
from tidemark.operators.frequent_items import update_summary
from tidemark.plans.calendar import COMPACT_AT, HISTORY_FROM
from tidemark.sources.records import text_words
from tidemark.streaming.job import Job
from tidemark.streaming.replay import ReplayBatches, replay
from tidemark.streaming.tables import SnapshotTable, UpsertTable

# Estimates undercount by at most 0.025% of all words. Words estimated at 0.1% or more are reported.
SUMMARY_CAPACITY = 4000
MIN_FREQUENCY_DENOMINATOR = 1000

_SUMMARY_SCHEMA = "word string, n_estimate bigint, total bigint"


def keep_running_count(
    job: Job, lines: DataFrame, keep_history: bool = False
) -> SnapshotTable:
    """Write the running count of every word to `counts` after each micro-batch."""
    counts = text_words(lines).groupBy("word").agg(count("*").alias("n"))
    return job.snapshot("counts", counts, keep_history)


def keep_snapshots(job: Job, lines: DataFrame) -> SnapshotTable:
    """Write running counts to `counts`, retaining a full snapshot for every micro-batch."""
    return keep_running_count(job, lines, keep_history=True)


def keep_count_changes(job: Job, lines: DataFrame) -> UpsertTable:
    """Upsert the running count and batch day of each word in a micro-batch into `changes`."""
    aggregates = utc_date(F.max("arrived_at")).alias("batch_day"), count("*").alias("n")
    counts = text_words(lines, "arrived_at").groupBy("word").agg(*aggregates)
    return job.upsert("changes", counts.select("batch_day", "word", "n"), keys=["word"])


def keep_frequent_words(
    job: Job, lines: DataFrame, capacity: int = SUMMARY_CAPACITY
) -> SnapshotTable:
    """Maintain a summary of the most frequent words in `summary`, the job's only state."""
    summary = SnapshotTable(job.spark, job.path("summary"), _SUMMARY_SCHEMA)

    def merge_batch(words: DataFrame, batch_id: int) -> None:
        merged = update_summary(summary.read(before=batch_id), words, "word", capacity)
        summary.write(merged, batch_id)

    job.each_batch("summary", text_words(lines), merge_batch, [summary])
    return summary


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across the whole stream."""
    return replay(spark, data_dir, keep_running_count, "text_lines").read()


def word_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full snapshot of the running counts after each daily micro-batch."""
    with ReplayBatches.by_day(spark, data_dir, "text_lines") as daily_batches:
        snapshots = daily_batches.play(keep_snapshots)
    batch_day = daily_batches.day_of_batch(col("batch_id"))
    return snapshots.history().select(batch_day.alias("batch_day"), "word", "n")


def word_changelog_compaction(
    spark: SparkSession,
    data_dir: str,
    history_from: datetime = HISTORY_FROM,
    compact_at: datetime = COMPACT_AT,
) -> DataFrame:
    """Return the daily changelog of running counts, compacted between two runs of the stream.

    For days before `history_from`, only the latest row for each word is retained.
    """
    with ReplayBatches.by_day(spark, data_dir, "text_lines") as daily_batches:
        n_compacted, n_first_run = (
            bisect_left(daily_batches.numbers, cutoff.timestamp() / DAY.total_seconds())
            for cutoff in (history_from, compact_at)
        )
        daily_batches.play(
            keep_count_changes, daily_batches.numbers[:n_first_run]
        ).compact(n_compacted, is_settled=True)
        changelog = daily_batches.play(
            keep_count_changes, daily_batches.numbers[n_first_run:]
        )
    return changelog.history().drop("batch_id")


def frequent_words_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words with an estimated frequency of at least 0.1%, using bounded memory."""
    summary = replay(spark, data_dir, keep_frequent_words, "text_lines").read()
    frequent = summary.where(
        col("n_estimate") * MIN_FREQUENCY_DENOMINATOR >= col("total")
    )
    return frequent.withColumnRenamed("total", "total_words")

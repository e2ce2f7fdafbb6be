"""Top-N words per window and word frequency spike detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tidemark.operators.ordering import top_n_per_group, trailing_sum
from tidemark.operators.windows import window_counts
from tidemark.plans.words.counts import COUNT_KEYS, WINDOW, decode_and_quarantine
from tidemark.sources.records import read_word_records
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import UpsertTable
from tidemark.workspace import cached

_TOP_WORDS_SCHEMA = "window_start timestamp, place int, word string, n bigint"


def keep_leaderboard(job: Job, messages: DataFrame, places: int = 3) -> UpsertTable:
    """Upsert each 10-minute window's most frequent words into `leaders`, including late records.

    Counts only increase, so a window's new top N is a subset of its previous top N and the words
    whose counts changed.
    """
    job.pin("places", places)
    top_words = UpsertTable(
        job.spark,
        job.path("leaders"),
        _TOP_WORDS_SCHEMA,
        keys=["window_start", "place"],
    )

    def select_top_n(counts: DataFrame) -> DataFrame:
        return top_n_per_group(counts, ["window_start"], [desc("n"), "word"], places)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(select_top_n(updates.drop("window_end"))) as batch_top:
            previous_top = top_words.read(
                before=batch_id, matching=batch_top.select("window_start")
            )
            candidates = (
                batch_top.unionByName(previous_top)
                .groupBy(*COUNT_KEYS)
                .agg(F.max("n").alias("n"))
            )
            top_words.write(select_top_n(candidates), batch_id)

    counts = window_counts(
        decode_and_quarantine(job, messages), ["word"], "event_time", WINDOW
    )
    job.each_batch("leaders", counts, process_batch, [top_words], mode="update")
    return top_words


def detect_spikes(
    records: DataFrame, min_count: int = 5, factor: int = 3, baseline_windows: int = 6
) -> DataFrame:
    """Return the windows where a word's count is at least `factor` times its trailing average."""
    counts = window_counts(records, ["word"], "event_time", WINDOW).drop("window_end")
    span = (baseline_windows + 1) * WINDOW
    n, prior_n = col("n"), col("prior_n")
    return (
        trailing_sum(counts, ["word"], "window_start", "n", span, "with_prior")
        .select(*COUNT_KEYS, n, (col("with_prior") - n).alias("prior_n"))
        .where((n >= min_count) & (n * baseline_windows >= prior_n * factor))
    )


def word_top_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent words in each 10-minute window.

    Ties are broken by word, so ranks are unique.
    """
    return replay(spark, data_dir, keep_leaderboard, "word_messages").read()


def word_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with at least 5 records in a window and at least 3x the previous hour's rate."""
    return detect_spikes(read_word_records(spark, data_dir))

"""Word counts per event-time window over messages of the form `time,word`.

Windows are epoch-aligned and end-exclusive. Words are matched exactly, messages are not
deduplicated, and malformed messages go to the `rejects` table. Where a watermark is used, it lags
the maximum event time of earlier micro-batches, and a record is late if its window ends at or
before the watermark.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from tidemark.folders import Folder
from tidemark.functions.times import HOUR, MINUTE, period_start, shift
from tidemark.operators.watermarks import restore_event_time
from tidemark.operators.windows import closed_window_counts, window_counts
from tidemark.sources.decoding import accepted, rejected_messages
from tidemark.sources.records import decode_words
from tidemark.streaming.job import Job, read_state
from tidemark.streaming.replay import ReplayBatches, replay, replay_by_day
from tidemark.streaming.settings import NO_DATA_BATCHES_CONF
from tidemark.streaming.tables import BatchTable, SnapshotTable, UpsertTable
from tidemark.workspace import cached, write_table

WINDOW = 10 * MINUTE
SLIDE = 5 * MINUTE
DELAY = 10 * MINUTE

COUNT_KEYS = ("window_start", "word")

_STATE_SCHEMA = (
    "key struct<window: struct<start: timestamp>>, value struct<count: bigint>"
)
_HOURLY_SCHEMA = (
    "hour_start timestamp, word string, n bigint, n_windows bigint, peak_n bigint"
)


def decode_and_quarantine(job: Job, messages: DataFrame) -> DataFrame:
    """Return the valid records, and register a stream that appends invalid ones to `rejects`."""
    decoded = decode_words(messages)
    job.append("rejects", rejected_messages(decoded))
    return accepted(decoded)


def _word_counts(
    job: Job,
    messages: DataFrame,
    window: timedelta,
    slide: timedelta | None = None,
    delay: timedelta | None = None,
) -> DataFrame:
    job.pin("window", (window, slide))
    records = decode_and_quarantine(job, messages)
    return window_counts(records, ["word"], "event_time", window, slide, delay)


def keep_tumbling_counts(
    job: Job, messages: DataFrame, window: timedelta = WINDOW
) -> UpsertTable:
    """Upsert tumbling-window word counts into `counts`. With no watermark, state is unbounded."""
    return job.upsert("counts", _word_counts(job, messages, window), COUNT_KEYS)


def keep_changelog(
    job: Job, messages: DataFrame, window: timedelta = WINDOW
) -> UpsertTable:
    """Store every change to the tumbling counts in `counts`, so any past version can be read."""
    return keep_tumbling_counts(job, messages, window)


def keep_sliding_counts(
    job: Job, messages: DataFrame, window: timedelta = WINDOW, slide: timedelta = SLIDE
) -> UpsertTable:
    """Upsert sliding-window word counts into `counts`. Late records are never dropped."""
    return job.upsert("counts", _word_counts(job, messages, window, slide), COUNT_KEYS)


def keep_watermarked_counts(
    job: Job, messages: DataFrame, window: timedelta = WINDOW, delay: timedelta = DELAY
) -> UpsertTable:
    """Upsert counts into `counts` with bounded state, dropping records behind the watermark."""
    counts = _word_counts(job, messages, window, delay=delay)
    return job.upsert("counts", counts, COUNT_KEYS, NO_DATA_BATCHES_CONF)


def append_closed_windows(
    job: Job,
    messages: DataFrame,
    window: timedelta = WINDOW,
    delay: timedelta | None = DELAY,
) -> BatchTable:
    """Append each count to `closed_windows` once, when the watermark finalizes its window.

    `delay=None` is rejected because no window would ever be finalized.
    """
    job.pin("window", window)
    records = decode_and_quarantine(job, messages)
    counts = closed_window_counts(records, ["word"], "event_time", window, delay)
    return job.append_watermarked(
        "closed_windows", counts, settings=NO_DATA_BATCHES_CONF
    )


def append_closed_hours(job: Job, messages: DataFrame) -> BatchTable:
    """Roll up 10-minute counts by hour, and append each hour to `closed_hours` once it is final.

    The stream has a single stateful operator, so it drops exactly the same late records as the
    other watermarked counts. It upserts into `windows`, which is read only when the watermark
    crosses an hour boundary.
    """
    counts = _word_counts(job, messages, WINDOW, delay=DELAY)
    windows = UpsertTable(
        job.spark, job.path("windows"), counts.schema, keys=COUNT_KEYS
    )
    cutoff_table = SnapshotTable(
        job.spark, job.path("frontier"), "closed_until timestamp"
    )
    hours = BatchTable(job.spark, job.path("closed_hours"), _HOURLY_SCHEMA)
    start = col("window_start")
    # The delay is a multiple of the window size, so a window's start determines the closed hours.
    hour_cutoff = period_start(shift(start, -DELAY), HOUR)

    def get_cutoff_micros(before: int) -> int | None:
        return (
            cutoff_table.read(before).agg(unix_micros(F.max("closed_until"))).first()[0]
        )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            windows.write(updates, batch_id)
            cutoffs = cutoff_table.read(batch_id).union(updates.select(hour_cutoff))
            cutoff_table.write(
                cutoffs.agg(F.max("closed_until").alias("closed_until")), batch_id
            )
        old_cutoff = get_cutoff_micros(batch_id)
        new_cutoff = get_cutoff_micros(batch_id + 1)
        if old_cutoff == new_cutoff:
            return
        is_newly_closed = start < timestamp_micros(lit(new_cutoff))
        if old_cutoff is not None:
            is_newly_closed &= start >= timestamp_micros(lit(old_cutoff))
        aggregates = F.sum("n"), count("*"), F.max("n")
        grouped = windows.read(batch_id + 1, where=is_newly_closed).groupBy(
            period_start(start, HOUR), "word"
        )
        hours.write(grouped.agg(*aggregates).toDF(*hours.schema.names), batch_id)

    job.each_batch(
        "closed_hours",
        counts,
        process_batch,
        [windows, cutoff_table, hours],
        mode="update",
    )
    return hours


def stored_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the state from the checkpoint of a watermarked count job, which may still be running."""
    state = read_state(Folder(spark, checkpoint) / "counts")
    if state is None:
        raise FileNotFoundError(f"no count has committed a micro-batch in {checkpoint}")
    return state


def _summarise_state(state: DataFrame) -> DataFrame:
    return state.groupBy(
        restore_event_time("key.window.start").alias("window_start")
    ).agg(count("*").alias("n_state_rows"), F.sum("value.count").alias("n_records"))


def write_state_inventory(state: DataFrame, output: str) -> DataFrame:
    """Write the number of state rows and counted records per window of a watermarked count."""
    return write_table(_summarise_state(state), output)


def word_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count of each word in each 10-minute window."""
    return replay(spark, data_dir, keep_tumbling_counts, "word_messages").read()


def word_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count of each word in 10-minute windows that slide by 5 minutes."""
    return replay(spark, data_dir, keep_sliding_counts, "word_messages").read()


def word_watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-minute counts excluding late records, using one micro-batch per day."""
    return replay_by_day(
        spark, data_dir, keep_watermarked_counts, "word_messages"
    ).read()


def word_state_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the checkpointed state of the watermarked count, using one micro-batch per day.

    Returns one row per window with `n_state_rows` (one state row per word) and the `n_records`
    counted in them. Windows behind the watermark have been evicted, so the total is the state size
    to plan memory for. For a live job's checkpoint, see `stored_state` and `write_state_inventory`.
    """

    def build_job(job: Job, messages: DataFrame) -> Job:
        keep_watermarked_counts(job, messages)
        return job

    job = replay_by_day(spark, data_dir, build_job, "word_messages")
    return _summarise_state(job.state_of("counts", _STATE_SCHEMA))


def word_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-minute counts finalized by the watermark, using one micro-batch per day."""
    return replay_by_day(spark, data_dir, append_closed_windows, "word_messages").read()


def word_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and 10-minute peak per word and closed hour, using daily micro-batches."""
    return replay_by_day(spark, data_dir, append_closed_hours, "word_messages").read()


def word_update_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily micro-batch's updates to the 10-minute counts, flagging current rows."""
    with ReplayBatches.by_day(spark, data_dir, "word_messages") as daily_batches:
        changelog = daily_batches.play(keep_changelog)
    batch_id = col("batch_id")
    latest_batch_id = F.max(batch_id).over(Window.partitionBy(*COUNT_KEYS))
    return changelog.history().select(
        daily_batches.day_of_batch(batch_id).alias("batch_day"),
        *COUNT_KEYS,
        "n",
        (batch_id == latest_batch_id).alias("is_current"),
    )

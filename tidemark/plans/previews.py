"""Console previews of jobs: one output is printed while the others still write to their sinks."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tidemark.plans.clicklog.jobs import write_click_report
from tidemark.plans.devices.counts import count_and_route
from tidemark.plans.sessions.activity import write_sessions
from tidemark.plans.ticks.jobs import fan_out_multiples
from tidemark.sources.recordings import read_recording, stream_recording
from tidemark.streaming.replay import create_scratch_job
from tidemark.workspace import create_scratch_path


def preview(result: DataFrame, num_rows: int) -> None:
    """Print a batch result's schema and its first rows."""
    result.printSchema()
    result.show(num_rows, truncate=False)


def _describe_output(
    source: str, output: str, is_printed: bool, stored: DataFrame
) -> DataFrame:
    metadata = source, output, is_printed, stored.schema.toDDL()
    summary = stored.agg(count("*")).select(*map(lit, metadata), "*")
    return summary.toDF("source", "output", "is_printed", "columns", "n_stored")


def job_console_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Run four jobs as `--console STREAM` and `--show` would, and summarize each output.

    A stream sent to the console stores nothing, while the job's topic still receives every message.
    A batch result is stored in full, and its first `num_rows` rows are printed.
    """
    summaries = []
    for plan, recording, console_stream, topic_stream in (
        (count_and_route, "device_messages", "counts", "iphone_topic"),
        (fan_out_multiples, "counter_ticks", "doubles", "triples"),
    ):
        job = replace(
            create_scratch_job(spark, data_dir, recording), console=[console_stream]
        )
        table, topic = plan(job, stream_recording(spark, data_dir, recording))
        job.catch_up()
        summaries.append(
            _describe_output(recording, console_stream, True, table.read())
        )
        summaries.append(_describe_output(recording, topic_stream, False, topic.read()))
    for write_fn, recording, output in (
        (write_click_report, "click_log_lines", "report"),
        (write_sessions, "session_lines", "sessions"),
    ):
        result = write_fn(
            read_recording(spark, data_dir, recording), create_scratch_path(spark)
        )
        preview(result, num_rows)
        summaries.append(_describe_output(recording, output, True, result))
    return reduce(DataFrame.union, summaries)

"""Click log ingestion, validation and export. Every job takes the log directory's raw lines.

A click requires `id`, `eventTime` and `clickedResource`. Spark's JSON reader neither enforces
required fields nor distinguishes a non-JSON file from an empty record, so files are read as text
and each line is parsed against the declared schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tidemark.operators.ordering import top_n_per_group, write_sorted
from tidemark.sources.decoding import accepted, prefilter_by_text
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import ADD_TO_CART, decode_web_clicks
from tidemark.sources.schemas import FILE_LINE, conform_to_schema
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import AppendTable
from tidemark.workspace import create_scratch_path, write_table

WEB_CLICK_SCHEMA = "user_id string, event_time timestamp, resource string"
CLICK_COLUMNS = ("user_id", "event_time", "resource")


def _decode_non_blank_lines(lines: DataFrame) -> DataFrame:
    decoded = decode_web_clicks(conform_to_schema(lines, FILE_LINE))
    return decoded.where(~col("reason").eqNullSafe("empty"))


def ingest_clicks(job: Job, lines: DataFrame) -> AppendTable:
    """Append every non-blank line to `clicks`; `is_valid` marks rows with all required fields."""
    is_valid = col("reason").isNull().alias("is_valid")
    return job.append(
        "clicks", _decode_non_blank_lines(lines).select(*CLICK_COLUMNS, is_valid)
    )


def write_click_report(
    lines: DataFrame, output: str, sorted_rows: int = 20, cart_rows: int = 10
) -> DataFrame:
    """Write `report`: the first records and first add-to-cart clicks, ordered by user and time.

    The same pass partitions all lines into `lines/outcome=accepted` and `lines/outcome=rejected`.
    Rejected lines keep their raw text and the rejection reason.
    """
    is_rejected = col("reason").isNotNull()
    validated = decode_web_clicks(conform_to_schema(lines, FILE_LINE)).select(
        "file_name",
        *CLICK_COLUMNS,
        "reason",
        when(is_rejected, col("line_text")).alias("line_text"),
        when(is_rejected, "rejected").otherwise("accepted").alias("outcome"),
    )
    records = conform_to_schema(
        accepted(write_table(validated, f"{output}/lines", ["outcome"])),
        WEB_CLICK_SCHEMA,
    )

    def build_section(name: str, df: DataFrame, max_rows: int) -> DataFrame:
        return (
            df.orderBy(*CLICK_COLUMNS).limit(max_rows).withColumn("section", lit(name))
        )

    sections = build_section("sorted", records, sorted_rows).unionByName(
        build_section("cart", records.where(col("resource") == ADD_TO_CART), cart_rows)
    )
    ranked = top_n_per_group(
        sections, ["section"], CLICK_COLUMNS, max(sorted_rows, cart_rows)
    )
    report = ranked.select("section", col("place").alias("row_no"), *CLICK_COLUMNS)
    return write_table(report, f"{output}/report")


def write_cart_clicks(lines: DataFrame, output: str) -> DataFrame:
    """Write every add-to-cart click with its source file, even if its user or time is missing."""
    candidates = prefilter_by_text(
        conform_to_schema(lines, FILE_LINE), "line_text", ADD_TO_CART
    )
    cart_clicks = decode_web_clicks(candidates).where(col("resource") == ADD_TO_CART)
    return write_table(cart_clicks.select("file_name", "user_id", "event_time"), output)


def write_sorted_clicks(lines: DataFrame, output: str) -> DataFrame:
    """Write all non-blank lines as files sorted by user, time and resource, nulls first."""
    return write_sorted(
        _decode_non_blank_lines(lines).select(*CLICK_COLUMNS), CLICK_COLUMNS, output
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's blank, malformed, incomplete and valid lines."""
    reason = col("reason")
    is_object = reason.isNull() | ~reason.isin("empty", "not_object")
    return (
        decode_web_clicks(conform_to_schema(lines, FILE_LINE))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(reason == "empty").alias("n_blank"),
            count_if(reason == "not_object").alias("n_malformed"),
            count_if(is_object & col("user_id").isNull()).alias("n_no_id"),
            count_if(is_object & col("event_time").isNull()).alias("n_no_time"),
            count_if(is_object & col("resource").isNull()).alias("n_no_resource"),
            count_if(reason.isNull()).alias("n_valid"),
        )
    )


def write_file_audit(lines: DataFrame, output: str) -> DataFrame:
    """Write each file's counts of blank, malformed, incomplete and valid lines."""
    return write_table(audit_files(lines), output)


def _read_click_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_recording(spark, data_dir, "click_log_lines")


def click_log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click log into a typed table, flagging incomplete records."""
    return replay(spark, data_dir, ingest_clicks, "click_log_lines").read()


def click_log_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the click log: its first 20 records and first 10 add-to-cart clicks."""
    return write_click_report(
        _read_click_log_lines(spark, data_dir), create_scratch_path(spark)
    )


def cart_click_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every add-to-cart click in the click log."""
    return write_cart_clicks(
        _read_click_log_lines(spark, data_dir), create_scratch_path(spark)
    )


def click_log_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click log sorted by user, with row numbers matching the exported file order."""
    return write_sorted_clicks(
        _read_click_log_lines(spark, data_dir), create_scratch_path(spark)
    )


def click_log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per file, to detect unrelated files and producers that omit required fields."""
    return audit_files(_read_click_log_lines(spark, data_dir))

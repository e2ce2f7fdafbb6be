"""Stateless jobs on the tick stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_multiply

from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import AppendTable

TRIPLES_TOPIC = "tripled_ticks"


def _try_multiply_tick(factor: int) -> Column:
    """Multiply `tick_no`, returning null on overflow so the stream doesn't fail on each restart."""
    return try_multiply("tick_no", lit(factor))


def append_multiples(job: Job, ticks: DataFrame) -> AppendTable:
    """Append each tick to `ticks` with its doubled and tripled value."""
    multiples = {
        "double_value": _try_multiply_tick(2),
        "triple_value": _try_multiply_tick(3),
    }
    return job.append("ticks", ticks.withColumns(multiples))


def fan_out_multiples(
    job: Job, ticks: DataFrame
) -> tuple[AppendTable, AppendTable | None]:
    """Append doubled values to the `doubles` table and publish tripled values to a topic.

    Each sink has its own streaming query and checkpoint, so a slow sink does not block the other.
    The job stops if either query fails.
    """
    doubles = ticks.select("tick_no", _try_multiply_tick(2).alias("double_value"))
    triples = ticks.select(
        lit(TRIPLES_TOPIC).alias("topic"),
        col("tick_no").cast("string").alias("key"),
        _try_multiply_tick(3).cast("string").alias("value"),
    )
    return job.append("doubles", doubles), job.publish("triples", triples)


def tick_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tick with its doubled and tripled value."""
    return replay(spark, data_dir, append_multiples, "counter_ticks").read()


def tick_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of the table and topic sinks after fanning one stream out to both."""
    table, topic = replay(spark, data_dir, fan_out_multiples, "counter_ticks")
    stored = table.read().selectExpr(
        "'table'", "string(tick_no)", "string(double_value)"
    )
    published = topic.read().select(lit("topic"), "key", "value")
    return stored.union(published).toDF("sink", "out_key", "out_value")

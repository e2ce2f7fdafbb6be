"""Navigation between resources. A transition is a pair of consecutive events in a visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tidemark.operators.graphs import page_rank, reach_probability
from tidemark.operators.skew import skew_join_aggregate
from tidemark.operators.transitions import count_transitions
from tidemark.plans.sessions.devices import SESSION_GAP
from tidemark.sources.records import PLACE_ORDER, read_device_events
from tidemark.workspace import create_scratch_path, scratch_scope, write_table


def _load_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_device_events(spark, data_dir)
    path = create_scratch_path(spark)
    with scratch_scope():
        transition_counts = count_transitions(
            events, "user_id", "event_time", "msg_id", "resource", SESSION_GAP
        )
        return write_table(transition_counts, path)


def _drop_incomplete_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.dropna(subset=["source", "target"])


def _add_transition_weights(
    transitions: DataFrame, source_totals: DataFrame
) -> DataFrame:
    """Add a `weight` column: each transition's count divided by the total for its source."""
    joined = skew_join_aggregate(
        transitions, source_totals.toDF("source", "total"), "source"
    )
    return joined.withColumn("weight", col("n") / col("total"))


def _load_transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    transitions = _drop_incomplete_transitions(_load_transitions(spark, data_dir))
    return _add_transition_weights(transitions, transitions.groupBy("source").sum("n"))


def resource_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, probability and mean duration of each transition between resources."""
    return _load_transition_probabilities(spark, data_dir).select(
        col("source").alias("from_resource"),
        col("target").alias("to_resource"),
        "n",
        col("weight").alias("move_share"),
        (col("seconds") / col("n")).alias("mean_seconds"),
    )


def resource_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each resource in the transition graph."""
    return page_rank(
        _load_transition_probabilities(spark, data_dir), iterations, damping
    ).toDF("resource", "score")


def order_reach_probability(
    spark: SparkSession, data_dir: str, max_clicks: int = 10
) -> DataFrame:
    """Compute the probability of placing an order within `max_clicks` clicks of each resource.

    Transition counts are normalised by all events on their source resource, so exits lower the
    probability.
    """
    transitions = _load_transitions(spark, data_dir)
    event_counts = (
        transitions.dropna(subset=["target"])
        .groupBy(col("target").alias("node"))
        .sum("n")
    )
    probabilities = reach_probability(
        _add_transition_weights(
            _drop_incomplete_transitions(transitions), event_counts
        ),
        PLACE_ORDER,
        max_clicks,
    )
    return event_counts.join(probabilities, "node", "left").select(
        col("node").alias("resource"), zeroifnull("score").alias("probability")
    )

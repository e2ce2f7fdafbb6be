"""Track the most frequent items (heavy hitters) in a bounded-size summary.

Implements the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). Each
row holds the item, its `n_estimate` and the exact `total` of all occurrences. Estimates never
overcount, and undercount by at most `total / capacity`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when, zeroifnull


def update_summary(
    summary: DataFrame, items: DataFrame, item_col: str, capacity: int
) -> DataFrame:
    """Merge a batch of occurrences into a summary of at most `capacity` rows."""
    counts = items.groupBy(item_col).agg(count("*").alias("n_estimate"))
    previous_total = zeroifnull(summary.agg(F.max("total")).scalar())
    batch_total = zeroifnull(counts.agg(F.sum("n_estimate")).scalar())
    top_items = (
        counts.unionByName(summary.drop("total"))
        .groupBy(item_col)
        .agg(F.sum("n_estimate").alias("n_estimate"))
        .orderBy(desc("n_estimate"), item_col)
        .limit(capacity)
    )
    global_window = Window.partitionBy()
    is_full = count("*").over(global_window) == capacity
    decrement = when(is_full, F.min("n_estimate").over(global_window)).otherwise(0)
    return top_items.withColumn("n_estimate", col("n_estimate") - decrement).withColumn(
        "total", previous_total + batch_total
    )

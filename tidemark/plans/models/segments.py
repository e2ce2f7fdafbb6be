"""User segmentation by app usage pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from tidemark.sources.records import (
    ADD_TO_CART,
    CATEGORY_PREFIX,
    PRODUCT_PREFIX,
    SEARCH_PREFIX,
    read_device_events,
)
from tidemark.workspace import materialize

SHARE_COLUMNS = ("search_share", "category_share", "product_share", "cart_share")


def compute_usage_shares(events: DataFrame) -> DataFrame:
    """Compute the fraction of each user's events on each page type."""
    resource = col("resource")
    page_conditions = (
        resource.startswith(SEARCH_PREFIX),
        resource.startswith(CATEGORY_PREFIX),
        resource.startswith(PRODUCT_PREFIX),
        resource == ADD_TO_CART,
    )
    shares = [count_if(condition) / count("*") for condition in page_conditions]
    return events.groupBy("user_id").agg(*shares).toDF("user_id", *SHARE_COLUMNS)


def user_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each user's search, category, product and add-to-cart shares and k-means segment.

    Clustering uses shares rather than counts, so segments reflect behaviour rather than activity
    volume. Segment IDs are not comparable across runs.
    """
    shares = materialize(compute_usage_shares(read_device_events(spark, data_dir)))
    if shares.isEmpty():
        return shares.withColumn("segment", lit(0))
    features = shares.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    k_means = KMeans(k=num_segments, predictionCol="segment", maxIter=100, seed=seed)
    return k_means.fit(features).transform(features).drop("features")

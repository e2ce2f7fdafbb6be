"""Product recommendations for each user."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.operators.tastes import recommend
from tidemark.plans.calendar import TRAIN_UNTIL
from tidemark.sources.decoding import prefilter_by_text
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import PRODUCT_PREFIX, device_events
from tidemark.workspace import create_scratch_path, scratch_scope, write_table


@scratch_scope()
def write_recommendations(
    messages: DataFrame,
    output: str,
    train_until: datetime | None = None,
    places: int = 5,
) -> DataFrame:
    """Write the top-ranked unseen products for each user who has viewed a product."""
    events = device_events(prefilter_by_text(messages, "payload", PRODUCT_PREFIX))
    views = events.where(col("resource").startswith(PRODUCT_PREFIX))
    if train_until is not None:
        views = views.where(col("event_time") < train_until)
    top_products = recommend(
        views.select("user_id", "resource").toDF("user", "item"), places
    )
    return write_table(top_products.toDF("user_id", "place", "product"), output)


def product_recommendations(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Recommend five unseen products for each user, ranked best first."""
    messages = read_recording(spark, data_dir, "device_messages")
    return write_recommendations(messages, create_scratch_path(spark), train_until)

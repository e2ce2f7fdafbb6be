"""Cart abandonment alerts for cart adds with no order or further add within 30 minutes.

Events are bucketed into tumbling periods as long as the timeout. Only a user's last cart event in a
period can be abandoned, and only the first cart event of the next period can cancel its alert.
State is therefore bounded to two events per user and period regardless of event volume, and late
events just update that state.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemark.functions.times import MINUTE, period_start, shift
from tidemark.sources.records import ADD_TO_CART, PLACE_ORDER, device_events
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import DELETED_COLUMN, SnapshotTable, UpsertTable
from tidemark.workspace import cached

ABANDONMENT_TIMEOUT = 30 * MINUTE

_ID_SPACE_SIZE = Decimal(2**64)
_KEYS = ["user_id", "period"]
_CART_SCHEMA = "msg_id bigint, user_id string, cart_time timestamp, deadline timestamp, period timestamp"


def _encode_sort_key(period: Column) -> Column:
    """Pack a cart event's time within its period, message ID and type into a numeric sort key.

    Unlike `max` over a struct, `max` over a number does not need a sort-based aggregation.
    """
    elapsed_micros = (unix_micros("event_time") - unix_micros(period)).cast(
        "decimal(12)"
    )
    time_id_key = elapsed_micros * _ID_SPACE_SIZE + (
        col("msg_id") + _ID_SPACE_SIZE // 2
    )
    return time_id_key * 2 + (col("resource") == ADD_TO_CART).cast("int")


def _decode_sort_key(sort_key: Column, period: Column) -> tuple[Column, Column, Column]:
    """Unpack a sort key into the event time, message ID and add-to-cart flag."""
    time_id_key = floor(sort_key / 2)
    elapsed_micros = call_function("div", time_id_key, lit(_ID_SPACE_SIZE))
    msg_id = (time_id_key % _ID_SPACE_SIZE - _ID_SPACE_SIZE // 2).cast("bigint")
    return (
        timestamp_micros(unix_micros(period) + elapsed_micros),
        msg_id,
        sort_key % 2 == 1,
    )


def _get_latest_cart_events(events: DataFrame) -> DataFrame:
    """Return the latest cart event per user and period.

    An extra row with null keys holds the global maximum event time in `latest`.
    """
    period = period_start("event_time", ABANDONMENT_TIMEOUT)
    null_period = lit(None).cast("timestamp")
    target_periods = when(
        col("resource").isin(ADD_TO_CART, PLACE_ORDER),
        array(null_period, period, shift(period, -ABANDONMENT_TIMEOUT)),
    ).otherwise(array(null_period))
    max_sort_key = F.max(when(period == col("period"), _encode_sort_key(period)))
    cart_time, msg_id, is_add = _decode_sort_key(max_sort_key, col("period"))
    next_event_time = F.min(when(period > col("period"), col("event_time")))
    deadline = shift(cart_time, ABANDONMENT_TIMEOUT)
    has_follow_up = coalesce(next_event_time <= deadline, lit(False))
    return (
        events.withColumn("period", explode(target_periods))
        .withColumn("user_id", when(col("period").isNotNull(), col("user_id")))
        .groupBy(*_KEYS)
        .agg(
            msg_id.alias("msg_id"),
            cart_time.alias("cart_time"),
            deadline.alias("deadline"),
            (is_add & ~has_follow_up).alias("is_unanswered"),
            F.max("event_time").alias("latest"),
        )
    )


def keep_abandoned_carts(job: Job, messages: DataFrame) -> UpsertTable:
    """Maintain active alerts in `alerts` and carts that have not yet timed out in `pending`."""
    alerts = UpsertTable(
        job.spark,
        job.path("alerts"),
        f"{_CART_SCHEMA}, {DELETED_COLUMN} boolean",
        keys=_KEYS,
    )
    pending = SnapshotTable(
        job.spark, job.path("pending"), f"{_CART_SCHEMA}, is_unanswered boolean"
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            (max_event_micros,) = batch_df.agg(unix_micros(F.max("latest"))).first()
            is_expired = coalesce(
                unix_micros("deadline") < lit(max_event_micros), lit(False)
            )
            updated_carts = batch_df.where(col("msg_id").isNotNull()).drop("latest")
            unchanged_carts = pending.read(before=batch_id).join(
                updated_carts, _KEYS, "left_anti"
            )
            carts = updated_carts.unionByName(unchanged_carts)
            alerts.write(
                carts.withColumn(DELETED_COLUMN, ~(col("is_unanswered") & is_expired)),
                batch_id,
            )
            pending.write(carts.where(col("is_unanswered") & ~is_expired), batch_id)

    cart_events = _get_latest_cart_events(device_events(messages))
    job.each_batch(
        "alerts", cart_events, update_alerts, [alerts, pending], mode="update"
    )
    return alerts


def cart_abandonment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add-to-cart events that timed out without an order or a further add."""
    return (
        replay(spark, data_dir, keep_abandoned_carts, "device_messages")
        .read()
        .drop("period")
    )

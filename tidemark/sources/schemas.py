"""Schemas of the live and recorded sources, and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_MESSAGE_METADATA = "msg_id bigint, partition_no int, offset_no bigint, arrived_at timestamp, msg_key string"
TEXT_MESSAGE = f"{_MESSAGE_METADATA}, payload string"
BINARY_MESSAGE = f"{_MESSAGE_METADATA}, payload binary"
FILE_LINE = "file_name string, landed_at timestamp, line_text string"
TEXT_LINE = "arrived_at timestamp, line_text string"
TICK = "tick_no bigint, tick_time timestamp"
USER_DETAIL = (
    "user_id string, user_name string, user_location string, loaded_at timestamp"
)
RECEIPT = (
    "receipt_id bigint, topic string, partition_no int, offset_no bigint, stored_at timestamp, "
    "payload_bytes bigint"
)


class SchemaMismatchError(TypeError):
    """Raised when an expected column is missing from a DataFrame or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema`, raising on a mismatch before any data is read."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*expected_schema.names)

"""Decoders that parse text into columns without dropping rows.

A decoder preserves every input row and column. It adds the decoded columns and `reason`, which is
null for a valid row and otherwise names the first failed check. Decoders work on both batch and
streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    split,
    try_validate_utf8,
    when,
)

from tidemark.functions.json_fields import (
    JsonField,
    extract_field,
    is_object,
    may_contain,
    members,
    parse_object,
)
from tidemark.functions.text import is_blank
from tidemark.functions.times import parse_time
from tidemark.workspace import materialize


def prefilter_by_text(df: DataFrame, column: str, text: str) -> DataFrame:
    """Drop the JSON documents that cannot match a downstream filter on `text`."""
    return df.where(may_contain(col(column), text))


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid rows."""
    return decoded.where(col("reason").isNull())


def rejected(decoded: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and the `reason` of each invalid row."""
    return decoded.where(col("reason").isNotNull()).select(*columns, "reason")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with the columns needed to trace and resend them."""
    return rejected(decoded, "msg_id", "arrived_at", "payload")


def materialize_decoded(
    decoded: DataFrame, raw_column: str, *columns: str
) -> DataFrame:
    """Materialize `columns`, `reason` and, for invalid rows only, `raw_column`.

    This lets `accepted` and `rejected` share a single decoding pass.
    """
    invalid_raw = when(col("reason").isNotNull(), col(raw_column)).alias(raw_column)
    return materialize(decoded.select(*columns, invalid_raw, "reason"))


def add_reject_reason(decoded: DataFrame, **conditions: Column) -> DataFrame:
    """Fill a null `reason` with the name of the first matching reject condition."""
    reasons = [when(condition, name) for name, condition in conditions.items()]
    return decoded.withColumn("reason", coalesce("reason", *reasons))


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    return _with_columns_evaluated_once(df, [name], F.struct(value))


def _with_columns_evaluated_once(
    df: DataFrame, names: Sequence[str], struct: Column
) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating the struct once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a payload several times. A generator prevents that, while filters on the input columns are
    still pushed down to the scan.
    """
    return df.select("*", inline(array(struct)).alias(*names))


def with_parsed_timestamp(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a timestamp column parsed from `text`, which is null if parsing fails."""
    return _with_column_evaluated_once(df, name, parse_time(text))


def _as_utf8_text(df: DataFrame, column: str) -> Column:
    """Cast the column to string, returning null for binary values that are not valid UTF-8."""
    text = col(column).cast("string")
    return try_validate_utf8(text) if dict(df.dtypes)[column] == "binary" else text


def parse_json_objects(df: DataFrame, column: str) -> DataFrame:
    """Parse JSON objects into the map column `members`, dropping all other rows."""
    parsed = _with_column_evaluated_once(
        df, "members", members(_as_utf8_text(df, column))
    )
    return parsed.where(col("members").isNotNull())


def decode_json(df: DataFrame, column: str, fields: Sequence[JsonField]) -> DataFrame:
    """Decode JSON objects from text or UTF-8 bytes. Reject reasons: `empty`, `not_object`."""
    text = col(column).cast("string")
    document = _as_utf8_text(df, column)
    names = [*(field.column for field in fields), "_unparsed"]
    reject_reason = when(is_blank(text), "empty").otherwise("not_object")
    return _with_columns_evaluated_once(
        df, names, parse_object(document, fields)
    ).select(
        *df.columns,
        *[
            extract_field(text, col(field.column), field).alias(field.column)
            for field in fields
        ],
        when(~is_object(document, col("_unparsed")), reject_reason).alias("reason"),
    )


def decode_timed_json(
    df: DataFrame,
    column: str,
    fields: Sequence[JsonField],
    key_column: str,
    time_column: str,
) -> DataFrame:
    """Decode JSON objects with a required key and a timestamp parsed from `<time_column>_text`.

    Adds the reject reasons `no_id` and `bad_time`.
    """
    decoded = with_parsed_timestamp(
        decode_json(df, column, fields), time_column, col(f"{time_column}_text")
    )
    return add_reject_reason(
        decoded, no_id=col(key_column).isNull(), bad_time=col(time_column).isNull()
    )


def decode_delimited(
    df: DataFrame, column: str, key_column: str, key_first: bool
) -> DataFrame:
    """Decode comma-separated lines whose first two fields are a key and `event_time`.

    Reject reasons: `empty`, `one_field`, `empty_key`, `bad_time`.
    """
    line, fields = col(column), col("_fields")
    key_index, time_index = (0, 1) if key_first else (1, 0)
    split_df = _with_column_evaluated_once(df, "_fields", split(line, ",", 3))
    key_text = get(fields, key_index)
    missing_field_reason = when(is_blank(line), "empty").otherwise("one_field")
    reason = (
        when(get(fields, 1).isNull(), missing_field_reason)
        .when(key_text == "", "empty_key")
        .when(col("event_time").isNull(), "bad_time")
    )
    return with_parsed_timestamp(
        split_df, "event_time", get(fields, time_index)
    ).select(
        *df.columns, key_text.alias(key_column), "event_time", reason.alias("reason")
    )

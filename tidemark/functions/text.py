"""Column expressions for tokenizing, checking and sanitizing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    md5,
    regexp_replace,
    rtrim,
    split,
    substring,
    when,
)

_READABLE_NAME_LENGTH = 40


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return text.isNull() | ~text.rlike(r"\S")


def split_words(line: Column) -> Column:
    """Split a line on single spaces and drop trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty line produces one empty token,
    and a line containing only spaces produces none.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " ")).otherwise(array())


def folder_name(text: Column) -> Column:
    """Build a short, unique name valid on any file system from a sanitized prefix and an MD5 hash."""
    prefix = substring(
        regexp_replace(text, "[^A-Za-z0-9]", "_"), 1, _READABLE_NAME_LENGTH
    )
    return concat(prefix, lit("-"), md5(text))

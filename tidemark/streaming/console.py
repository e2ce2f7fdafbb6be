"""A console sink that prints the first rows of arbitrarily large micro-batches."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tidemark.workspace import cached

_MAX_DISPLAY_ROWS = 20
_SEPARATOR = "-" * 43

_print_lock = Lock()


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print a micro-batch like Spark's console sink, without collecting all of it to the driver.

    A plain `show` stops reading early, so a stateful stream would lose the state of the other rows.
    A top-N by row ID consumes every partition fully while retaining only a few rows from each.
    """
    # Take one extra row so that `show` can report that the output is truncated.
    with cached(
        batch.orderBy(monotonically_increasing_id()).limit(_MAX_DISPLAY_ROWS + 1)
    ) as head_df:
        # Materialise outside the lock so that console streams do not block each other.
        head_df.count()
        with _print_lock:
            print(f"{_SEPARATOR}\nBatch: {batch_id}\n{_SEPARATOR}")
            head_df.show(_MAX_DISPLAY_ROWS, truncate=False)
            print(end="", flush=True)

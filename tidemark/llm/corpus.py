"""Corpus table readers and document transformations shared by several operators.

*Documents* are rows with an integer `doc_id` and a string `text`. Operators read only those two
columns, so other input columns cannot collide with their internal column names.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, make_valid_utf8

from tidemark.folders import Folder
from tidemark.session import temporary_settings
from tidemark.workspace import materialize, scratch_scope, write_table

_SMALL_BYTES_PER_CORE = 4 << 20
_MAX_BROADCAST_IDS = 1_000_000

# By default Spark sends Python batches of up to 64 MB, and both sides hold several such buffers.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "2m"

_STAGING_CONF = {
    _BATCH_BYTES: _SMALL_BATCH,
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, _SMALL_BATCH)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. Also calls `set_default_arrow_batch_size` on the session."""
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning it if it is a single file too small to split by row group."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, f"{data_dir}/documents.parquet").size_in_bytes()
    is_single_small_file = (
        len(docs.inputFiles()) == 1 and size_bytes < n_cores * _SMALL_BYTES_PER_CORE
    )
    return (
        docs.repartition(min(n_cores, num_partitions_for(size_bytes, 1 << 20)))
        if is_single_small_file
        else docs
    )


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def clean_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    return docs.select(
        col(id_column).cast("long").alias(id_column), clean_text().alias("text")
    )


def in_fold(id_column: str, n_folds: int, fold: int) -> Column:
    """Check whether the ID string's CRC-32 modulo `n_folds` is `fold`. Null IDs are in no fold."""
    return (crc32(col(id_column).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize a large intermediate result with compression and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _STAGING_CONF):
        return materialize(df)


def read_or_materialize(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed table under `folder`, calling `compute` to build it only if none exists.

    Each attempt writes to a new `attempt-<n>` folder, so partial output is never read.
    """
    for attempt in count():
        path = f"{folder}/attempt-{attempt}"
        if Folder(spark, f"{path}/_SUCCESS").exists():
            return spark.read.parquet(path)
        if not Folder(spark, path).exists():
            with scratch_scope():
                return write_table(compute(), path)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`. The text is shuffled only if there are duplicate IDs."""
    if docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs
    return docs.dropDuplicates(["doc_id", "text"])


def drop_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`, broadcasting the IDs if there are few."""
    excluded_ids = materialize(excluded_docs.select("doc_id").distinct())
    if excluded_ids.count() <= _MAX_BROADCAST_IDS:
        excluded_ids = broadcast(excluded_ids)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )

"""Intermediate results, written to shared cluster storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemark.folders import ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may go without."""
    spark_context = spark.sparkContext
    checkpoint_root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_root:
        return checkpoint_root
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application exits."""
    folder = ManagedFolder(
        spark, f"{get_checkpoint_root(spark)}/tidemark-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


def create_scratch_path(spark: SparkSession) -> str:
    """Return a path for writing a table inside a new scratch folder."""
    return f"{create_scratch_folder(spark).path}/rows"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block or decorated function on exit.

    Any data needed afterwards must be written elsewhere first.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage.

    Unlike `DataFrame.checkpoint`, a Parquet table supports column pruning in downstream reads and
    gives the optimizer accurate size statistics.
    """
    return write_table(rows, create_scratch_path(rows.sparkSession))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for the duration of the block so that several writes can reuse it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Spark settings for streaming queries, set on the session only while a query is being started."""

_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_ALLOW_MULTIPLE_STATEFUL_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

STREAM_DEFAULTS = {
    # Keep state off-heap, and upload only a changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING_KEY: "true",
    # Tracking the state row count costs a lookup before every write.
    _TRACK_STATE_ROWS_KEY: "false",
    # Compressed payloads are slow to decode for their size, so small files are split too.
    "spark.sql.files.openCostInBytes": "256k",
    # A cached micro-batch is only read twice before it is unpersisted, so compression is not worth it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Unlike the default INT96, this type has min/max statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # To support chained stateful operators, Spark filters late records by the previous batch's
    # watermark, so whether a record is dropped depends on whether a no-data batch happened to run.
    # With this disabled, the watermark always reflects all earlier data.
    _ALLOW_MULTIPLE_STATEFUL_KEY: "false",
    _NO_DATA_BATCHES_KEY: "false",
}

# For streams that emit or evict a row when the watermark passes it, even without new input.
NO_DATA_BATCHES_CONF = {_NO_DATA_BATCHES_KEY: "true"}

STREAM_JOIN_CONF = {
    # A stream-stream join otherwise opens four state stores per partition instead of one.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Prune inputs with an always-false filter so that they are never read.
    "spark.sql.optimizer.pruneFiltersCanPruneStreamingSubplan": "true",
}

# For replays with more state partitions than cores, where only running tasks should hold memory.
LARGE_INPUT_CONF = {
    # A task may sort all of its input rows before aggregating them.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Every loaded state store holds its own off-heap buffers.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Reload an unloaded state store from a snapshot instead of replaying its changelog.
    _CHANGELOG_CHECKPOINTING_KEY: "false",
}

# For streams whose progress metrics are logged.
STATE_METRICS_CONF = {_TRACK_STATE_ROWS_KEY: "true"}

# For aggregating small sketches. Spark otherwise falls back to sorting above 128 groups per task.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}

# For micro-batches written to two partitions. A task sorts its rows once this many files are open.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# For checkpoints on a mounted disk, where the default manager spawns a process for each rename.
MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

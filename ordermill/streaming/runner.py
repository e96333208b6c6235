"""Read files as a stream and commit each micro-batch to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordermill.sinks.catalog import Snapshot
from ordermill.sinks.files import Folder
from ordermill.sinks.warehouse import Warehouse

BatchWriter = Callable[[DataFrame], Sequence[Snapshot]]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, the default checkpoint file manager spawns several processes per file written, and
# the file system already maintains its own checksums.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = 256 * 1024**3,
) -> DataFrame:
    """Stream a Parquet folder or file, processing any backlog in size-limited micro-batches."""
    if Folder(spark, path).is_single_file:
        # The file source accepts directories and glob patterns, but not a plain file path.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)


class StreamRunner:
    """Manage the streaming queries that write to one warehouse.

    `every` is the trigger interval, such as "1 minute". If set, queries keep running; otherwise
    they stop after processing the available input. Checkpoints are stored in the warehouse, so a
    restarted query resumes where it left off.
    """

    def __init__(self, warehouse: Warehouse, every: str | None = None):
        self.warehouse = warehouse
        self.queries: list[StreamingQuery] = []
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def start(
        self, name: str, df: DataFrame, stage_batch: BatchWriter, mode: str = "append"
    ) -> None:
        """Start a query that commits the changes from `stage_batch` together with each batch ID."""
        last_batch_key = f"last_batch_of_{name}"

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            snapshots = self.warehouse.snapshots().values()
            if any(
                snapshot.notes.get(last_batch_key, -1) >= batch_id
                for snapshot in snapshots
            ):
                # A replayed batch must still be evaluated so that the state store is updated.
                batch.write.format("noop").mode("append").save()
                return
            staged = stage_batch(batch)
            self.warehouse.commit(
                *(
                    replace(s, notes=s.notes | {last_batch_key: batch_id})
                    for s in staged
                )
            )

        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{self.warehouse.location}/_streams/{name}")
            .trigger(**self._trigger)
        )
        local_conf = (
            _LOCAL_CHECKPOINT_SETTINGS if self.warehouse.folder.is_on_local_disk else {}
        )
        with _temporary_conf_defaults(
            df.sparkSession, _ROCKSDB_STATE_SETTINGS | local_conf
        ):
            self.queries.append(writer.start())

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            for query in self.queries:
                query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a query can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

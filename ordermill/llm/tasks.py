"""Helpers for running NumPy code inside Spark tasks on bounded-size Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ordermill
from ordermill.llm.arrays import find_run_offsets
from ordermill.session import materialize_as_parquet, new_scratch_path
from ordermill.sinks.files import Folder

Columns = Mapping[str, object]

# Target text size per chunk. Vectorized code needs tens of bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20

_ARCHIVE = "ordermill-code.zip"

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker each buffer one or two batches off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(ordermill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.publish_bytes(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/{_ARCHIVE}")


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its shuffle files immediately.

    Later steps read the stored table, so executor loss only affects the current step, and a
    multi-step job needs only as much scratch disk as its largest step.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STEP_SPARK_CONF}
    for name, value in _STEP_SPARK_CONF.items():
        conf.set(name, value)
    try:
        return materialize_as_parquet(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` of `text` each. A single text is never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        chunk_offsets = find_run_offsets(cumulative_bytes // chunk_bytes)
        for start, size in zip(chunk_offsets, np.diff(chunk_offsets)):
            yield batch.slice(start, size)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to each partition's batches. It must yield column dicts matching `schema`."""
    distribute_package(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches):
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    texts: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work` to each chunk of texts. It must return a column dict matching `schema`."""
    return map_batches(
        texts, lambda batches: map(work, iter_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `keys` and apply `work` to each group. The caller must bound the group sizes."""
    distribute_package(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(work(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `key`."""
    distribute_package(left.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda a, b: pa.Table.from_pydict(work(a, b), arrow_schema), schema
    )

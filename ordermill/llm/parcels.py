"""Pack many small records into a few rows to reduce shuffle overhead.

A fingerprint is smaller than a Spark row header, so each task packs all its records for a bucket
into one binary value (`parcel`). Buckets are hash ranges, and their number scales with the corpus
size so that each bucket fits in a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import find_run_offsets
from ordermill.llm.tasks import Columns, map_groups

PACKED_RECORDS_SCHEMA = "bucket int, parcel binary"

# The records can be larger than the text that the shuffle partition count was tuned for.
_TASKS_PER_PARTITION = 4


def encode(records: np.ndarray) -> bytes:
    """Serialize records as byte planes (all first bytes, then all second, ...) for compression."""
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T
    # Flatten first: calling `tobytes` directly on a transposed array is several times slower.
    return planes.flatten().tobytes()


def decode(payload: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(payload.as_buffer(), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.flatten().view(dtype)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Pack records into one binary value per non-empty bucket, preserving order within each."""
    # Downcast the bucket ids, which usually makes them narrow enough for a radix sort.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    records, buckets = records.take(order), buckets[order]
    offsets = find_run_offsets(buckets)
    return {
        "bucket": buckets[offsets[:-1]],
        "parcel": [encode(records[start:end]) for start, end in pairwise(offsets)],
    }


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *(decode(payload, dtype) for payload in packed["parcel"])]
    )


def map_buckets(
    packed: DataFrame, buckets: int, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each bucket's packed records, balancing buckets round-robin across tasks."""
    shuffle_partitions = int(
        packed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = packed.repartitionById(
        min(buckets, _TASKS_PER_PARTITION * shuffle_partitions), "bucket"
    )
    return map_groups(repartitioned, ["bucket"], func, schema)


def build_record_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field. Omitted fields default to 0."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records

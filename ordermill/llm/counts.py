"""Count hashed keys over a corpus and look up the counts when scoring texts.

The count table is sharded by hash range, with the number of shards scaled to the corpus size. A
small table is broadcast. Otherwise, each block of texts queries the shards for its distinct keys,
so even the most frequent word is requested once per block. Both strategies give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from ordermill.llm import parcels
from ordermill.llm.arrays import (
    factorize,
    look_up,
    find_run_offsets,
    hash_to_bucket,
    segment_sum,
)
from ordermill.llm.documents import apply_per_distinct_row, total_bytes
from ordermill.llm.tasks import (
    Columns,
    iter_chunks,
    map_chunks,
    map_cogroups,
    map_groups,
    stored,
)

BROADCAST_BYTES = 128 << 20

# Target bytes of input text per shard and per lookup block.
BLOCK_BYTES = 4 << 20

_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])
_BLOCK_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "i4")])

KeyExtractor = Callable[[pa.Array], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]
BatchScorer = Callable[[pa.RecordBatch, CountLookup], Columns]


class ExactCounts:
    """Lookup table of sorted keys and their exact counts."""

    def __init__(self, shards: Sequence[bytes]):
        records = [np.frombuffer(shard, _COUNT_DTYPE) for shard in shards]
        self._keys, self._counts = (
            np.concatenate([r[f] for r in records]) for f in _COUNT_DTYPE.names
        )

    @staticmethod
    def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
        return parcels.build_record_array(
            _COUNT_DTYPE, key=keys, count=counts
        ).tobytes()

    def read(self, keys: np.ndarray) -> np.ndarray:
        return look_up(self._keys, self._counts, keys)


@dataclass(frozen=True)
class CountTable:
    """Materialized count `shards`, with the `total` and `distinct` number of keys counted."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    total: int
    distinct: int
    keys_of: KeyExtractor
    block_bytes: int

    @classmethod
    def count(
        cls,
        texts: DataFrame,
        extract_keys: KeyExtractor,
        build_shard: Callable[[np.ndarray, np.ndarray], bytes],
        block_bytes: int = BLOCK_BYTES,
    ) -> CountTable:
        n_shards = total_bytes(texts) // block_bytes + 1

        def count_block(block: pa.RecordBatch) -> Columns:
            keys, counts = _count_batch_keys(extract_keys, [block])
            records = parcels.build_record_array(
                _BLOCK_COUNT_DTYPE, key=keys, count=counts
            )
            return parcels.pack_records(records, hash_to_bucket(keys, n_shards))

        def merge_counts(bucket_rows: pa.Table) -> Columns:
            records = parcels.unpack_records(bucket_rows, _BLOCK_COUNT_DTYPE)
            records = records.take(np.argsort(records["key"]))
            run_offsets = find_run_offsets(records["key"])
            counts = segment_sum(records["count"], run_offsets)
            return {
                "bucket": bucket_rows["bucket"][:1],
                "content": [build_shard(records["key"][run_offsets[:-1]], counts)],
                "total": [counts.sum()],
                "distinct": [len(counts)],
            }

        partial_counts = map_chunks(
            texts, count_block, parcels.PACKED_RECORDS_SCHEMA, block_bytes
        )
        schema = "bucket int, content binary, total long, distinct long"
        shards = stored(
            parcels.map_buckets(partial_counts, n_shards, merge_counts, schema)
        )
        sizes = shards.select(
            *map(F.sum, (length("content"), "total", "distinct"))
        ).first()
        return cls(
            shards, n_shards, *(size or 0 for size in sizes), extract_keys, block_bytes
        )

    def score(
        self,
        texts: DataFrame,
        reader_cls: type,
        scorer: BatchScorer,
        schema: str,
        broadcast_bytes: int,
    ) -> DataFrame:
        """Apply `scorer(chunk, lookup)` to all texts; `reader_cls` is the class that built the shards."""
        if self.n_bytes > broadcast_bytes:
            score_with_shuffle = partial(
                self._score_by_asking, reader_cls, scorer, schema
            )
            return apply_per_distinct_row(texts, score_with_shuffle)
        content_by_bucket = dict(
            self.shards.select("bucket", "content").toLocalIterator(True)
        )
        table = reader_cls(
            [content_by_bucket.pop(bucket, b"") for bucket in range(self.n_shards)]
        )
        table_bc = texts.sparkSession.sparkContext.broadcast(table)
        return map_chunks(
            texts,
            lambda chunk: scorer(chunk, _deduplicate_lookups(table_bc.value.read)),
            schema,
        )

    def _score_by_asking(
        self, reader_cls: type, scorer: BatchScorer, schema: str, texts: DataFrame
    ):
        extract_keys = self.keys_of
        n_shards = self.n_shards
        n_blocks = total_bytes(texts) // self.block_bytes + 1
        blocks = texts.withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)))

        def build_requests(block: pa.Table) -> Columns:
            keys, _ = _count_batch_keys(extract_keys, block.to_batches())
            packed_keys = parcels.pack_records(keys, hash_to_bucket(keys, n_shards))
            return {
                **packed_keys,
                "block": pa.repeat(block["block"][0], len(packed_keys["bucket"])),
            }

        def query_shard(shard_requests: pa.Table, shard: pa.Table) -> Columns:
            lookup = _deduplicate_lookups(
                reader_cls(shard["content"].to_pylist() or [b""]).read
            )
            keys = [
                parcels.decode(payload, np.uint64)
                for payload in shard_requests["parcel"]
            ]
            counts = lookup(np.concatenate([np.empty(0, np.uint64), *keys]))
            parts = np.split(
                counts, np.cumsum([len(part) for part in keys], dtype=int)
            )[:-1]
            routing_columns = {
                name: shard_requests[name] for name in ("bucket", "block")
            }
            return {**routing_columns, "parcel": list(map(parcels.encode, parts))}

        def score_block(block: pa.Table, responses: pa.Table) -> Columns:
            keys, _ = _count_batch_keys(extract_keys, block.to_batches())
            counts = parcels.unpack_records(responses.sort_by("bucket"), np.int64)
            lookup = _deduplicate_lookups(partial(look_up, keys, counts))
            parts = [
                pa.table(scorer(chunk, lookup))
                for chunk in iter_chunks(block.to_batches())
            ]
            scores = dict(zip(parts[0].column_names, pa.concat_tables(parts).columns))
            return {**scores, "digest": block["digest"]}

        message_schema = f"{parcels.PACKED_RECORDS_SCHEMA}, block long"
        requests = map_groups(blocks, ["block"], build_requests, message_schema)
        responses = stored(
            map_cogroups(requests, self.shards, "bucket", query_shard, message_schema)
        )
        return map_cogroups(
            blocks, responses, "block", score_block, f"{schema}, digest binary"
        )


def _count_batch_keys(
    extract_keys: KeyExtractor, batches: Sequence[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in the batches' texts, and their counts."""
    keys = np.concatenate(
        [extract_keys(chunk["text"]) for chunk in iter_chunks(batches)]
    )
    keys.sort()
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]], np.diff(run_offsets)


def _deduplicate_lookups(lookup: CountLookup) -> CountLookup:
    """Wrap `lookup` so that each distinct key is looked up only once per call."""

    def look_up_distinct(keys: np.ndarray) -> np.ndarray:
        distinct_keys, inverse_indices = factorize(keys)
        return lookup(distinct_keys)[inverse_indices]

    return look_up_distinct

"""Sorting selected corpus suffixes by distributed prefix doubling.

Each position is first ranked by its leading bytes, packed into a few longs for Spark to sort. Each
round pairs its rank with that of the position one prefix length ahead, then sorts and re-ranks the
pairs, doubling the prefix length that a rank represents. Positions are pruned as soon as their
prefix is found to be unique to one document (Dementiev et al., 2008). Only the positions that a
selected suffix depends on are ranked: its `part`s, which halve in number with every round.

The sort is range-partitioned on both key and position to avoid skew: a prefix shared by millions
of documents is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, shiftright

from ordermill.llm.arrays import (
    sliding_uint64,
    offsets_to_segment_ids,
    find_run_offsets,
)
from ordermill.llm.tasks import Columns, map_batches, map_chunks, stored
from ordermill.llm.words import get_utf8_buffers

# A sort costs far more per row than per column, so the first one compares up to four longs at once.
_PACKED_BYTES = 32

# Flipping the sign bit makes signed long ordering match lexicographic byte ordering.
_SIGN_BIT = np.uint64(1 << 63)

# A rank has the partition id in its high bits and the row index in this many low bits.
_ROW_BITS = 38

_POSITION = "doc_id long, at int, part int"
_RANKS = f"{_POSITION}, rank long, first_doc_id long, edge_key binary"


def rank_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Rank the suffixes at the distinct `starts` of each `text` by their first `length` bytes.

    Each row has the suffix's `doc_id` and offset `at`, a `rank` that preserves byte order, and
    `first_doc_id`, the smallest id among suffixes with that rank. Every suffix that ties with one
    from another document is returned. Most others are pruned.
    """
    lengths = [length]
    while lengths[0] > _PACKED_BYTES:
        lengths.insert(0, (lengths[0] + 1) // 2)
    keys = [f"from_{byte_offset}" for byte_offset in range(0, lengths[0], 8)]
    schema = ", ".join([*(f"{key} long" for key in keys), _POSITION])
    ranks = _sort_and_rank(
        map_chunks(texts, partial(_pack_prefix_bytes, lengths), schema), keys
    )
    for _ in lengths[1:]:
        ranks = _sort_and_rank(_pair_adjacent_ranks(ranks), ["rank", "next_rank"])
    return ranks.drop("part")


def flatten_starts(starts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten `starts` into arrays of row indices and values, treating null lists as empty."""
    row_idx = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0))
    return row_idx, starts.flatten().to_numpy()


def _pack_prefix_bytes(lengths: list[int], chunk: pa.RecordBatch) -> Columns:
    data, offsets = get_utf8_buffers(chunk["text"])
    doc_idx, starts = flatten_starts(chunk["starts"])
    part_offsets = np.zeros(1, np.int64)
    for offset in np.diff(lengths):
        part_offsets = np.concatenate([part_offsets, part_offsets + offset])
    positions = ((offsets[doc_idx] + starts)[:, None] + part_offsets).ravel()
    uint64_windows = sliding_uint64(data, ">")

    def pack_sort_key(byte_offset: int) -> np.ndarray:
        excess_bits = 8 * max(byte_offset + 8 - lengths[0], 0)
        return (uint64_windows[positions + byte_offset] ^ _SIGN_BIT).view(
            np.int64
        ) >> excess_bits

    return {
        **{
            f"from_{byte_offset}": pack_sort_key(byte_offset)
            for byte_offset in range(0, lengths[0], 8)
        },
        "doc_id": np.repeat(chunk["doc_id"].to_numpy()[doc_idx], len(part_offsets)),
        "at": np.repeat(starts, len(part_offsets)),
        "part": np.tile(np.arange(len(part_offsets)), len(starts)),
    }


def _pair_adjacent_ranks(ranks: DataFrame) -> DataFrame:
    """Pair each even part with the next, dropping incomplete pairs since their prefix is unique."""
    return (
        ranks.repartition("doc_id", "at")
        .groupBy("doc_id", "at", shiftright("part", 1).alias("pair"))
        .agg(
            expr("max(IF(part % 2 = 0, rank, NULL)) AS rank"),
            expr("max(IF(part % 2 = 1, rank, NULL)) AS next_rank"),
        )
        .dropna()
        .selectExpr("rank", "next_rank", "doc_id", "at", "pair AS part")
    )


def _sort_and_rank(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Rank keys within each range partition, then merge runs that cross partition boundaries."""
    sort_cols = [*keys, "doc_id"]
    sorted_parts = parts.repartitionByRange(*sort_cols, "at").sortWithinPartitions(
        *sort_cols
    )
    ranks = stored(map_batches(sorted_parts, _rank_slice, _RANKS))
    key_window = Window.partitionBy("edge_key")
    # At most two rows per partition, so this is small enough to broadcast.
    boundary_runs = ranks.where("edge_key IS NOT NULL").select(
        "rank",
        F.min("rank").over(key_window).alias("whole_rank"),
        F.min("first_doc_id").over(key_window).alias("whole_first_doc_id"),
    )
    return ranks.join(broadcast(boundary_runs.distinct()), "rank", "left").selectExpr(
        "doc_id",
        "at",
        "part",
        "coalesce(whole_rank, rank) AS rank",
        "coalesce(whole_first_doc_id, first_doc_id) AS first_doc_id",
    )


def _rank_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Rank each run of equal keys by the index of its first row, one batch at a time.

    The first and last rows of the partition keep their key as `edge_key`. Runs at a batch boundary
    may continue in an adjacent batch, so they are never pruned.
    """
    rank_offset = TaskContext.get().partitionId() << _ROW_BITS
    prev_key = prev_run = None
    next_batch = next(batches, None)
    while (batch := next_batch) is not None:
        next_batch = next(batches, None)
        *keys, doc_id, starts, part = (column.to_numpy() for column in batch.columns)
        first_key, last_key = (
            b"".join(key[row].tobytes() for key in keys) for row in (0, -1)
        )
        run_offsets = find_run_offsets(*keys)
        rank = rank_offset + run_offsets[:-1]
        first_doc_id = doc_id[run_offsets[:-1]]
        if prev_key == first_key:
            rank[0], first_doc_id[0] = prev_run
        keep_run = first_doc_id != doc_id[run_offsets[1:] - 1]
        keep_run[[0, -1]] = True
        run_ids = offsets_to_segment_ids(run_offsets)
        row_idx = np.flatnonzero(keep_run[run_ids])
        is_boundary = np.zeros(len(row_idx), bool)
        is_boundary[0] = prev_key is None
        is_boundary[-1] |= next_batch is None
        boundary_key_idx = pa.array(np.minimum(row_idx, 1), mask=~is_boundary)
        yield {
            "doc_id": doc_id[row_idx],
            "at": starts[row_idx],
            "part": part[row_idx],
            "rank": rank[run_ids[row_idx]],
            "first_doc_id": first_doc_id[run_ids[row_idx]],
            "edge_key": pa.array([first_key, last_key]).take(boundary_key_idx),
        }
        rank_offset += len(batch)
        prev_key = last_key
        prev_run = (rank[-1], first_doc_id[-1])

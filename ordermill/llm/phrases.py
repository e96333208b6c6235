"""Select candidate suffixes for a sparse suffix array.

Sorting every suffix would shuffle roughly a hundred times the corpus size. However, a suffix needs
no rank if its *window* (its first `length` bytes) is unique, and one window every `length` bytes
covers a long repeat. Hashes only select candidates; the sort compares the actual bytes.

A window's *anchor* is the minimum hash of its substrings of about half its length, so equal windows
have equal anchors (winnowing; Schleimer et al., 2003). A *phrase* is a run of consecutive windows
with the same anchor. Grouping phrases by anchor finds exact duplicates of phrases in earlier
documents. An anchor has a *conflict* (`is_contested`) if documents have different phrases for it,
in which case its windows are matched individually in a second pass.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from ordermill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    hash_to_bucket,
)
from ordermill.llm.documents import total_bytes
from ordermill.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    map_buckets,
    pack_records,
    build_record_array,
    unpack_records,
)
from ordermill.llm.tasks import Columns, iter_chunks, map_chunks, map_groups, stored
from ordermill.llm.words import get_utf8_buffers

# Bytes of text per map-side combine. Each bucket receives the phrases of about as much text.
BLOCK_BYTES = 4 << 20

# Each byte expands to several 64-bit hashes; this batch size keeps them in the CPU cache.
_HASH_BATCH_BYTES = 1 << 16

_MAX_WINDOWS = 64

# A duplicate's original is in document `source_id`, at byte offset `start + shift`.
_PHRASE_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("content", "u8"),
        ("doc_id", "i8"),
        ("source_id", "i8"),
        ("start", "i4"),
        ("shift", "i4"),
        ("windows", "u1"),
        ("is_copy", "?"),
        ("is_contested", "?"),
    ]
)


def find_candidate_suffixes(
    texts: DataFrame, length: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return, per `doc_id`, the `starts` of windows covering duplicate spans or their originals."""
    buckets = total_bytes(texts) // block_bytes + 1
    match_phrases = partial(
        _match_phrases_by_anchor, buckets=buckets, block_bytes=block_bytes
    )
    phrases = match_phrases(texts, partial(_extract_phrases, length))
    schema = "doc_id long, starts array<int>, windows array<int>"
    conflicts = map_groups(
        phrases.where("NOT is_copy"), ["bucket"], _group_phrases_by_document, schema
    )
    windows = match_phrases(
        texts.join(conflicts.hint("shuffle_hash"), "doc_id"),
        partial(_expand_phrases_to_windows, length),
    )
    duplicates = phrases.union(windows).where("is_copy")
    covering_windows = map_groups(
        duplicates,
        ["bucket"],
        partial(_select_covering_windows, length),
        "doc_id long, at int",
    )
    return (
        covering_windows.distinct()
        .groupBy("doc_id")
        .agg(collect_list("at").alias("starts"))
    )


def _match_phrases_by_anchor(
    texts: DataFrame,
    parse: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
    block_bytes: int,
) -> DataFrame:
    """Return packed records of duplicates and conflicting originals, bucketed by document."""

    def get_doc_buckets(phrases: np.ndarray) -> np.ndarray:
        return hash_to_bucket(mix64(phrases["doc_id"].astype(np.uint64)), buckets)

    def map_block(block: pa.RecordBatch) -> Columns:
        # Deduplicate within the block first so a hot anchor cannot skew a bucket. On a conflict,
        # one phrase carries the flag to the anchor's bucket and the rest are routed by content.
        phrases = np.concatenate(
            [parse(chunk) for chunk in iter_chunks([block], _HASH_BATCH_BYTES)]
        )
        is_representative = _mark_duplicates_and_conflicts(phrases)
        route_by_content = phrases["is_contested"] & ~is_representative
        target_buckets = hash_to_bucket(
            mix64(np.where(route_by_content, phrases["content"], phrases["anchor"])),
            buckets,
        )
        return pack_records(
            phrases,
            np.where(phrases["is_copy"], get_doc_buckets(phrases), target_buckets),
        )

    def reduce_bucket(parcels: pa.Table) -> Columns:
        phrases = unpack_records(parcels, _PHRASE_DTYPE)
        _mark_duplicates_and_conflicts(phrases)
        flagged = phrases.compress(phrases["is_copy"] | phrases["is_contested"])
        packed = pack_records(
            flagged, 2 * get_doc_buckets(flagged) + flagged["is_copy"]
        )
        return {
            **packed,
            "bucket": packed["bucket"] // 2,
            "is_copy": packed["bucket"] % 2 == 1,
        }

    # Routing depends on a phrase's block, so sort to keep blocks deterministic across task retries.
    map_output = map_chunks(
        texts.sortWithinPartitions("doc_id"),
        map_block,
        PACKED_RECORDS_SCHEMA,
        block_bytes,
    )
    return stored(
        map_buckets(
            map_output,
            buckets,
            reduce_bucket,
            f"{PACKED_RECORDS_SCHEMA}, is_copy boolean",
        )
    )


def _mark_duplicates_and_conflicts(phrases: np.ndarray) -> np.ndarray:
    """Flag duplicates and conflicts in place, and return a mask of one original per anchor."""
    indices = np.flatnonzero(~phrases["is_copy"])
    anchors = phrases["anchor"][indices]
    anchor_order = np.argsort(anchors)
    group_sizes = np.diff(find_run_offsets(anchors[anchor_order]))
    indices = indices[anchor_order[np.repeat(group_sizes > 1, group_sizes)]]
    indices = indices[
        np.lexsort([phrases[name][indices] for name in ("doc_id", "content", "anchor")])
    ]
    candidates = phrases.take(indices)

    content_offsets = find_run_offsets(candidates["anchor"], candidates["content"])
    source_indices = np.repeat(content_offsets[:-1], np.diff(content_offsets))
    source_id = candidates["doc_id"][source_indices]
    anchor_offsets = find_run_offsets(candidates["anchor"])
    group_starts = anchor_offsets[:-1]
    group_sizes = np.diff(anchor_offsets)
    has_conflict = candidates["is_contested"] | (
        source_id != np.repeat(source_id[group_starts], group_sizes)
    )
    candidates["is_contested"] = np.repeat(
        np.logical_or.reduceat(has_conflict, group_starts), group_sizes
    )
    candidates["is_copy"] = is_copy = candidates["doc_id"] != source_id
    # Zero out fields that a record does not need at this stage, so they compress well.
    candidates["source_id"] = source_id * is_copy
    candidates["shift"] = (
        candidates["start"][source_indices] - candidates["start"]
    ) * is_copy
    candidates["anchor"] *= ~is_copy
    candidates["content"] *= ~is_copy
    phrases.put(indices, candidates)

    is_representative = np.ones(len(phrases), bool)
    is_representative[np.delete(indices, group_starts)] = False
    return is_representative


def _group_phrases_by_document(parcels: pa.Table) -> Columns:
    phrases = unpack_records(parcels, _PHRASE_DTYPE)
    phrases = phrases.take(np.lexsort([phrases["start"], phrases["doc_id"]]))
    offsets = find_run_offsets(phrases["doc_id"]).astype(np.int32)
    return {
        "doc_id": phrases["doc_id"][offsets[:-1]],
        "starts": pa.ListArray.from_arrays(offsets, phrases["start"].astype(np.int32)),
        "windows": pa.ListArray.from_arrays(
            offsets, phrases["windows"].astype(np.int32)
        ),
    }


def _select_covering_windows(length: int, parcels: pa.Table) -> Columns:
    """Select the fewest windows that cover each duplicate span, plus each window's original."""
    duplicates = unpack_records(parcels, _PHRASE_DTYPE)
    duplicates = duplicates.take(
        np.lexsort([duplicates["start"], duplicates["doc_id"]])
    )
    phrase_offsets = sizes_to_offsets(duplicates["windows"])
    span_offsets = phrase_offsets[
        find_run_offsets(
            duplicates["doc_id"], duplicates["start"] - phrase_offsets[:-1]
        )
    ]
    last_in_span = np.diff(span_offsets) - 1
    counts = -(-last_in_span // length) + 1
    relative_starts = np.minimum(
        _strided_offsets(counts, length), np.repeat(last_in_span, counts)
    )
    window_indices = np.repeat(span_offsets[:-1], counts) + relative_starts
    phrase_indices = np.searchsorted(phrase_offsets, window_indices, side="right") - 1
    starts = (
        duplicates["start"][phrase_indices]
        + window_indices
        - phrase_offsets[phrase_indices]
    )
    return {
        "doc_id": np.concatenate(
            [
                duplicates["doc_id"][phrase_indices],
                duplicates["source_id"][phrase_indices],
            ]
        ),
        "at": np.concatenate([starts, starts + duplicates["shift"][phrase_indices]]),
    }


def _extract_phrases(length: int, chunk: pa.RecordBatch) -> np.ndarray:
    data, offsets = get_utf8_buffers(chunk["text"])
    if len(data) < length:
        return np.empty(0, _PHRASE_DTYPE)
    ngrams = _NgramHashes(data, length)
    anchors = _sliding_minimum(ngrams.hashes, length - ngrams.size + 1)

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate([find_run_offsets(anchors), offsets, start_limits])] = (
        True
    )
    starts, window_counts = _split_long_runs(np.flatnonzero(is_boundary))
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < start_limits[doc_indices]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    doc_indices = doc_indices[in_bounds]
    return build_record_array(
        _PHRASE_DTYPE,
        anchor=anchors[starts],
        content=ngrams.hash_of(
            starts, window_counts - 1 + length, _MAX_WINDOWS - 1 + length
        ),
        doc_id=chunk["doc_id"].to_numpy()[doc_indices],
        start=starts - offsets[doc_indices],
        windows=window_counts,
    )


def _expand_phrases_to_windows(length: int, chunk: pa.RecordBatch) -> np.ndarray:
    """Split conflicting phrases into single-window phrases, anchored by the full window's hash."""
    data, offsets = get_utf8_buffers(chunk["text"])
    phrase_starts, window_counts = (
        chunk[name].flatten().to_numpy() for name in ("starts", "windows")
    )
    doc_indices = np.repeat(
        np.repeat(np.arange(len(chunk)), chunk["starts"].value_lengths()), window_counts
    )
    starts = concat_ranges(phrase_starts, window_counts)
    return build_record_array(
        _PHRASE_DTYPE,
        anchor=_NgramHashes(data, length).hash_of(
            starts + offsets[doc_indices], length, length
        ),
        doc_id=chunk["doc_id"].to_numpy()[doc_indices],
        start=starts,
        windows=1,
    )


class _NgramHashes:
    """Hashes of every `size`-byte n-gram, where `size` is about half a window, in 64-bit words."""

    def __init__(self, data: np.ndarray, length: int):
        self.size = max(length // 16, 1) * 8
        word_hashes = mix64(sliding_uint64(data))
        count = len(data) - self.size + 1
        self.hashes = word_hashes[:count].copy()
        for offset in range(8, self.size, 8):
            self.hashes *= GOLDEN_RATIO_64
            self.hashes += word_hashes[offset : offset + count]

    def hash_of(
        self, starts: np.ndarray, sizes: np.ndarray | int, max_size: int
    ) -> np.ndarray:
        hashes = np.broadcast_to(sizes, starts.shape).astype(np.uint64)
        for offset in range(0, max_size, self.size):
            hashes = mix64(
                hashes ^ self.hashes[starts + np.minimum(offset, sizes - self.size)]
            )
        return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_long_runs(boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and sizes, splitting runs over `_MAX_WINDOWS` (e.g. in periodic text)."""
    split_counts = -(-np.diff(boundaries) // _MAX_WINDOWS)
    starts = np.repeat(boundaries[:-1], split_counts) + _strided_offsets(
        split_counts, _MAX_WINDOWS
    )
    return starts, np.diff(starts, append=boundaries[-1])


def _strided_offsets(counts: np.ndarray, stride: int) -> np.ndarray:
    return concat_ranges(np.zeros_like(counts), counts) * stride

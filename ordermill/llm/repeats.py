"""Exact substring deduplication across documents, using a suffix array."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from ordermill.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sum,
)
from ordermill.llm.documents import select_distinct_texts
from ordermill.llm.phrases import BLOCK_BYTES, find_candidate_suffixes
from ordermill.llm.suffixes import flatten_starts, rank_suffixes
from ordermill.llm.tasks import Columns, map_chunks
from ordermill.llm.words import get_utf8_buffers

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, "
    "kept binary, text string"
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Returns one row per document: `doc_id`, `n_bytes`, `n_removed`, the merged `removed` byte spans,
    the `kept` bytes, and their decoded `text`, which drops characters split by a span boundary.
    Matches are found in the original input and never cross document boundaries. A substring
    repeated within one document is retained unless it also occurs in an earlier document.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Among
    exact duplicates, the text with the smallest id is retained. Rows are deduplicated by id, and
    null ids are dropped. `block_bytes` bounds task memory and does not affect the result.
    """
    if length < 8:
        raise ValueError("the length must be at least 8 bytes")
    texts = select_distinct_texts(docs)
    candidates = find_candidate_suffixes(texts, length, block_bytes)
    # Use shuffle hash joins to avoid sorting the texts and the spill that would cause.
    suffixes = rank_suffixes(
        texts.join(candidates.hint("shuffle_hash"), "doc_id"), length
    )
    duplicates_by_doc = suffixes.where("first_doc_id < doc_id").groupBy("doc_id")
    starts = duplicates_by_doc.agg(collect_list("at").alias("starts")).hint(
        "shuffle_hash"
    )
    return map_chunks(
        texts.join(starts, "doc_id", "left"),
        partial(_remove_duplicate_spans, length),
        _RESULT_SCHEMA,
    )


def _remove_duplicate_spans(length: int, chunk: pa.RecordBatch) -> Columns:
    data, offsets = get_utf8_buffers(chunk["text"])
    # Pad the offsets by one byte per text so that spans from adjacent texts cannot merge.
    padded_offsets = offsets + np.arange(len(offsets))
    doc_idx, local_starts = flatten_starts(chunk["starts"])
    starts, ends = merge_spans(
        padded_offsets[doc_idx] + local_starts,
        padded_offsets[doc_idx] + local_starts + length,
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    doc_idx = offsets_to_segment_ids(span_offsets)
    span_sizes = ends - starts
    n_bytes = np.diff(offsets)
    n_removed = segment_sum(span_sizes, span_offsets)
    kept_buffer = np.delete(data, concat_ranges(starts - doc_idx, span_sizes)).tobytes()
    kept_bytes = [
        kept_buffer[start:end]
        for start, end in pairwise(sizes_to_offsets(n_bytes - n_removed))
    ]
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[doc_idx], ends - padded_offsets[doc_idx]],
        ["start", "end"],
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "kept": kept_bytes,
        "text": [content.decode(errors="ignore") for content in kept_bytes],
    }

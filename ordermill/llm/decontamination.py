"""Detect benchmark passages in training texts using spaced seeds, tolerating word substitutions.

A seed is the hash of the words that a mask selects at one position. Document seeds are joined to
benchmark seeds, and each hit is verified against the surrounding word hashes stored with the seed,
so no text is shuffled. A Bloom filter of the benchmark seeds (at most 32 MB) drops nearly all seeds
of clean documents before the join, with no false negatives.

Items that are too short for this, or use a script without spaces, are matched exactly by one hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from ordermill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    hash_to_bucket,
    segment_sum,
)
from ordermill.llm.documents import select_distinct_texts, sanitize_text
from ordermill.llm.tasks import Columns, map_batches, map_chunks, stored
from ordermill.llm.words import (
    Words,
    split_on_whitespace_and_punctuation,
    split_unspaced_scripts,
)
from ordermill.operators.frames import with_columns_no_pushdown

_MAX_FILTER_CELLS = 1 << 22
_FILTER_CELLS_PER_SEED = 8

# Keep chunks small: every seed in benchmark text is a hit and is emitted with its context.
_CHUNK_BYTES = 1 << 18

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


@dataclass(frozen=True)
class OverlapConfig:
    """Matching thresholds: texts overlap if at least `equal_words` of `window` aligned words match.

    An item with fewer words must match in full. Below `min_item_words` it is matched without masks.
    If it also has fewer than `min_item_chars` characters, it is treated as a common phrase and only
    matches an entire document. An East Asian character counts as two characters.

    In a mask, 0 marks an ignored word. For any three substitutions in 13 words, at least one default
    mask avoids all three, so no such overlap is missed.
    """

    window: int = 13
    equal_words: int = 10
    min_item_words: int = 8
    masks: tuple[str, ...] = ("110111", "111011", "1100001011")
    min_item_chars: int = 20

    def __post_init__(self):
        if not max(self.equal_words, *map(len, self.masks)) <= self.window <= 16:
            raise ValueError(
                "the window must hold every mask and `equal_words`, and be 16 at most"
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each overlapping (`doc_id`, `item_id`) pair with `n_matched_words` and `first_word`.

    Matching ignores case and punctuation. Word positions in the document are zero-based.
    """
    return _compute_overlaps(select_distinct_texts(docs), benchmark, config)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag, matching `item_ids` and `n_matched_words`.

    `n_matched_words` is the maximum over the matching items. Null and empty texts never match on
    either side, so an empty benchmark flags no documents. Long texts are not truncated. Documents
    are deduplicated by id, and those with a null id are dropped. Duplicate items count once. An
    item with a null id still flags documents but is omitted from `item_ids`.
    """
    texts = select_distinct_texts(docs)
    overlaps_by_doc = (
        _compute_overlaps(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(
            expr("max(n_matched_words) AS most"), expr("collect_set(item_id) AS items")
        )
    )
    return texts.join(overlaps_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "most IS NOT NULL AS contaminated",
        "zeroifnull(most) AS n_matched_words",
        "coalesce(sort_array(items), array()) AS item_ids",
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    items = benchmark.select("item_id", sanitize_text()).distinct()
    item_seeds = stored(
        _extract_seeds(items, "item_id", config, partial(np.ones_like, dtype=bool))
        .where(col("n_words") >= config.min_item_words)
        .selectExpr(
            "item_id",
            "seed",
            "context AS item_context",
            f"least(n_words, {config.equal_words}) AS needed",
        )
        .distinct()
    )
    bloom_bc = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    doc_seeds = _extract_seeds(
        texts, "doc_id", config, lambda seeds: _might_contain(bloom_bc.value, seeds)
    )
    candidates = with_columns_no_pushdown(
        doc_seeds.join(item_seeds, "seed"), {"equal": _equality_bitmask()}
    )
    verified = with_columns_no_pushdown(
        candidates, {"matched": _match_bitmask(config.window)}
    )
    hits = verified.where("matched <> 0").select("doc_id", "item_id", "at", "matched")
    exact_match_items = stored(_get_exact_match_items(items, config))
    if not exact_match_items.isEmpty():
        hits = hits.unionByName(
            _find_exact_hits(texts, exact_match_items, config.window)
        )
    return _count_matched_words(hits, config.window)


def _get_exact_match_items(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return items to match exactly, with their hashes and `size` (0 to match only entire documents)."""
    min_words = max(config.min_item_words, min(map(len, config.masks)))

    def hash_items(chunk: pa.RecordBatch) -> Columns:
        words = split_on_whitespace_and_punctuation(chunk["text"])
        tokens = split_unspaced_scripts(words)
        needs_exact_match = (words.counts < min_words) | (tokens.counts != words.counts)
        text_idx = np.flatnonzero(needs_exact_match & (tokens.counts > 0))
        starts = tokens.offsets[text_idx]
        sizes = tokens.counts[text_idx]
        hash_spans = _make_rolling_hasher(tokens)
        is_common = _count_weighted_chars(tokens)[text_idx] < config.min_item_chars
        seeds = hash_spans(starts, sizes)
        return {
            "item_id": chunk["item_id"].take(text_idx),
            "size": np.where(is_common, 0, sizes),
            "head": hash_spans(starts, _prefix_sizes(sizes)).view(np.int64),
            "seed": np.where(is_common, mix64(seeds), seeds).view(np.int64),
        }

    schema = f"item_id {dict(items.dtypes)['item_id']}, size long, head long, seed long"
    return map_chunks(items, hash_items, schema, _CHUNK_BYTES)


def _find_exact_hits(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return one hit for each document word covered by an exact match of an item."""
    substring_items = items.where("size > 0")
    sizes = np.array(
        [row.size for row in substring_items.select("size").distinct().collect()],
        np.int64,
    )
    item_hashes = items.select("seed").union(substring_items.select("head"))
    bloom_bc = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_hashes)
    )

    def find_candidate_spans(chunk: pa.RecordBatch) -> Columns:
        words = split_on_whitespace_and_punctuation(chunk["text"])
        tokens = split_unspaced_scripts(words)
        start, end, seeds = _find_exact_spans(
            tokens, sizes, partial(_might_contain, bloom_bc.value)
        )
        text_idx = tokens.text_numbers[start]
        first_word, last_word = (
            np.searchsorted(words.starts, tokens.starts[token_idx], side="right")
            - 1
            - words.offsets[text_idx]
            for token_idx in (start, end - 1)
        )
        doc_ids = chunk["doc_id"].take(text_idx)
        return {
            "doc_id": doc_ids,
            "seed": seeds.view(np.int64),
            "first": first_word,
            "last": last_word,
        }

    spans = map_chunks(
        texts,
        find_candidate_spans,
        "doc_id long, seed long, first long, last long",
        _CHUNK_BYTES,
    )
    return spans.join(items, "seed").select(
        "doc_id",
        "item_id",
        explode(sequence("first", "last")).alias("at"),
        lit(1 << window - 1).cast("long").alias("matched"),
    )


def _find_exact_spans(
    tokens: Words, sizes: np.ndarray, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the start, end and seed of entire texts and spans of `sizes` that pass `seed_filter`."""
    hash_spans = _make_rolling_hasher(tokens)
    candidates = []

    def add_candidates(start: np.ndarray, size: np.ndarray, seeds: np.ndarray) -> None:
        is_candidate = seed_filter(seeds)
        candidates.append(
            (start[is_candidate], (start + size)[is_candidate], seeds[is_candidate])
        )

    starts = tokens.offsets[:-1][tokens.counts > 0]
    counts = tokens.counts[tokens.counts > 0]
    add_candidates(starts, counts, mix64(hash_spans(starts, counts)))
    remaining_tokens = tokens.offsets[tokens.text_numbers + 1] - np.arange(
        len(tokens.starts)
    )
    prefix_sizes = _prefix_sizes(sizes)
    for prefix_size in np.unique(prefix_sizes):
        starts = np.flatnonzero(remaining_tokens >= prefix_size)
        starts = starts[seed_filter(hash_spans(starts, prefix_size))]
        for size in sizes[prefix_sizes == prefix_size]:
            valid_starts = starts[remaining_tokens[starts] >= size]
            add_candidates(valid_starts, size, hash_spans(valid_starts, size))
    return tuple(map(np.concatenate, zip(*candidates)))


def _prefix_sizes(sizes: np.ndarray) -> np.ndarray:
    """Round each size down to a power of two, limiting the number of sizes probed at each word."""
    return np.int64(1) << np.frexp(sizes)[1] - 1


def _make_rolling_hasher(
    words: Words,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes word spans, given by start and size, in constant time each."""
    powers, inverses = (
        np.cumprod(np.full(len(words.starts), base))
        for base in (GOLDEN_RATIO_64, _GOLDEN_RATIO_64_INVERSE)
    )
    prefix_sums = np.insert(np.cumsum(words.hashes * powers), 0, 0)
    return lambda start, size: mix64(
        (prefix_sums[start + size] - prefix_sums[start]) * inverses[start]
    )


def _count_weighted_chars(words: Words) -> np.ndarray:
    """Count the characters in each text's words; code points from U+3000 upward count twice."""
    char_offsets = sizes_to_offsets(
        (words.data & 0xC0 != 0x80).astype(np.int64) + (words.data >= 0xE3)
    )
    return segment_sum(
        char_offsets[words.starts + words.sizes] - char_offsets[words.starts],
        words.offsets,
    )


def _extract_seeds(
    texts: DataFrame,
    id_col: str,
    config: OverlapConfig,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return seeds passing `seed_filter`, with word position `at` and nearby word hashes as `context`."""

    def extract_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split_on_whitespace_and_punctuation(chunk["text"])
        seeds_per_mask = [
            _compute_masked_seeds(words, mask, seed_filter) for mask in config.masks
        ]
        positions, seeds = map(np.concatenate, zip(*seeds_per_mask))
        text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
        context_idx = positions[:, None] + np.arange(1 - config.window, config.window)
        in_bounds = (context_idx >= words.offsets[text_idx, None]) & (
            context_idx < words.offsets[text_idx + 1, None]
        )
        context = np.zeros(context_idx.shape, np.int32)
        context[in_bounds] = words.hashes[context_idx[in_bounds]].astype(np.int32) | 1
        list_offsets = np.arange(len(positions) + 1, dtype=np.int32) * context.shape[1]
        return {
            id_col: chunk[id_col].take(text_idx),
            "n_words": words.counts[text_idx],
            "at": positions - words.offsets[text_idx],
            "seed": seeds.view(np.int64),
            "context": pa.ListArray.from_arrays(list_offsets, context.ravel()),
        }

    seed_schema = "n_words long, at long, seed long, context array<int>"
    return map_chunks(
        texts,
        extract_chunk,
        f"{id_col} {dict(texts.dtypes)[id_col]}, {seed_schema}",
        _CHUNK_BYTES,
    )


def _compute_masked_seeds(
    words: Words, mask: str, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    n_positions = max(len(words.hashes) - len(mask) + 1, 0)
    seeds = np.full(n_positions, int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds *= GOLDEN_RATIO_64
        seeds += words.hashes[offset : offset + n_positions]
    starts = np.flatnonzero(seed_filter(seeds))
    starts = starts[
        starts + len(mask)
        <= words.offsets[np.searchsorted(words.offsets, starts, side="right")]
    ]
    return starts, seeds[starts]


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that stores all bits of a seed in one 64-bit cell."""
    n_cells = min(_FILTER_CELLS_PER_SEED * item_seeds.count() + 1, _MAX_FILTER_CELLS)

    def compute_cell_bits(batches):
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            yield {
                "cell": hash_to_bucket(seeds, n_cells),
                "bits": _bloom_bitmask(seeds).view(np.int64),
            }

    cell_bits = map_batches(
        item_seeds.select("seed"), compute_cell_bits, "cell long, bits long"
    )
    occupied_cells = (
        cell_bits.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[occupied_cells["cell"].to_numpy()] = occupied_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _bloom_bitmask(seeds: np.ndarray) -> np.ndarray:
    hashes = mix64(seeds)
    return reduce(
        np.bitwise_or,
        (np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12, 18)),
    )


def _might_contain(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cell_bits = cells[hash_to_bucket(seeds, len(cells))]
    is_candidate = cell_bits != 0
    indices = np.flatnonzero(is_candidate)
    is_candidate[indices] = _bloom_bitmask(seeds[indices]) & ~cell_bits[indices] == 0
    return is_candidate


def _equality_bitmask() -> Column:
    """Return a bitmask of the context positions where both texts have the same word."""
    return expr("""aggregate(
            transform(context, (word, i) ->
                IF(word <> 0 AND word = item_context[i], shiftleft(1L, i), 0L)),
            0L, (bits, bit) -> bits | bit)""")


def _match_bitmask(window: int) -> Column:
    """Return a bitmask of the matching words in all windows with at least `needed` matches."""
    windows = (
        col("equal").bitwiseAND(((1 << window) - 1) << start) for start in range(window)
    )
    matching_windows = (
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    )
    return reduce(Column.bitwiseOR, matching_windows)


def _count_matched_words(hits: DataFrame, window: int) -> DataFrame:
    """Count the distinct matched words for each document and item, and locate the first.

    Neighbouring hits cover the same words, so their bitmasks are ORed together in 32-word blocks.
    """
    shifted = "shiftleft(matched, CAST(at % 32 AS INT))"
    halves = f"posexplode(array({shifted} & 4294967295L, shiftright({shifted}, 32))) AS (half, bits)"
    lowest_bit = "bit_count((bits & -bits) - 1)"
    return (
        hits.selectExpr("doc_id", "item_id", "at", halves)
        .where("bits <> 0")
        .groupBy("doc_id", "item_id", expr("at DIV 32 + half AS block"))
        .agg(bit_or("bits").alias("bits"))
        .groupBy("doc_id", "item_id")
        .agg(
            expr("sum(bit_count(bits)) AS n_matched_words"),
            expr(f"min(32 * block + {lowest_bit}) - {window - 1} AS first_word"),
        )
    )

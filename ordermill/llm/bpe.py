"""Byte-pair encoding and decoding with vectorized merge rounds.

The distinct words in a chunk of texts are concatenated into one symbol array. Each round merges
the lowest-ranked pair of every word at once, looking up ranks by binary search over the sorted
pair keys. No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from ordermill.llm.arrays import (
    look_up,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from ordermill.llm.documents import select_texts
from ordermill.llm.tasks import Columns, map_batches, map_chunks
from ordermill.llm.vocabulary import Vocabulary, pair_keys
from ordermill.llm.words import get_utf8_buffers

_NO_MERGE = np.iinfo(np.int32).max

# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2 << 20

_DECODE_BATCH_ROWS = 256


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching the `tokenizers` library.

    No special tokens are added, but those that appear in the text are recognized. If `decoded` is
    set, a `decoded` column holds the same text `decode` would return, computed in the same pass.

    Null or empty texts produce no ids, and long texts are never truncated. Among identical pairs
    in a word, the leftmost merges first. Duplicate rows and rows with a null id are all encoded.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = encode_texts(vocab_bc.value, chunk["text"].to_pylist())
        columns = {"doc_id": chunk["doc_id"], "ids": ids}
        return (
            {**columns, "decoded": decode_ids(vocab_bc.value, ids)}
            if decoded
            else columns
        )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return map_chunks(select_texts(docs), encode_chunk, schema, _CHUNK_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the `decoded` text of its `ids`, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                rows = batch.slice(start, _DECODE_BATCH_ROWS)
                yield {
                    "doc_id": rows["doc_id"],
                    "decoded": decode_ids(vocab_bc.value, rows["ids"]),
                }

    valid_ids = F.filter(
        "ids", lambda token: token.between(0, len(vocabulary.spellings) - 1)
    )
    df = encoded.select(
        col("doc_id").cast("long"), coalesce(valid_ids, array()).alias("ids")
    )
    return map_batches(df, decode_batches, "doc_id long, decoded string")


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> pa.ListArray:
    pretokenized = [vocabulary.split(text) for text in texts]
    text_offsets = sizes_to_offsets([len(words) for words in pretokenized])
    words = pa.array(
        list(chain.from_iterable(pretokenized)), pa.binary()
    ).dictionary_encode()
    del pretokenized
    ids, offsets = _apply_merges(
        vocabulary, *_initialize_symbols(vocabulary, words.dictionary)
    )
    word_ids = words.indices.to_numpy()
    sizes = np.diff(offsets)[word_ids]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes)[text_offsets].astype(np.int32),
        ids[concat_ranges(offsets[word_ids], sizes)],
    )


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> list[str]:
    offsets = ids.offsets.to_numpy()
    token_bytes = vocabulary.spellings.take(ids.flatten())
    token_lists = pa.ListArray.from_arrays(offsets - offsets[0], token_bytes)
    joined = pc.binary_join(token_lists, vocabulary.separator)
    return [text.decode(errors="replace") for text in joined.to_pylist()]


def _initialize_symbols(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial symbols, one per byte or special token, and each symbol's word index."""
    data, offsets = get_utf8_buffers(words)
    symbols = vocabulary.inner_bytes[data]
    last_positions = offsets[1:] - 1
    special_indices = (
        pc.index_in(words, vocabulary.special_words).fill_null(-1).to_numpy()
    )
    is_special = special_indices >= 0
    symbols[last_positions] = vocabulary.final_bytes[data[last_positions]]
    symbols[last_positions[is_special]] = vocabulary.special_ids[
        special_indices[is_special]
    ]
    word_ids = offsets_to_segment_ids(offsets)
    keep_mask = ~is_special[word_ids]
    keep_mask[last_positions] = True
    return symbols[keep_mask], word_ids[keep_mask].astype(np.int32)


def _apply_merges(
    vocabulary: Vocabulary, symbols: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fully merged symbols and their word offsets. Finished words skip later rounds."""

    def rank_pairs(positions: np.ndarray) -> None:
        ranks[positions] = _NO_MERGE
        positions = positions[positions + 1 < len(word_ids)]
        positions = positions[word_ids[positions] == word_ids[positions + 1]]
        keys = pair_keys(symbols[positions], symbols[positions + 1])
        ranks[positions] = look_up(
            vocabulary.pair_keys, vocabulary.pair_ranks, keys, _NO_MERGE
        )

    ranks = np.empty(len(symbols), np.int32)
    rank_pairs(np.arange(len(symbols)))
    finished = [(symbols[:0], word_ids[:0])]
    while len(symbols):
        offsets = find_run_offsets(word_ids)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
        )
        is_active = min_ranks != _NO_MERGE
        finished.append((symbols[~is_active], word_ids[~is_active]))
        merge_positions = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[merge_positions] = vocabulary.merged_ids[ranks[merge_positions]]
        ranks[merge_positions] = -1
        is_active[merge_positions + 1] = False
        symbols, word_ids, ranks = (
            symbols[is_active],
            word_ids[is_active],
            ranks[is_active],
        )
        is_stale = ranks < 0
        is_stale[:-1] |= is_stale[1:]
        rank_pairs(np.flatnonzero(is_stale))
    symbols, word_ids = map(np.concatenate, zip(*finished))
    return symbols[np.argsort(word_ids, kind="stable")], sizes_to_offsets(
        np.bincount(word_ids)
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run, as in "aaaa", starting with the first."""
    offsets = find_run_offsets(positions - np.arange(len(positions)))
    return positions[
        (positions - np.repeat(positions[offsets[:-1]], np.diff(offsets))) % 2 == 0
    ]

import math
import random
import zlib
from collections import Counter

import numpy as np

from ordermill.llm import queries
from ordermill.llm.arrays import mix64
from ordermill.llm.bloom import LogFrequencyFilter
from ordermill.llm.language_model import BloomModel, UnigramModel
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_words,
    random_text,
    read_document_texts,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def compute_baseline(counts: Counter, text: str | None) -> tuple:
    """Return (token count, in-vocabulary token count, unigram score, training token count)."""
    total = counts.total()
    frequencies = [counts.get(token, 0) for token in tokenize(text)]
    score = sum(
        math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for count in frequencies
    )
    return len(frequencies), sum(map(bool, frequencies)), score, total


def count_tokens(texts) -> Counter:
    return Counter(token for text in texts for token in tokenize(text))


def walk(seed: int, num_words: int = 200) -> list[str]:
    """Sample words from a Markov chain in which each word has only three possible successors."""
    vocab, rng, state = random_words(0, 100), random.Random(seed), 0
    return [
        vocab[state := (7 * state + rng.randint(1, 3)) % 100] for _ in range(num_words)
    ]


def test_log_frequency_filter_never_underestimates_and_rarely_overestimates():
    keys = np.sort(mix64(np.arange(30_000, dtype=np.uint64)))
    counts = np.random.default_rng(1).zipf(1.6, len(keys))
    shard_masks = [keys < 2**63, keys >= 2**63]
    bloom = LogFrequencyFilter(
        [
            LogFrequencyFilter.build_shard(keys[mask], counts[mask])
            for mask in shard_masks
        ]
    )
    errors = bloom.read(keys) - [int(count).bit_length() for count in counts]
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.08 and (errors > 1).mean() < 0.008
    )
    assert (bloom.read(keys + np.uint64(1)) > 0).mean() < 0.08


def test_edge_case_scores_match_with_and_without_broadcast(spark):
    train_texts = [*(" ".join(walk(seed)) for seed in range(20)), "É é A\x0ba ", None]
    texts = [*train_texts, "", "É unseen", random_text(9, 200_000)]
    train_df = make_corpus(spark, train_texts)
    docs = with_duplicate_and_null_id_rows(make_corpus(spark, texts))
    unigrams = UnigramModel.train(train_df, block_bytes=10_000)
    model = BloomModel.train(train_df, unigrams, block_bytes=10_000)
    counts = count_tokens(train_texts)
    expected = [
        (i, *compute_baseline(counts, texts[i or 0]))
        for i in (*range(len(texts)), 0, None)
    ]
    for broadcast_limit in (0, 10**9):
        assert_same_rows(unigrams.score(docs, broadcast_limit).collect(), expected)
    assert_same_rows(model.score(docs, 0).collect(), model.score(docs).collect())


def test_word_order_affects_score_on_unseen_text(spark):
    train_df = make_corpus(spark, (" ".join(walk(seed)) for seed in range(100)))
    unigrams = UnigramModel.train(train_df)
    docs = make_corpus(spark, [" ".join(walk(999)), " ".join(reversed(walk(999)))])
    scores = collect_by_id(BloomModel.train(train_df, unigrams).score(docs))
    baseline = collect_by_id(unigrams.score(docs))
    assert scores[1].score < baseline[0].base_score < 2 * scores[0].score < 0


def test_singleton_ngrams_lower_perplexity(spark):
    words = random_words(1, 300)
    train_df = make_corpus(spark, [" ".join(words)])
    docs = make_corpus(
        spark, [" ".join(words[100:200]), " ".join(reversed(words[100:200]))]
    )
    scores = collect_by_id(
        BloomModel.train(train_df, UnigramModel.train(train_df)).score(docs)
    )
    assert 10 * scores[0].perplexity < scores[1].perplexity


def test_handles_empty_input_and_empty_training_set(spark):
    empty_df = make_corpus(spark, [])
    docs = make_corpus(spark, ["a b", None])
    unigrams = UnigramModel.train(empty_df)
    model = BloomModel.train(empty_df, unigrams)
    assert_same_rows(
        unigrams.score(docs, -1).collect(), [(0, 3, 0, 0.0, 0), (1, 1, 0, 0.0, 0)]
    )
    assert [row.score for row in model.score(docs).collect()] == [0, 0]
    assert model.score(empty_df).count() == 0


def test_query_excludes_held_out_documents_from_training(spark, small_data):
    texts = read_document_texts(small_data)
    held_out_ids = {i for i in texts if zlib.crc32(b"%d" % i) % 10 == 0}
    counts = count_tokens(text for i, text in texts.items() if i not in held_out_ids)
    rows = queries.language_model_scores(spark, small_data).collect()
    assert_same_rows(
        [(*row[:4], row.base_score, row.train_tokens) for row in rows],
        [
            (i, i in held_out_ids, *compute_baseline(counts, text))
            for i, text in texts.items()
        ],
    )
    assert all(-math.inf < row.score < 0 for row in rows)

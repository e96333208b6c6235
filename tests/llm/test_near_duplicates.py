import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import near_duplicates, queries
from ordermill.llm.arrays import mix64, sizes_to_offsets
from ordermill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ordermill.llm.sketches import compute_shingle_hashes, compute_sketches
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_words,
    random_text,
    read_document_texts,
    with_duplicate_and_null_id_rows,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size + 1, bool(words)))
    }


def reference_near_duplicates(texts: dict, size: int) -> dict:
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged_group = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return {
        i: (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    }


def make_edge_case_texts() -> list[str | None]:
    """Generate chained edits, variants near the similarity threshold, and texts with shared boilerplate."""
    rng = random.Random(5)

    def replace_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"new{rng.random()}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    edit_chain = [random_words(1, 60)]
    for _ in range(40):
        edit_chain.append(replace_words(edit_chain[-1], 1))
    variants = [
        replace_words(random_words(2, 120), rng.randint(1, 4)) for _ in range(120)
    ]
    boilerplate_docs = [
        random_words(3, 30) + random_words(i, rng.randint(1, 12))
        for i in range(100, 220)
    ]
    long_text = random_words(4, 30_000)
    texts = list(
        map(
            " ".join,
            (
                *edit_chain,
                *variants,
                *boilerplate_docs,
                long_text,
                replace_words(long_text, 9),
            ),
        )
    )
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "É",
        "é",
        "a b c d e f g h",
    ]
    rng.shuffle(texts)
    return [*texts, "a b c d e f g"]


def test_groups_match_brute_force(spark, many_partitions):
    texts = make_edge_case_texts()
    docs = with_duplicate_and_null_id_rows(make_corpus(spark, texts))
    actual = collect_by_id(
        group_near_duplicates(docs, SimilarityConfig(shingle_words=4))
    )
    assert actual == reference_near_duplicates(dict(enumerate(texts)), 4)
    assert not actual[
        len(texts) - 1
    ].kept, "four shingles of five are exactly at the threshold"


def test_large_groups_and_shared_boilerplate_need_few_comparisons_per_document(
    spark, monkeypatch
):
    def count_and_verify(pairs, *args, verify=near_duplicates._verified):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    pair_counts, words = [], random_words(1, 100)
    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    variants = [
        " ".join([*words[: i % 100], f"new{i}", *words[i % 100 :]]) for i in range(1000)
    ]
    boilerplate_docs = [
        f"{random_text(2, 40)} {random_text(seed, 20)}" for seed in range(10, 1010)
    ]
    groups = collect_by_id(
        group_near_duplicates(make_corpus(spark, variants + boilerplate_docs))
    )
    assert {i for i, row in groups.items() if row.kept} == {0, *range(1000, 2000)}
    assert sum(pair_counts) < 10 * len(groups)


@pytest.mark.parametrize("texts", [[], [None, random_text(1, 9), random_text(2, 9)]])
def test_handles_input_without_near_duplicates(spark, texts):
    actual = collect_by_id(group_near_duplicates(make_corpus(spark, texts)))
    assert actual == reference_near_duplicates(dict(enumerate(texts)), 5)


def test_query_matches_brute_force(spark, small_data):
    actual = collect_by_id(queries.near_duplicate_groups(spark, small_data))
    assert actual == reference_near_duplicates(read_document_texts(small_data), 4)


def test_shingles_do_not_cross_document_boundaries():
    texts = ["a b c", "", "d e f g h", "a b c", "x x x x x x"]
    hashes, offsets = compute_shingle_hashes(pa.array(texts), 4)
    assert np.diff(offsets).tolist() == [1, 0, 2, 1, 1]
    assert hashes[0] == hashes[3]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = mix64(np.arange(200 * 2 * size, dtype=np.uint64)).reshape(200, -1)
    hash_sets = elements[:, :size], elements[:, size // 3 :][:, :size]
    a, b = (
        compute_sketches(hashes.ravel(), sizes_to_offsets([size] * 200), 128)
        for hashes in hash_sets
    )
    assert max(a.max(), b.max()) < np.iinfo(np.uint64).max
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.1 * (0.25 / 128) ** 0.5

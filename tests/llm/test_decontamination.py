import random
import re
from itertools import combinations

import pytest

from ordermill.llm import queries
from ordermill.llm.decontamination import (
    OverlapConfig,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_words,
    random_text,
    read_parquet_rows,
    read_document_texts,
    table,
    with_conflicting_columns,
    with_duplicate_and_null_id_rows,
)


def make_benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id long, text string"))


def reference_matched_words(doc: list[str], item: list[str]) -> set[int]:
    """Find matched word positions in `doc` by brute force over every alignment and window."""
    matched = set()
    for offset in range(-len(item), len(doc)):
        aligned = enumerate(item, start=offset)
        equal_positions = [
            pos for pos, word in aligned if 0 <= pos < len(doc) and doc[pos] == word
        ]
        for start in equal_positions:
            window = [pos for pos in equal_positions if start <= pos < start + 13]
            if len(window) >= min(len(item), 10):
                matched.update(window)
    return matched


def test_at_least_one_mask_avoids_any_three_substitutions():
    config = OverlapConfig()
    mask_placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in config.masks
        for start in range(config.window - len(mask) + 1)
    ]
    for substitutions in combinations(
        range(config.window), config.window - config.equal_words
    ):
        assert any(placement.isdisjoint(substitutions) for placement in mask_placements)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        random_words(seed, size) for seed, size in enumerate([7, 8, 9, 12, 13, 30, 70])
    ]
    docs = []
    for seed in range(150):
        noise_rate = rng.choice([0, 0.1, 0.25, 0.4])
        passage = [
            "other" if rng.random() < noise_rate else word for word in rng.choice(items)
        ]
        context = random_words(100 + seed, rng.choice([0, 3, 50]))
        insert_pos = rng.randint(0, len(context))
        docs.append(
            context[:insert_pos]
            + passage[rng.choice([0, 0, 4]) :]
            + context[insert_pos:]
        )
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    actual = find_overlaps(
        make_corpus(spark, map(" ".join, docs)), benchmark_df
    ).collect()
    assert set(actual) == {
        (doc_id, item_id, len(matched), min(matched))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (matched := reference_matched_words(doc, item))
    }
    assert 30 < len(actual) < 120


def test_short_and_unsegmented_items_require_full_match(spark):
    # These questions are synthetic test data.
    chinese = "小明有三个苹果，他吃了一个还剩几个？"
    japanese = "日本で一番高い山の名前は何ですか"
    clauses = ",".join(f"第{number}条路" for number in "一二三四五六七八")
    items = [
        "Which river crosses Exampleton?",
        chinese,
        japanese,
        "Of course",
        clauses,
        "?!",
    ]
    expected = {
        "which RIVER crosses, Exampleton": [(0, 4, 0)],
        f"A quiz: {items[0]} Again: {items[0]}": [(0, 8, 2)],
        "Which river crosses": [],
        "Exampleton": [],
        "Sandwich river crosses Exampleton": [],
        chinese: [(1, 1, 0)],
        f"练习 请问{chinese.replace('，', ', ')}答案是两个": [(1, 2, 1)],
        chinese.replace("三", "五"): [],
        f"問題です{japanese}と聞かれた": [(2, 1, 0)],
        "Of course!": [(3, 2, 0)],
        "That is of course common": [],
        f"先走{clauses}再回家": [(4, 8, 0)],
        "": [],
    }
    overlaps_df = find_overlaps(
        make_corpus(spark, expected), make_benchmark(spark, enumerate(items))
    )
    assert sorted(map(tuple, overlaps_df.collect())) == [
        (doc_id, *hit) for doc_id, hits in enumerate(expected.values()) for hit in hits
    ]


def test_finds_items_of_one_to_seven_words(spark):
    items = [[word * 7 for word in random_words(size, size)] for size in range(1, 8)]
    docs_df = make_corpus(
        spark, (f"{random_text(50, 30)} {' '.join(item)} end" for item in items)
    )
    overlaps_df = find_overlaps(
        docs_df, make_benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert set(overlaps_df.collect()) == {
        (i, i, len(item), 30) for i, item in enumerate(items)
    }


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    words = random_words(1, 18)
    null_id_item_text = random_text(2, 20)
    texts = [
        "“" + ", ".join(words).upper() + "”",
        f"{random_text(3, 150_000)} {' '.join(words)}",
        " ".join(words[:9]),
        " ".join(words[9:]),
        null_id_item_text,
        None,
        "",
    ]
    items = [
        (7, " ".join(words)),
        (7, " ".join(words)),
        (None, null_id_item_text),
        (8, None),
        (9, ""),
    ]
    docs_df = with_duplicate_and_null_id_rows(make_corpus(spark, texts))
    flags = collect_by_id(flag_contaminated(docs_df, make_benchmark(spark, items)))
    contaminated = (True, 18, [7])
    clean = (False, 0, [])
    expected = [contaminated, contaminated, clean, clean, (True, 20, []), clean, clean]
    assert {i: row[1:] for i, row in flags.items()} == dict(enumerate(expected))


@pytest.mark.parametrize(
    "texts, items",
    [
        ([], [(1, random_text(1, 20))]),
        ([random_text(1, 20)], []),
        (["", None], [(1, random_text(1, 6))]),
    ],
)
def test_empty_corpus_or_benchmark_flags_nothing(spark, texts, items):
    flags = flag_contaminated(
        make_corpus(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert [row.contaminated for row in flags] == [False] * len(texts)


def test_benchmark_leaks_flags_documents_with_ngram_overlap(spark, medium_data):
    def extract_ngrams(text: str | None, n: int) -> set:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_docs(n: int) -> set[int]:
        items = read_parquet_rows(medium_data, "benchmark")
        item_ngrams = set().union(*(extract_ngrams(item["text"], n) for item in items))
        return {
            i
            for i, text in read_document_texts(medium_data).items()
            if extract_ngrams(text, n) & item_ngrams
        }

    flags = collect_by_id(queries.benchmark_leaks(spark, medium_data))
    assert flags.keys() == read_document_texts(medium_data).keys()
    assert (
        set()
        < find_overlapping_docs(13)
        <= {i for i, row in flags.items() if row.contaminated}
        <= find_overlapping_docs(5)
    )

import math
import random
import zlib
from collections import Counter

import pytest

from ordermill.llm import queries
from ordermill.llm.language_id import LanguageIdentifier
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    read_parquet_rows,
    table,
    with_conflicting_columns,
    with_duplicate_and_null_id_rows,
)

# Syllables used to generate text for each synthetic language.
SYLLABLES = {
    "aa": "ka ti mo ra ne",
    "bb": "ak it om ar en",
    "cc": "жу да ло 𐐨𐐩",
    "zz": "xq vw zh",
}


def generate_language_text(lang: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def train_identifier(spark, rows, **train_kwargs) -> LanguageIdentifier:
    labelled_df = with_conflicting_columns(
        table(spark, rows, "lang string, text string")
    )
    return LanguageIdentifier.train(labelled_df, **train_kwargs)


def kneser_ney_bits(train_texts: list[str], text: str) -> float:
    """Return bits per symbol using a string-based reference implementation of Kneser-Ney."""

    def char_ngrams(doc: str) -> list[str]:
        return [f"   {doc} "[pos : pos + 4] for pos in range(len(doc) + 1)]

    counts = {4: Counter(ngram for doc in train_texts for ngram in char_ngrams(doc))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (list(order_counts.values()).count(frequency) for frequency in (1, 2))
        discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return -sum(math.log2(probability(ngram)) for ngram in char_ngrams(text)) / len(
        char_ngrams(text)
    )


def make_labelled_rows() -> list[tuple]:
    rows = [
        (lang, generate_language_text(lang, seed))
        for lang in ("aa", "bb", "cc")
        for seed in range(300)
    ]
    return [*rows, (None, generate_language_text("zz", 1)), ("aa", None), ("dd", "123")]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(spark, make_labelled_rows())


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_bits_per_symbol_matches_reference_and_ties_break_alphabetically(
    spark, broadcast_bytes
):
    train_texts = [generate_language_text("aa", seed) for seed in range(3)]
    text = generate_language_text("aa", 9) + " xka"
    rows = [(lang, doc) for lang in ("y", "x") for doc in train_texts]
    tied_identifier = train_identifier(spark, rows, broadcast_bytes=broadcast_bytes)
    assert (tied_identifier.models.rare is None) == (broadcast_bytes > 0)
    row = tied_identifier.identify(
        make_corpus(spark, [f"¡{text.upper().replace(' ', ', 7 ')}!"])
    ).first()
    assert row.bits_per_symbol == pytest.approx(
        kneser_ney_bits(train_texts, text), rel=1e-5
    )
    assert (row.lang_pred, row.score) == ("x", 0.5)


def test_models_too_large_to_broadcast_give_the_same_results(
    spark, identifier, many_partitions
):
    split_identifier = train_identifier(
        spark, make_labelled_rows(), broadcast_bytes=4_000
    )
    assert identifier.models.rare is None and not split_identifier.models.rare.isEmpty()
    texts = [
        generate_language_text(lang, 2_000, num_words)
        for lang in SYLLABLES
        for num_words in (40, 2, 40)
    ]
    docs = with_duplicate_and_null_id_rows(make_corpus(spark, [*texts, None, "", "12"]))
    expected, actual = (
        model.identify(docs).orderBy("doc_id").collect()
        for model in (identifier, split_identifier)
    )
    assert len(expected) == len(texts) + 5
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_handles_edge_case_rows(spark, identifier):
    mixed_language_text = f"{generate_language_text('aa', 1, 50_000)} {generate_language_text('bb', 1, 200_000)}"
    texts = [
        generate_language_text("cc", 999),
        mixed_language_text,
        "kati",
        None,
        "",
        "12 + 3 ́",
    ]
    rows = identifier.identify(
        with_duplicate_and_null_id_rows(make_corpus(spark, texts))
    ).collect()
    expected = dict(enumerate(["cc", "bb", "aa", "und", "und", "und"])) | {None: "cc"}
    assert len(rows) == 8 and {row.doc_id: row.lang_pred for row in rows} == expected
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )


def test_rejects_unseen_language_with_few_false_rejections(spark, identifier):
    texts = [
        generate_language_text(lang, seed)
        for lang in ("aa", "zz")
        for seed in range(1000, 1100)
    ]
    rejected_ids = set(
        collect_by_id(identifier.identify(make_corpus(spark, texts)).where("rejected"))
    )
    assert rejected_ids >= set(range(100, 200)) and len(rejected_ids) <= 110


def test_handles_empty_input_and_empty_training_set(spark, identifier):
    assert identifier.identify(make_corpus(spark, [])).count() == 0
    untrained_predictions = train_identifier(spark, []).identify(
        make_corpus(spark, ["kati"])
    )
    assert untrained_predictions.collect() == [(0, "und", 0.0, None, True)]


def test_held_out_accuracy(spark, medium_data):
    predictions = collect_by_id(queries.document_languages(spark, medium_data))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2)
        for i, row in predictions.items()
    )
    held_out_rows = [
        row
        for row in read_parquet_rows(medium_data)
        if predictions[row["doc_id"]].held_out
    ]
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"]
        for row in held_out_rows
        if row["lang"]
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)

import hashlib
import json
import os
import random
import sys
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from ordermill.llm import bpe, queries
from ordermill.llm.vocabulary import Vocabulary
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_text,
    read_document_texts,
    table,
    with_conflicting_columns,
    with_duplicate_and_null_id_rows,
)

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "Hello,  WORLD!\r\nIt's 2026; they'RE here.",
    "a" * 1001,
    "!" * 77,
    "ΟΔΟΣ İstanbul ẞ é Å",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "\x00\x1c\x85 ᠎​　z",
    "日本語 😀👩‍👩‍👧 ½ ١٢٣",
    "".join(random_text(1, 600).split()),
    random_text(2, 60_000),
]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    """Return a `Vocabulary` and a reference `Tokenizer` loaded from the same file."""
    content = tokenizer_file(request.param).read_text()
    return Vocabulary(json.loads(content)), Tokenizer.from_str(content)


def assert_matches_reference_tokenizer(tokenizer_pair, texts: list[str]) -> None:
    vocabulary, reference = tokenizer_pair
    ids = bpe.encode_texts(vocabulary, texts)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
    ] == []
    assert bpe.decode_ids(vocabulary, ids) == reference.decode_batch(expected, False)


def test_edge_case_and_random_texts_match_reference(both):
    rng = random.Random(1)
    fragments = [*"aabeinrst  'ÉΣ.!1\ṇ́", "<|endoftext|>", "ing", "the"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)
    ]
    assert_matches_reference_tokenizer(both, EDGE_CASE_TEXTS + random_texts)
    assert_matches_reference_tokenizer(both, [""])


def test_unicode_code_points_match_reference(both):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    assert_matches_reference_tokenizer(
        both, [f"A{chr(cp)}̣b {chr(cp)}" for cp in code_points]
    )


def test_encoding_and_decoding_on_spark(spark, both):
    vocabulary, reference = both
    texts = [*EDGE_CASE_TEXTS[2:], None]
    encoded_df = bpe.encode(
        with_duplicate_and_null_id_rows(make_corpus(spark, texts)), vocabulary
    )
    rows = bpe.decode(with_conflicting_columns(encoded_df), vocabulary).collect()
    assert len(rows) == len(texts) + 2
    for doc_id, decoded in rows:
        ids = reference.encode(texts[doc_id or 0] or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
    assert (
        bpe.decode(bpe.encode(make_corpus(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_unknown_and_null_ids_are_skipped(spark, both):
    vocabulary, reference = both
    encoded_df = table(
        spark,
        [(0, None), (1, [None, 70, -1, 10**6, 71])],
        "doc_id long, ids array<int>",
    )
    assert collect_by_id(bpe.decode(encoded_df, vocabulary)) == {
        0: (0, ""),
        1: (1, reference.decode([70, 71])),
    }


def test_rejects_unsupported_option_that_affects_token_ids():
    config = json.loads(tokenizer_file(queries.TOKENIZER_FILE).read_text())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(config)


def test_token_round_trip_digests_match_reference(spark, small_data):
    reference = Tokenizer.from_file(str(tokenizer_file(queries.TOKENIZER_FILE)))
    expected = {}
    for doc_id, text in read_document_texts(small_data).items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected[doc_id] = (doc_id, len(ids), *digests)
    assert collect_by_id(queries.token_round_trip(spark, small_data)) == expected

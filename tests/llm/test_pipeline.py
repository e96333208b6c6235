import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm.queries import TOKENIZER_FILE, read_table
from ordermill.llm.tasks import stored
from tests.llm.support import (
    collect_by_id,
    random_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(1, 60)
ITEM = random_text(2, 20)

# Synthetic corpus with one test case per pipeline stage. The insult is also synthetic.
TEXTS = {
    0: f"You stupid idiot. {random_text(3, 100)}",
    1: random_text(3, 100),
    2: random_text(3, 100) + " more",
    3: f"{random_text(4, 100)}\n{PASSAGE}",
    4: f"{PASSAGE}É{random_text(5, 100)}",
    5: PASSAGE,
    6: f"{random_text(6, 50)} {ITEM}",
    7: None,
    8: "",
    9: random_text(7, 50_000),
}


def write_pipeline_inputs(spark, data_dir, documents) -> str:
    tables = {
        "documents": with_conflicting_columns(
            table(spark, documents, DOCUMENTS_SCHEMA)
        ),
        "labels": table(spark, [(0, 1), (1, 0), (3, None)], "doc_id long, toxic int"),
        "benchmark": table(spark, [(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def odd_folder(spark, tmp_path):
    rows = [
        (i, text, None, "web", text and len(text) or None) for i, text in TEXTS.items()
    ]
    duplicate_and_null_id_rows = [
        rows[1],
        (3, "a", "en", None, 1),
        (None, *rows[3][1:]),
    ]
    return write_pipeline_inputs(spark, tmp_path, rows + duplicate_and_null_id_rows)


def test_each_stage_processes_previous_stage_output(spark, odd_folder):
    docs = read_table(spark, odd_folder)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, odd_folder).dtypes
        docs = stored(stage(spark, docs, odd_folder))
        stage_outputs.append(collect_by_id(docs))
    dropped_ids = [
        sorted(before.keys() - after.keys())
        for before, after in zip([TEXTS, *stage_outputs], stage_outputs)
    ]
    assert dropped_ids == [[0], [2], [5], [6], []]

    expected_texts = TEXTS | {4: "É" + random_text(5, 100)}
    assert all(row.text == expected_texts[i] for i, row in stage_outputs[3].items())
    assert (stage_outputs[3][4].n_chars, stage_outputs[3][4].rank) == (
        len(expected_texts[4]),
        "extra",
    )
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for doc_id, row in stage_outputs[4].items():
        assert (
            row.ids
            == reference_tokenizer.encode(
                expected_texts[doc_id] or "", add_special_tokens=False
            ).ids
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_pipeline_inputs(spark, tmp_path, []))
    assert (result.columns, result.count()) == (["doc_id", "ids", "n_tokens"], 0)

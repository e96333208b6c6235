import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ordermill.llm import queries, toxicity_training
from ordermill.llm.abuse_grammar import find_matches
from ordermill.llm.toxicity import ToxicityModel, score_toxicity
from ordermill.llm.transducers import Arc, Transducer
from ordermill.llm.words import split_on_whitespace_and_punctuation
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_text,
    read_parquet_rows,
    table,
    with_duplicate_and_null_id_rows,
)

# All insults and threats in this file are synthetic test data.
CLAUSES = {
    "What a nice day.": [],
    "Idiot.": [set()],
    "YOU are a stupid idiot!": [{"targeted"}, {"targeted", "stacked"}],
    "You aren't an idiot.": [{"targeted", "negated"}],
    "Not today. Idiot.": [set()],
    "Not that it matters much here, idiot": [set()],
    "She said the mayor was a moron.": [{"reported"}],
    "The sign read “Stop. Losers only.” Fool.": [{"reported"}, set()],
    "I'll kill you": [{"violent", "intended"}],
    "I will never hurt you": [{"violent", "intended", "negated"}],
    "We will kill the stale process for you": [],
}


@pytest.mark.parametrize("text", CLAUSES)
def test_grammar_assigns_factors_from_clause_context(text):
    words = split_on_whitespace_and_punctuation(
        pa.array(['an open " quote and not', text, "you"])
    )
    matches = find_matches(words, ToxicityModel().insults)
    assert [set(match.factors) for match in matches] == CLAUSES[text]


def test_transducer_composition_matches_sequential_application():
    running_sum = Transducer(
        0, range(3), lambda acc, x: Arc((acc + x) % 3, acc, ("a",) * x)
    )
    change_detector = Transducer(
        None, range(3), lambda prev, x: Arc(x, x != prev, ("b",) * (x == prev))
    )
    symbols = random.Random(1).choices(range(3), k=200)
    first_arcs = list(running_sum.run(symbols))
    second_arcs = change_detector.run(arc.output for arc in first_arcs)
    expected = [
        (b.output, a.factors + b.factors) for a, b in zip(first_arcs, second_arcs)
    ]
    assert [
        arc[1:] for arc in running_sum.compose(change_detector).run(symbols)
    ] == expected


def test_scores_edge_case_rows_without_training_labels(spark):
    texts = [
        "Fine day. " * 200_000 + "You idiot!",
        None,
        "",
        "You are not an idiot",
        "Fool. Jerk.",
    ]
    docs = with_duplicate_and_null_id_rows(make_corpus(spark, texts))
    model = toxicity_training.fit(
        docs, table(spark, [(0, None)], "doc_id long, toxic int")
    )
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 7 and all(0 < row.score < 1 for row in rows)
    assert {row.doc_id: row[2:] for row in rows} == {
        None: (1, 1, "you idiot"),
        0: (1, 1, "you idiot"),
        1: (0, 0, None),
        2: (0, 0, None),
        3: (0, 1, "you are not an idiot"),
        4: (1, 2, "fool"),
    }
    assert score_toxicity(make_corpus(spark, []), model).count() == 0


def test_training_adds_toxic_stems_and_removes_benign_words(spark):
    def make_text(doc_id: int) -> str:
        suffix = random_text(doc_id, 1)
        phrases = [
            f"zorq{suffix} and zorq{suffix[::-1]}",
            "jerk sauce, jerk pork",
            "",
            "",
        ]
        return f"{random_text(doc_id, 30)} {phrases[doc_id % 4]}"

    docs = make_corpus(spark, [*map(make_text, range(200)), None])
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)] + [
        (200, 0),
        (None, 1),
    ]
    model = toxicity_training.fit(
        docs, table(spark, labels * 2, "doc_id long, toxic int")
    )
    assert "zorq" in model.insults and "jerk " not in model.insults
    flagged_df = score_toxicity(docs, model).where("predicted = 1")
    assert set(collect_by_id(flagged_df)) == set(range(0, 200, 4))


def test_held_out_precision_and_recall(spark, large_data):
    scores = collect_by_id(queries.toxicity_scores(spark, large_data))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, row in scores.items()
    )
    labels = [
        row
        for row in read_parquet_rows(large_data, "labels")
        if scores[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in labels if scores[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) >= 0.97 * len(flagged_ids)
    # The recall threshold is lower because about 5% of texts labelled toxic contain no insult.
    assert len(toxic_ids & flagged_ids) >= 0.92 * len(toxic_ids)


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    queries.read_table(spark, small_data).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = queries.read_table(spark, small_data, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_by_id(queries.toxicity_scores(spark, path))
        for path in (small_data, tmp_path)
    )
    assert before == after

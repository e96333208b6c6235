import duckdb
import pytest

from ordermill.llm import quality, queries
from ordermill.llm.sql import QUALITY_MEASUREMENTS
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_words,
    random_text,
    read_parquet_rows,
    table,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def measure_with_sql(documents) -> list[tuple]:
    return (
        duckdb.connect()
        .register("documents", documents)
        .sql(QUALITY_MEASUREMENTS)
        .fetchall()
    )


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n\t": (0, 0, 0, 0, 0),
        "a b\x0bc 😀": (3, 5, 0, 0, 0),
        "x #\n\nx #\n\nx # \nx #": (8, 8, 4, 2, 8),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e f - a b c d e f + A b c d e": (19, 19, 0, 0, 12),
    }
    actual = collect_by_id(
        quality.compute_quality_metrics(make_corpus(spark, cases)).select(BASE_COLUMNS)
    )
    assert [actual[i][1:] for i in range(len(cases))] == list(cases.values())


def test_metrics_cover_full_text_and_preserve_duplicate_rows(spark):
    docs = make_corpus(spark, [f"{random_text(1, 60_000)}\n{random_text(1, 700)}"])
    rows = quality.compute_quality_metrics(
        with_duplicate_and_null_id_rows(docs)
    ).collect()
    assert [(row.n_words, row.n_repeat_words) for row in rows] == [(60_700, 1_400)] * 3


def test_policies_depend_only_on_failure_bits(spark):
    words = random_words(2, 40)
    texts = [" ".join(words), "too short", " | ".join(words), " ".join(words).upper()]
    metrics_df = quality.compute_quality_metrics(
        make_corpus(spark, [*texts, "\n".join(words)])
    )
    verdicts = collect_by_id(
        quality.apply_policy(metrics_df.select("doc_id", "failure_bits"))
    )
    assert [(verdicts[i].kept, verdicts[i].failed_rules) for i in range(5)] == [
        (True, ""),
        (False, "too_short"),
        (False, "symbol_heavy"),
        (False, "shouting"),
        (True, "list_like"),
    ]
    assert (
        quality.apply_policy(metrics_df, quality.BASE_POLICY).where("kept").count() == 4
    )


def test_rule_ablations_match_hand_computed_values(spark):
    a, b, c = (quality.QualityRule(bit, name, "true") for bit, name in enumerate("abc"))
    metrics_df = table(
        spark, [(bits,) for bits in (0, 1, 1, 3, 2, 6, 7)], "failure_bits long"
    )
    assert_same_rows(
        quality.compute_rule_ablations(
            metrics_df, [quality.QualityPolicy(9, hard=(a,), soft=(b, c))]
        ).collect(),
        [(9, "a", 4, 2, 5, 6, 0), (9, "b", 4, 2, 3, 5, 0), (9, "c", 2, 2, 3, 3, 2)],
    )


def test_handles_empty_input(spark):
    metrics_df = quality.compute_quality_metrics(make_corpus(spark, []))
    assert (
        metrics_df.count()
        == quality.compute_rule_ablations(metrics_df, [quality.CURRENT_POLICY]).count()
        == 0
    )


def test_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError):
        quality.compute_quality_metrics(
            make_corpus(spark, []),
            [quality.TOO_SHORT, quality.QualityRule(0, "x", "true")],
        )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small_data, capsys):
    quality.compute_quality_metrics(queries.read_table(spark, small_data)).where(
        "failure_bits = 0"
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
    assert plan.count("split(") == 1


def test_query_matches_sql_and_quality_labels(spark, medium_data):
    verdicts = collect_by_id(queries.quality_verdicts(spark, medium_data))
    expected = measure_with_sql(queries.read_table(spark, medium_data).toArrow())
    assert_same_rows((row[:7] for row in verdicts.values()), expected)
    labels = [
        row
        for row in read_parquet_rows(medium_data, "labels")
        if row["quality"] is not None
    ]
    labelled_verdicts = [(verdicts[row["doc_id"]], row["quality"]) for row in labels]
    is_correct = [
        row.kept == bool(label)
        for row, label in labelled_verdicts
        if not row.base_failed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

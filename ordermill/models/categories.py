"""Product category classification based on the words in product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    split,
    struct,
    transform,
    try_divide,
)

from ordermill.operators.frames import skew_join_aggregate
from ordermill.operators.ordered import top_k
from ordermill.session import materialize

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\d]+"
_IS_LABELLED = "coalesce(category, '') <> ''"

# A word's vote is its smoothed purity raised to this power, so one discriminative word outweighs
# several ambiguous ones.
_VOTE_EXPONENT = 3

# Scale votes to integers so that their totals do not depend on summation order.
_VOTE_SCALE = 10**9


def suggest_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category from the labels of all other products (leave-one-out).

    Each word votes for the most frequent category among the other labelled products containing it.
    An empty token is added to every name as a fallback when no other word is informative.
    `confidence` is the predicted category's share of the votes.
    """
    name_tokens = split(lower(coalesce("name", lit(""))), _WORD_SEPARATOR_PATTERN)
    words = products.select(
        "products_id",
        "category",
        explode(array_union(lit([""]), name_tokens)).alias("word"),
    )
    word_predictions = skew_join_aggregate(
        words, _get_top_labels_per_word(words), "word", "left"
    ).withColumns(
        {
            "choice": array_min(transform("leaders", _leave_one_out_support)),
            "other_labelled": col("labelled") - expr(_IS_LABELLED).cast("int"),
        }
    )
    purity = col("choice.support") / (col("other_labelled") + 1)
    votes = word_predictions.groupBy("products_id", "category", "choice.label").agg(
        F.sum(ceil(_VOTE_SCALE * purity**_VOTE_EXPONENT)).alias("votes")
    )
    return votes.groupBy("products_id", "category").agg(
        expr(
            "min_by(label, (-votes, label)) FILTER (WHERE votes > 0) AS suggested_category"
        ),
        try_divide(F.max("votes"), F.sum("votes")).alias("confidence"),
    )


def _get_top_labels_per_word(words: DataFrame) -> DataFrame:
    """Return each word's labelled product count and its two most frequent labels.

    Excluding one product can only promote the second-ranked label, so the top two are enough for
    exact leave-one-out predictions.
    """
    labelled = words.where(_IS_LABELLED).withColumnRenamed("category", "label")
    counts = materialize(
        labelled.groupBy("word", "label").agg(count("*").alias("support"))
    )
    return (
        top_k(counts, [desc("support"), "label"], 2, keys=["word"])
        .groupBy("word")
        .agg(collect_list(struct("label", "support")).alias("leaders"))
        .join(counts.groupBy("word").agg(F.sum("support").alias("labelled")), "word")
    )


def _leave_one_out_support(leader: Column) -> Column:
    """Return a label and its leave-one-out support in a struct that sorts highest support first."""
    support = leader["support"] - leader["label"].eqNullSafe(col("category")).cast(
        "int"
    )
    return struct(-support, leader["label"].alias("label"), support.alias("support"))

"""Predict a product's category from its name and description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    transform,
)

from starwright.functions.measures import row_count
from starwright.functions.text import filled_key, standard_category
from starwright.operators.grouping import last_per_key
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.scratch import materialize

# Vote weight = (products with the token and label / (products with the token + VOTE_SMOOTHING)) ** VOTE_EXPONENT.
# Smoothing down-weights rare tokens, and the exponent keeps many weak tokens from outvoting one discriminative token.
VOTE_SMOOTHING = 2
VOTE_EXPONENT = 4

# Votes are scaled by this factor and summed as integers, so floating-point summation order can't decide a tie.
VOTE_SCALE = 10**9


def classify_product_category(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict every product's cleansed category from its name and description.

    Use it to impute missing categories and flag suspect labels. Each token votes for its most frequent category
    among the *other* products (leave-one-out), so a product's own label never leaks into its prediction.
    """
    products_df = Star(spark, source_dir, settings)["dim_product"]
    cleansed_df = products_df.withColumn("category", standard_category("category"))
    labelled_df = cleansed_df.withColumn("label", filled_key("category"))
    # Add an empty token to every product as a fallback. It votes for the majority class when no other token helps.
    tokens = array_union(
        concat(_tokenize_column("product_name"), _tokenize_column("description")),
        array(lit("")),
    )
    documents_df = materialize(
        labelled_df.hint("rebalance").select(
            "product_id", "label", tokens.alias("words")
        )
    )
    tokens_df = documents_df.select(
        "product_id", "label", explode("words").alias("word")
    )
    predictions_df = predict_leave_one_out(tokens_df, "product_id")
    return documents_df.join(predictions_df, "product_id", "left").selectExpr(
        "product_id", "label AS category_key", "prediction AS predicted_key"
    )


def predict_leave_one_out(tokens_df: DataFrame, id_column: str) -> DataFrame:
    """Return a leave-one-out ``prediction`` for each document, given distinct (id, label, word) rows.

    Removing one document from a token's counts can only promote its second-ranked label, so the model stores the
    top two labels per token. The model stays in a DataFrame, so it scales to any vocabulary size.
    """
    counts_df = (
        tokens_df.where("label IS NOT NULL")
        .groupBy("word", "label")
        .agg(row_count("uses"))
    )
    label_rank = row_number().over(
        Window.partitionBy("word").orderBy(desc("uses"), desc("label"))
    )
    top_labels_df = (
        counts_df.withColumn("place", label_rank)
        .where("place <= 2")
        .groupBy("word")
        .agg(
            expr("max(struct(uses, label)) AS first"),
            expr("max(struct(uses, label)) FILTER (WHERE place = 2) AS second"),
        )
    )
    model_df = top_labels_df.join(
        counts_df.groupBy("word").agg(F.sum("uses").alias("all_uses")), "word"
    )

    def exclude_own_label(column: str) -> str:
        return f"named_struct('uses', {column}.uses - int({column}.label <=> label), 'label', {column}.label)"

    # With a left join, Spark can broadcast only the model, whose size is known, and never the exploded tokens.
    votes_df = (
        tokens_df.join(materialize(model_df), "word", "left")
        .withColumn(
            "choice",
            expr(
                f"greatest({exclude_own_label('first')}, {exclude_own_label('second')})"
            ),
        )
        .where("choice.uses > 0")
        .withColumn(
            "agreement",
            expr(
                f"choice.uses / (all_uses - int(label IS NOT NULL) + {VOTE_SMOOTHING})"
            ),
        )
        .groupBy(id_column, col("choice.label").alias("prediction"))
        .agg(
            expr(
                f"sum(bigint(power(agreement, {VOTE_EXPONENT}) * {VOTE_SCALE})) AS weight"
            )
        )
    )
    return last_per_key(votes_df, [id_column], ["weight", "prediction"]).drop("weight")


def _tokenize_column(column: str) -> Column:
    """Split text into tokens prefixed with the column's initial, as name tokens say more than description tokens."""
    tokens = regexp_extract_all(
        lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return transform(tokens, lambda token: concat(lit(f"{column[0]}:"), token))

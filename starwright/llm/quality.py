"""Text quality classifier: a sparse, interpretable rule ensemble over document-level text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from starwright.llm.inputs import quoted_col, text_or_empty, prepare_texts
from starwright.llm.rule_ensemble import L1_PENALTY, RuleEnsemble, fit_rule_ensemble
from starwright.llm.text_statistics import STATISTIC_NAMES, text_statistics

MAX_TRAINING_ROWS = 20_000
QUALITY_THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = L1_PENALTY,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Train a quality model on at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    Features come from the text only, and null text is treated as empty. Labels other than 0 and 1, labels with
    no matching document and rows with a null id are ignored. Rows are deduplicated by id, keeping the lowest
    label. With only one class the model has no rules, and with no labels it scores every text 0.5.
    """
    texts = prepare_texts(docs, id_column, text_column)
    typed_labels = labels.select(
        quoted_col(id_column).cast("bigint"), quoted_col(label_column).cast("double")
    ).toDF("doc_id", "label")
    sampled_labels = (
        typed_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    statistics = text_statistics(docs.sparkSession, col("text")).alias("statistics")
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", statistics)
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = np.array(sample["statistics"].to_pylist()).reshape(
        -1, len(STATISTIC_NAMES)
    )
    return fit_rule_ensemble(
        feature_matrix, sample["label"].to_numpy(), STATISTIC_NAMES, penalty
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` column (0 to 1) and a ``predicted`` column (1 if ``score >= threshold``, else 0).

    Each row is scored independently on its full text, so null ids and duplicate rows are preserved. Null text
    is treated as empty. Existing ``score`` and ``predicted`` columns are replaced; all others pass through.
    """
    scored_df = _compute_scores(docs, model, text_column)
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("score", "predicted")
    )
    return scored_df.select(
        *passthrough_columns,
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def filter_by_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with their original columns unchanged."""
    return (
        _compute_scores(docs, model, text_column)
        .where(col("score") >= threshold)
        .select("row.*")
    )


def _compute_scores(
    docs: DataFrame, model: RuleEnsemble, text_column: str
) -> DataFrame:
    statistics = text_statistics(docs.sparkSession, text_or_empty(text_column))
    features_df = docs.select(struct("*").alias("row"), statistics.alias("statistics"))
    score = model.probability(
        lambda name: col("statistics")[STATISTIC_NAMES.index(name)]
    )
    return features_df.select("row", score.alias("score"))

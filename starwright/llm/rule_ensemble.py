"""A sparse rule ensemble (Friedman and Popescu, 2008) that Spark evaluates as a single column expression.

Shallow gradient-boosted trees generate candidate rules: the path to each node is a conjunction of comparisons.
L1-regularized (lasso) logistic regression then fits the rule weights, shrinking most of them to zero. Training
runs on a bounded sample held in NumPy arrays.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

NUM_TREES = 40
TREE_DEPTH = 3
L1_PENALTY = 0.001

_NUM_SPLIT_CANDIDATES = 63
_LEARNING_RATE = 0.3
_LASSO_STEPS = 1500


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, get_feature: Callable[[str], Column | np.ndarray]
) -> Column | np.ndarray:
    """Return a rule's boolean mask. ``get_feature`` maps a feature name to a Spark column or a NumPy array."""
    return reduce(
        and_,
        (
            get_feature(name) > threshold if above else get_feature(name) <= threshold
            for name, above, threshold in rule
        ),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds for label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, get_feature: Callable[[str], Column] = col) -> Column:
        terms = [lit(self.intercept)]
        terms += [
            when(evaluate_rule(rule, get_feature), weight).otherwise(0.0)
            for rule, weight in self.rules
        ]
        while len(terms) > 1:  # Sum pairwise to keep the expression tree shallow.
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, json_str: str) -> RuleEnsemble:
        data = json.loads(json_str)
        rules = (
            (tuple(Condition(*fields) for fields in rule), weight)
            for rule, weight in data["rules"]
        )
        return cls(data["intercept"], tuple(rules))


def fit_rule_ensemble(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    penalty: float = L1_PENALTY,
) -> RuleEnsemble:
    """Fit a rule ensemble to finite feature values and 0/1 labels. If no feature separates the classes, the
    ensemble has no rules and predicts the smoothed positive rate."""
    prior_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    features = dict(zip(feature_names, np.ascontiguousarray(feature_matrix.T)))
    candidates = {}
    for rule in (
        _generate_tree_rules(features, labels, prior_log_odds)
        if 0 < labels.sum() < len(labels)
        else ()
    ):
        candidates.setdefault(
            np.packbits(evaluate_rule(rule, features.get)).tobytes(), rule
        )
    if not candidates:
        return RuleEnsemble(prior_log_odds)
    rules = list(candidates.values())
    rule_matrix = np.column_stack([evaluate_rule(rule, features.get) for rule in rules])
    intercept, weights = _fit_lasso_logistic(rule_matrix, labels, penalty)
    ranked_indices = np.argsort(-np.abs(weights), kind="stable")[
        : np.count_nonzero(weights)
    ]
    return RuleEnsemble(
        intercept, tuple((rules[i], float(weights[i])) for i in ranked_indices)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_tree_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, prior_log_odds: float
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield each node's path as a rule. Each split samples half of the features."""
    rng, thresholds = np.random.default_rng(0), {}
    for name, values in features.items():
        unique_values = np.unique(values)
        lower_indices = np.unique(
            np.searchsorted(
                unique_values,
                np.quantile(
                    values, np.linspace(0, 1, _NUM_SPLIT_CANDIDATES), method="lower"
                ),
            )
        )[:-1]
        thresholds[name] = (
            unique_values[lower_indices] + unique_values[lower_indices + 1]
        ) / 2
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
        if len(thresholds[name])
    }

    log_odds = np.full(len(labels), prior_log_odds)
    for _ in range(NUM_TREES if bins else 0):
        probabilities = _sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        for path, rows in nodes:
            sampled_features = (
                rng.permutation(list(bins))[: (len(bins) + 1) // 2].tolist()
                if len(path) < TREE_DEPTH
                else []
            )
            splits = (
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in sampled_features
            )
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= 1:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for above in (False, True):
                rule = (
                    *path,
                    Condition(name, above, float(thresholds[name][split_bin])),
                )
                nodes.append((rule, rows[(bins[name][rows] > split_bin) == above]))
                yield rule


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the highest second-order split gain and the bin to split after."""
    cum_residual, cum_hessian = (
        np.bincount(bins, weights, minlength=1).cumsum()
        for weights in (residuals, hessians)
    )
    scores = cum_residual**2 / (cum_hessian + 1) + (
        cum_residual[-1] - cum_residual
    ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
    return float(scores.max() - scores[-1]), int(scores.argmax())


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the L1 norm, using FISTA."""
    packed = np.ascontiguousarray(np.packbits(rule_matrix, axis=1))
    _, unique_indices, group_ids = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    row_fractions, positive_fractions = (
        np.bincount(group_ids, weights).astype(np.float32) / len(labels)
        for weights in (None, labels)
    )
    means = rule_matrix.mean(axis=0, dtype=np.float32)
    design = np.column_stack(
        [np.ones(len(unique_indices), np.float32), rule_matrix[unique_indices] - means]
    )
    step_size = 4 / np.linalg.eigvalsh((design.T * row_fractions) @ design)[-1]

    weights = lookahead = np.zeros(design.shape[1], np.float32)
    for iteration in range(_LASSO_STEPS):
        new_weights = lookahead - step_size * (
            (row_fractions * _sigmoid(design @ lookahead) - positive_fractions) @ design
        )
        new_weights[1:] -= np.clip(
            new_weights[1:], -step_size * penalty, step_size * penalty
        )
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]

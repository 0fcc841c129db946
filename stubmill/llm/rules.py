"""A sparse rule ensemble: tree paths as rules, weighted by lasso logistic regression, applied as a Spark expression.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, lit, when

NUM_TREES = 60
L1_PENALTY = 0.03

_MAX_DEPTH = 3
_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 0.2
_MAX_ITERATIONS = 100


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Table = dict[str, np.ndarray]


def evaluate_rule(rule: Rule, features: Table | Column) -> np.ndarray | Column:
    """Return a mask of the rows that meet all of a rule's conditions, given a dict of arrays or a struct column."""
    masks = (
        (operator.gt if above else operator.le)(features[name], threshold)
        for name, above, threshold in rule
    )
    return reduce(operator.and_, masks)


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Compile the rules into a single expression over a struct of features."""
        terms = (
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        log_odds = aggregate(
            array(lit(self.intercept), *terms), lit(0.0), lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    features: Table,
    labels: np.ndarray,
    num_trees: int = NUM_TREES,
    penalty: float = L1_PENALTY,
) -> RuleEnsemble:
    """Fit a rule ensemble to binary (0 or 1) labels.

    A rule gets a non-zero weight only if the residual it explains exceeds ``penalty`` times the square root
    of the row count, since noise grows at that rate.

    Unless both classes are present, the model has no rules and predicts the smoothed positive rate, which is
    0.5 for empty input.
    """
    num_positives = float(labels.sum())
    prior = math.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    if num_positives in (0, len(labels)):
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(features, labels, prior, num_trees), key=len
    ):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    rule_masks = [evaluate_rule(rule, features) for rule in rules]
    intercept, weights = _fit_lasso_logistic(
        rule_masks, labels, prior, penalty * math.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _generate_boosted_rules(
    features: Table, labels: np.ndarray, prior: float, num_trees: int
) -> Iterator[Rule]:
    """Grow shallow gradient-boosted trees with row and feature subsampling, and yield the path to every node."""
    rng = np.random.default_rng(0)
    names = sorted(features)
    sort_orders = {name: np.argsort(features[name], kind="stable") for name in names}
    log_odds = np.full(len(labels), prior)
    for tree_index in range(num_trees):
        depth = 1 + tree_index % _MAX_DEPTH
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessian = probs * (1 - probs)
        in_sample = rng.random(len(labels)) < 0.7
        sampled_orders = {
            names[index]: sort_orders[names[index]]
            for index in rng.permutation(len(names))[::2]
        }
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop()
            split = (
                _find_best_split(
                    features, sampled_orders, in_node & in_sample, residuals
                )
                if len(path) < depth
                else None
            )
            if split is None:
                log_odds[in_node] += (
                    _LEARNING_RATE
                    * residuals[in_node].sum()
                    / (hessian[in_node].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=False)):
                nodes.append(
                    (
                        (*path, condition),
                        in_node & evaluate_rule((condition,), features),
                    )
                )
                yield tuple(sorted((*path, condition)))


def _find_best_split(
    features: Table, sort_orders: Table, row_mask: np.ndarray, residuals: np.ndarray
) -> Condition | None:
    """Return the split, midway between adjacent values, that most reduces residual variance, if any does."""
    best_split, best_gain = None, 1e-9
    for name, order in sort_orders.items():
        order = order.compress(row_mask[order])
        if len(order) < 2 * _MIN_LEAF_ROWS:
            return None
        values = features[name][order]
        prefix_sums = np.cumsum(residuals[order] - residuals[order].mean())
        left_sizes = np.arange(_MIN_LEAF_ROWS, len(order) - _MIN_LEAF_ROWS + 1)
        gains = (
            prefix_sums[left_sizes - 1] ** 2
            * len(order)
            / (left_sizes * (len(order) - left_sizes))
        )
        gains[values[left_sizes] == values[left_sizes - 1]] = 0
        if gains.max() > best_gain:
            index = left_sizes[gains.argmax()]
            best_gain = gains.max()
            best_split = Condition(
                name, True, float(values[index - 1] + values[index]) / 2
            )
    return best_split


def _fit_lasso_logistic(
    rule_masks: Sequence[np.ndarray], labels: np.ndarray, prior: float, penalty: float
) -> tuple[float, list[float]]:
    """Fit by coordinate descent with soft thresholding, after grouping identical rows of the design matrix."""
    design = np.column_stack([np.ones(len(labels), bool), *rule_masks])
    _, first_rows, group_ids = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    group_sizes = np.bincount(group_ids.ravel())
    positive_counts = np.bincount(group_ids.ravel(), labels)
    groups_by_rule = [np.flatnonzero(column) for column in design[first_rows].T]
    weights = [prior] + [0.0] * len(rule_masks)
    log_odds = np.full(len(group_sizes), prior)
    for iteration in range(_MAX_ITERATIONS):
        # Revisit zero-weight rules only on every tenth iteration.
        for index in (
            index
            for index, weight in enumerate(weights)
            if weight or iteration % 10 == 0
        ):
            groups = groups_by_rule[index]
            probs = _sigmoid(log_odds[groups])
            hessian = group_sizes[groups] @ (probs * (1 - probs)) + 1e-6
            target = (
                weights[index]
                + (positive_counts[groups].sum() - group_sizes[groups] @ probs)
                / hessian
            )
            thresholded = math.copysign(
                max(abs(target) - (penalty if index else 0) / hessian, 0), target
            )
            step = min(max(thresholded - weights[index], -1.0), 1.0)
            weights[index] += step
            log_odds[groups] += step
    return weights[0], weights[1:]

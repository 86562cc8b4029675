"""Text quality as a sparse ensemble of rules.

Small decision trees are grown on random halves of a labelled sample of text
statistics. Every path from a root to a node is a conjunctive rule; a logistic
model with a lasso penalty gives weights to the few rules worth keeping. The result is a
plain Spark expression, a sum of weighted conditions, that scores any number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.threshold_rules import Condition, Rule, candidate_thresholds, labelled_features, rule_column, rule_holds


@dataclass
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self, features: dict[str, Column]) -> Column:
        """Probability, 0 to 1, that the label is 1."""
        total = F.lit(float(self.intercept))
        for rule, weight in self.weights.items():
            total = total + F.when(rule_column(rule, features), F.lit(float(weight))).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_paths(table: dict[str, np.ndarray], labels: np.ndarray, features: list[str], depth: int, least_rows: int) -> list[Rule]:
    """Grow one tree by squared error and return the path to every node below the root."""
    paths: list[Rule] = []

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            paths.append(path)
        if len(path) == depth or len(rows) < 2 * least_rows or labels[rows].min() == labels[rows].max():
            return
        best = None
        for name in features:
            values = table[name][rows]
            for cut in candidate_thresholds(values, 16):
                above = values > cut
                n = above.sum()
                if least_rows <= n <= len(rows) - least_rows:
                    gain = labels[rows][above].sum() ** 2 / n + labels[rows][~above].sum() ** 2 / (len(rows) - n)
                    if best is None or gain > best[0]:
                        best = gain, name, cut, above
        if best:
            _, name, cut, above = best
            grow(rows[above], (*path, Condition(name, True, float(cut))))
            grow(rows[~above], (*path, Condition(name, False, float(cut))))

    if len(labels):
        grow(np.arange(len(labels)), ())
    return paths


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of the penalised logistic model, by accelerated proximal gradient steps."""
    n, k = x.shape
    x1 = np.column_stack([np.ones(n), x])
    bound = max(1e-9, float(np.linalg.norm(x1, 2)) ** 2 / (4 * n))
    weights = np.zeros(k + 1)
    ahead, pace = weights.copy(), 1.0
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x1 @ ahead, -30, 30)))
        new = ahead - x1.T @ (chance - y) / n / bound
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - penalty / bound, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        weights, pace = new, next_pace
    return float(weights[0]), weights[1:]


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    trees: int = 12,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 5,
) -> RuleEnsemble:
    """Learn from labels (doc_id, label 0 or 1) on at most max_rows labelled documents.

    Without any labelled document the ensemble has no rules and scores every text 0.5.
    """
    table, y = labelled_features(documents, labels, max_rows)
    if not len(y):
        return RuleEnsemble(0.0, {})
    random = np.random.default_rng(seed)
    names, rules = sorted(table), {}
    for _ in range(trees):
        rows = np.sort(random.choice(len(y), size=max(1, len(y) // 2), replace=False))
        some = [names[i] for i in np.sort(random.choice(len(names), size=max(1, len(names) // 2), replace=False))]
        part = {name: values[rows] for name, values in table.items()}
        rules.update(dict.fromkeys(tree_paths(part, y[rows], some, depth, least_rows=max(2, len(rows) // 500))))
    if not rules:
        share = float(np.clip(y.mean(), 0.01, 0.99))
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    x = np.column_stack([rule_holds(rule, table) for rule in rules]).astype(float)
    intercept, weights = lasso_logistic(x, y, penalty)
    return RuleEnsemble(intercept, {rule: float(w) for rule, w in zip(rules, weights) if abs(w) > 1e-6})

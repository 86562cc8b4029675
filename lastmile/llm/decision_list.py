"""Quality rules as a learned, ordered decision list.

Sequential covering: on one part of a labelled sample a rule against poor texts
is grown, condition by condition, for as long as it gets purer; on the other part it is pruned
to the conditions that help. The texts it covers are set aside and the next rule is learned from
the rest. The list reads as an ordered conditional: the first rule that holds rejects the text, and a
text that no rule covers is kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.threshold_rules import Condition, Rule, candidate_thresholds, labelled_features, rule_column, rule_holds


def _grow(table: dict[str, np.ndarray], poor: np.ndarray, most_conditions: int) -> Rule:
    """Add the condition with the most information gained about poor texts, until the rule is pure."""
    rule: Rule = ()
    covered = np.ones(len(poor), dtype=bool)
    while len(rule) < most_conditions and not poor[covered].all():
        before = np.log2(max(poor[covered].mean(), 1e-9))
        best = None
        for name, values in table.items():
            for cut in candidate_thresholds(values[covered]):
                for above in (True, False):
                    inside = covered & ((values > cut) == above)
                    hits = poor[inside].sum()
                    if hits:
                        gain = hits * (np.log2(hits / inside.sum()) - before)
                        if gain > 1e-9 and (best is None or gain > best[0]):
                            best = gain, Condition(name, above, float(cut)), inside
        if best is None:
            break
        rule, covered = (*rule, best[1]), best[2]
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """The leading conditions with the best balance of poor over good texts covered on unseen rows."""

    def worth(part: Rule) -> float:
        inside = rule_holds(part, table)
        return (2 * poor[inside].sum() - inside.sum()) / max(inside.sum(), 1)

    parts = [rule[:n] for n in range(1, len(rule) + 1)]
    return max(parts, key=worth) if parts else rule


def learn_decision_list(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    least_precision: float = 0.9,
    most_rules: int = 12,
    most_conditions: int = 4,
) -> list[Rule]:
    """Rules that reject poor texts (label 0), in the order to try them.

    A rule enters the list only if at least `least_precision` of the sampled texts that it covers are poor.
    Without labelled texts, or without poor ones, the list is empty and keeps everything.
    """
    table, y = labelled_features(documents, labels, max_rows)
    poor, growing = y == 0, np.arange(len(y)) % 3 != 0
    left, rules = np.ones(len(y), dtype=bool), []
    while len(rules) < most_rules and (poor & left & growing).sum() >= 3:
        grow, prune = left & growing, left & ~growing
        rule = _grow({k: v[grow] for k, v in table.items()}, poor[grow], most_conditions)
        if rule and prune.any():
            rule = _prune(rule, {k: v[prune] for k, v in table.items()}, poor[prune])
        covered = left & rule_holds(rule, table)
        if not rule or not covered.any() or poor[covered].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def keeps(rules: list[Rule], features: dict[str, Column]) -> Column:
    """True unless a rule rejects the text: an ordered CASE expression."""
    if not rules:
        return F.lit(True)
    ordered = F.when(rule_column(rules[0], features), F.lit(False))
    for rule in rules[1:]:
        ordered = ordered.when(rule_column(rule, features), F.lit(False))
    return ordered.otherwise(F.lit(True))

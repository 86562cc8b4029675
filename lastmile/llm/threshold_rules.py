"""Conjunctions of threshold conditions on named features, learned in numpy and run as Spark columns."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.samples import labelled_texts
from lastmile.llm.statistics import shares, text_statistics


class Condition(NamedTuple):
    """feature > threshold when `above`, else feature <= threshold."""

    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def rule_column(rule: Rule, features: dict[str, Column]) -> Column:
    """The rule as a boolean expression. The empty rule always holds."""
    parts = [features[c.feature] > c.threshold if c.above else features[c.feature] <= c.threshold for c in rule]
    return reduce(lambda a, b: a & b, parts, F.lit(True))


def rule_holds(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    """The rule over a sample: one boolean per row."""
    size = len(next(iter(table.values())))
    holds = np.ones(size, dtype=bool)
    for c in rule:
        holds &= table[c.feature] > c.threshold if c.above else table[c.feature] <= c.threshold
    return holds


def candidate_thresholds(values: np.ndarray, count: int = 32) -> np.ndarray:
    """Up to `count` cut points halfway between neighbouring quantiles of the values."""
    levels = np.unique(np.quantile(values, np.linspace(0, 1, count + 1)))
    return (levels[1:] + levels[:-1]) / 2


def labelled_features(documents: DataFrame, labels: DataFrame, max_rows: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Features and labels of at most max_rows labelled documents, brought to the driver in id order."""
    counted = labelled_texts(documents, labels, max_rows).select("doc_id", "label", text_statistics(F.col("text")).alias("counts"))
    features = shares(F.col("counts"))
    rows = counted.select("doc_id", "label", *(column.alias(name) for name, column in features.items())).toPandas()
    rows = rows.sort_values(["doc_id", "label"], ignore_index=True)
    return {name: rows[name].to_numpy(dtype=float) for name in features}, rows["label"].to_numpy(dtype=float)

"""An interpretable quality classifier: a sparse set of weighted rules over text statistics."""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.batches import temp_column_name
from paywarden.llm.rule_fitting import (
    Condition,
    Rule,
    generate_candidate_rules,
    holds,
    fit_lasso_logistic,
)
from paywarden.llm.text_statistics import STATISTICS, text_statistics

MIN_QUALITY_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble whose log odds of good quality are the intercept plus matching weights."""

    intercept: float = 0.0
    rules: tuple[tuple[Rule, float], ...] = ()
    examples: int = 0

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as an expression over a struct of text statistics."""

        def compile_condition(condition: Condition) -> Column:
            value = statistics[STATISTICS[condition.feature]]
            return (
                value > condition.threshold
                if condition.above
                else value <= condition.threshold
            )

        terms = (
            F.when(
                reduce(operator.and_, map(compile_condition, rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.rules
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` column, ranging from 0 to 1. Requires no shuffle.

        Each row is scored independently on its full text, so duplicate rows are kept and get the
        same score. A null text is scored as an empty string.
        """
        stats_column = temp_column_name()
        stats_df = docs.withColumn(stats_column, text_statistics(text)).drop("score")
        return stats_df.withColumn("score", self.probability(F.col(stats_column))).drop(
            stats_column
        )

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""

        def format_condition(condition: Condition) -> str:
            comparison = ">" if condition.above else "<="
            return f"{STATISTICS[condition.feature]} {comparison} {condition.threshold:.4g}"

        sorted_rules = sorted(
            self.rules, key=lambda weighted_rule: -abs(weighted_rule[1])
        )
        return [
            f"{weight:+.2f} if {' and '.join(map(format_condition, rule))}"
            for rule, weight in sorted_rules
        ]


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> np.ndarray:
    """Collect up to ``max_examples`` rows in deterministic order: statistics, then the label."""
    sort_keys = F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label"
    matched_labels = labels.join(docs, "doc_id", "left_semi").distinct()
    sampled_docs = docs.join(
        F.broadcast(matched_labels.orderBy(*sort_keys).limit(max_examples)), "doc_id"
    )
    stats_df = sampled_docs.select(
        "doc_id", text_statistics("text").alias("statistics"), "label"
    )
    examples_df = stats_df.select("doc_id", "statistics.*", "label").distinct()
    sample = (
        examples_df.orderBy(*sort_keys, *STATISTICS)
        .limit(max_examples)
        .toArrow()
        .drop_columns("doc_id")
    )
    return np.column_stack([column.to_numpy() for column in sample.columns])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    sparsity: float = 0.25,
    seed: int = 0,
) -> QualityModel:
    """Fit rules to ``docs`` (doc_id, text) and ``labels`` (doc_id, and 1 for good or 0 for bad).

    Rows with a null id or any other label value are skipped. Duplicate rows count once, and other
    columns are ignored. With no examples, the model has no rules and scores every row 0.5.

    Args:
        max_examples: the maximum number of labelled rows to fit on, sampled by a hash of their id.
        depth: the maximum number of conditions per rule.
        sparsity: the L1 penalty, before division by the square root of the number of examples.
    """
    labels = labels.select("doc_id", F.col(label).cast("double").alias("label"))
    valid_labels = labels.filter(F.col("label").isin(0, 1))
    sample = _collect_training_examples(
        docs.select("doc_id", "text"), valid_labels, max_examples, seed
    )
    if not len(sample):
        return QualityModel()
    features, targets = sample[:, :-1], sample[:, -1]
    rules = generate_candidate_rules(features, targets, trees, depth, seed)
    rule_matrix = np.column_stack(
        [np.ones(len(sample), bool), *(holds(r, features) for r in rules)]
    )
    # The intercept is unpenalised. Each extra condition adds 10% of the base penalty to a rule.
    penalty_factors = np.array([0, *(0.9 + 0.1 * len(rule) for rule in rules)])
    intercept, *weights = fit_lasso_logistic(
        rule_matrix, targets, penalty_factors * sparsity / len(sample) ** 0.5
    )
    selected_rules = tuple(
        (rule, float(weight)) for rule, weight in zip(rules, weights) if weight
    )
    return QualityModel(float(intercept), selected_rules, len(sample))

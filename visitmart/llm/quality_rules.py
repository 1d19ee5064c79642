"""Interpretable quality rules learned from labels: a decision list built by sequential covering.

As in IREP (Fürnkranz and Widmer, 1994), each rule is grown on two thirds of the examples, one threshold at a time, and
pruned on the rest. The examples that it covers are removed before the next rule is learned. The list is applied as
a single ``CASE`` expression.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.llm.corpus import sample_labelled_documents
from visitmart.llm.text_statistics import with_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratios that a rule can test, as metric name -> (numerator column, denominator column).
METRICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def metric_column(name: str) -> Column:
    """Compute one of ``METRICS`` from the ``with_statistics`` columns. Texts without words get 0."""
    numerator, denominator = METRICS[name]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a metric: ``> threshold`` if ``above``, otherwise ``<= threshold``."""

    name: str
    above: bool
    threshold: float

    def holds(self, values: pd.Series | Column) -> pd.Series | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: pd.DataFrame) -> pd.Series:
        return reduce(
            and_,
            (
                condition.holds(examples[condition.name])
                for condition in self.conditions
            ),
        )

    def column(self) -> Column:
        return reduce(
            and_,
            (
                condition.holds(metric_column(condition.name))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rejection rules from at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, which is 0 for a bad document. Documents that fail the base rule are
    excluded, since they never reach the learned rules. Learning stops at the first rule that covers fewer than
    ``min_support`` bad examples or has precision below ``min_precision``. The list is empty unless there are both good
    and bad examples.
    """
    sample = with_statistics(
        sample_labelled_documents(docs, labels, max_examples)
    ).where(~_base_failed())
    metric_cols = [metric_column(name).alias(name) for name in METRICS]
    labelled_metrics = sample.select(
        F.xxhash64("doc_id").alias("draw"),
        (F.col("label") == 0).alias("bad"),
        *metric_cols,
    )
    examples = labelled_metrics.toArrow().to_pandas().sort_values(["bad", "draw"])

    rules = []
    while True:
        is_holdout = np.arange(len(examples)) % 3 == 2
        conditions = _grow_rule(examples[~is_holdout], max_conditions)
        if not conditions:
            return rules
        rule = _prune_rule(conditions, examples[is_holdout])
        covered = rule.covers(examples)
        if (
            examples.bad[covered].sum() < min_support
            or examples.bad[covered].mean() < min_precision
        ):
            return rules
        rules.append(rule)
        examples = examples[~covered]


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``kept``, and the first ``rule`` that rejects each document.

    The base rule is checked first and rejects texts with too few words, or too many words in repeated windows. Null and
    empty texts fail it. Each row is evaluated independently on its full text, regardless of its id, so duplicate rows
    get the same result and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    rejection_reason = F.when(F.col("base_failed"), "base")
    for rule in rules:
        rejection_reason = rejection_reason.when(rule.column(), str(rule))
    evaluated = (
        with_statistics(docs)
        .withColumn("base_failed", _base_failed())
        .withColumn("rule", rejection_reason)
    )
    return evaluated.withColumn("kept", F.col("rule").isNull())


def _base_failed() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _grow_rule(examples: pd.DataFrame, max_conditions: int) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest FOIL gain until only bad examples are covered."""
    conditions = ()
    while len(conditions) < max_conditions and examples.bad.nunique() == 2:
        splits = [
            _find_best_split(examples, metric, above)
            for metric in METRICS
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions += (condition,)
        examples = examples[condition.holds(examples[condition.name])]
    return conditions


def _find_best_split(
    examples: pd.DataFrame, metric: str, above: bool
) -> tuple[float, Condition]:
    ordered = examples[[metric, "bad"]].sort_values(metric, ascending=not above)
    values = ordered[metric].to_numpy()
    true_positives = ordered.bad.to_numpy().cumsum()[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(
        values[:-1] != values[1:],
        true_positives * np.log2(precision / examples.bad.mean()),
        0,
    )
    best_index = gains.argmax()
    return gains[best_index], Condition(
        metric, above, float(values[best_index : best_index + 2].mean())
    )


def _prune_rule(conditions: tuple[Condition, ...], examples: pd.DataFrame) -> Rule:
    """Drop trailing conditions unless they improve the rule's precision on the held-out examples."""

    def smoothed_precision(rule: Rule) -> float:
        covered = examples.bad[rule.covers(examples)]
        return (covered.sum() + 1) / (len(covered) + 2)

    return max(
        (Rule(conditions[: last + 1]) for last in range(len(conditions))),
        key=smoothed_precision,
    )

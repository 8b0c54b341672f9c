"""Interpretable quality rules, learned from labelled documents as a decision list.

Sequential covering learns one rule at a time: it grows a conjunction of threshold conditions on two thirds of the
examples, prunes it on the remaining third, and removes the examples it covers. See Cohen, "Fast Effective Rule
Induction" (1995). The list is applied as a single `CASE WHEN` expression.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from wardcast.llm.text_statistics import compute_features, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Condition(NamedTuple):
    """A threshold on one feature."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Rejects the documents that meet all its conditions."""

    conditions: Sequence[Condition]

    def covers(self, values: Mapping[str, Column] | pd.DataFrame) -> Column | pd.Series:
        checks = [
            values[name] > limit if above else values[name] <= limit
            for name, above, limit in self.conditions
        ]
        return reduce(operator.and_, checks)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rejection rules from at most `max_examples` labels (doc_id, quality).

    Learning stops when the next rule covers fewer than `min_support` bad examples or its precision is below
    `min_precision`. Empty or single-class labels yield no rules. Ties between conditions are broken in favour of the
    widest margin around the threshold.
    """
    examples, is_good = sample_labelled_examples(documents, labels, max_examples)
    is_bad, rules = ~is_good, []
    while is_bad.any():
        # Hold out every third example of each class for pruning.
        prune_mask = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        conditions = _grow_rule(examples[~prune_mask], is_bad[~prune_mask])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[prune_mask], is_bad[prune_mask])
        covered = rule.covers(examples).to_numpy()
        if (
            is_bad[covered].sum() < min_support
            or is_bad[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return rules


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Return the description of the first rule that rejects a `text_statistics` struct, or null if none does."""
    features = compute_features(statistics)
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, the text statistics, `base_failed`, `failed_rule` and `kept` for each input row.

    Regardless of the learned rules, a text fails the base check if it is too short (including null or empty) or too
    repetitive. It is kept if it passes that check and no rule rejects it. Rows are evaluated independently, without a
    shuffle, so null and duplicate ids pass through unchanged.
    """
    statistics = F.col("statistics")
    is_repetitive = (
        100 * statistics.n_repeat_words > max_repeat_percent * statistics.n_words
    )
    evaluated = documents.select(
        "doc_id", text_statistics("text").alias("statistics")
    ).select(
        "doc_id",
        "statistics.*",
        ((statistics.n_words < min_words) | is_repetitive).alias("base_failed"),
        first_matching_rule(rules, statistics).alias("failed_rule"),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )


def _grow_rule(examples: pd.DataFrame, is_bad: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until no good example is covered or no condition has positive gain."""
    conditions = []
    while not is_bad.all():
        splits = [
            _find_best_split(values, is_bad, above)
            for _, values in examples.items()
            for above in (True, False)
        ]
        if not any(splits):
            break
        *_, condition = max(filter(None, splits))
        conditions.append(condition)
        covered = Rule([condition]).covers(examples).to_numpy()
        examples, is_bad = examples[covered], is_bad[covered]
    return conditions


def _find_best_split(
    values: pd.Series, is_bad: np.ndarray, above: bool
) -> tuple[float, float, Condition] | None:
    """Return (gain, margin in standard deviations, condition) for the split with the highest FOIL gain, if any.

    A second, pessimistic gain term treats all examples near the threshold as misclassified. This favours thresholds
    that generalise to unseen documents.
    """
    sign = 1 if above else -1
    signed = sign * values.to_numpy()
    unique_values = np.unique(signed)
    bad = np.sort(signed[is_bad])
    good = np.sort(signed[~is_bad])
    thresholds = (unique_values[:-1] + unique_values[1:]) / 2

    def foil_gain(margin: float) -> np.ndarray:
        true_pos = len(bad) - np.searchsorted(bad, thresholds + margin, side="right")
        false_pos = len(good) - np.searchsorted(good, thresholds - margin, side="left")
        return (
            true_pos
            * np.log2(true_pos.clip(1) / (true_pos.clip(1) + false_pos) / is_bad.mean())
        ).clip(0)

    gains = foil_gain(0) + foil_gain(good.std())
    if gains.max(initial=0) < 1e-9:
        return None
    best_index = gains.argmax()
    condition = Condition(values.name, above, sign * thresholds[best_index].item())
    return (
        gains[best_index],
        np.diff(unique_values)[best_index] / signed.std(),
        condition,
    )


def _prune_rule(
    conditions: Sequence[Condition], examples: pd.DataFrame, is_bad: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximises accuracy on the held-out pruning set."""

    def score_rule(rule: Rule) -> int:
        return np.where(is_bad, 1, -1)[rule.covers(examples).to_numpy()].sum()

    best = max(
        (Rule(conditions[:size]) for size in range(1, len(conditions) + 1)),
        key=score_rule,
    )
    # Keep only the last condition per feature and direction: it is tighter, so earlier ones are redundant.
    return Rule(
        tuple(
            {
                (condition.feature, condition.above): condition
                for condition in best.conditions
            }.values()
        )
    )

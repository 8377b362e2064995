"""Quality rules learned from labels, as an ordered list of threshold conjunctions.

Uses sequential covering with reduced-error pruning (Cohen, 1995): each rule is grown on two thirds of the
remaining rows and pruned on the other third, then the rows it covers are removed. Training stops at
the first rule that is no better than chance. The list is evaluated as a single ``CASE`` expression.
"""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.text_statistics import (
    FEATURES,
    MAX_LABELLED_ROWS,
    cut_points,
    labelled_sample,
    text_statistics,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_NUM_THRESHOLDS = 128
# A rule must reject more bad rows than good ones by this many standard deviations.
_MIN_EVIDENCE = 1.7


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on ``values``, which may be an array or a Spark column."""
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection ``rules``. A document is rejected by the first matching rule, or kept if none matches."""

    rules: tuple[Rule, ...]

    def descriptions(self) -> list[str]:
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def rejecting_rule(self) -> Column:
        """Return a column with the description of the first rule matching each row, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule, description in zip(self.rules, self.descriptions()):
            predicates = (
                condition.holds(F.col(condition.feature)) for condition in rule
            )
            case_expr = case_expr.when(
                functools.reduce(operator.and_, predicates), description
            )
        return case_expr


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> DecisionList:
    """Learn rules from up to ``max_rows`` documents with a ``quality`` label. Returns no rules if none is labelled."""
    features, is_good = labelled_sample(docs, labels, max_rows)
    return fit_decision_list(features, ~is_good, FEATURES)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the `text_statistics` of each row, plus ``base_failed``, the rejecting ``rule`` and ``kept``.

    Regardless of the learned rules, a text fails if it is null, has fewer than `MIN_WORDS` words, or has more
    than `MAX_REPEAT_PERCENT` percent of its words in repeated runs. Every row is evaluated on its full text,
    including duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = text_statistics(docs).withColumns(
        {"base_failed": base_failed, "rule": rules.rejecting_rule()}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def fit_decision_list(
    features: np.ndarray, is_bad: np.ndarray, feature_names: Sequence[str]
) -> DecisionList:
    """Fit rules covering the bad rows of ``features``, whose columns are ``feature_names``. Rows must be shuffled."""
    columns = dict(zip(feature_names, features.T))
    thresholds = {
        name: cut_points(values, _NUM_THRESHOLDS) for name, values in columns.items()
    }
    rules, remaining = [], np.ones(len(is_bad), bool)
    while (is_bad & remaining).any():
        # Stratified split: hold out every third row of each class, so both sets get their share of the rare bad rows.
        prune_mask = remaining & (
            np.where(
                is_bad, np.cumsum(is_bad & remaining), np.cumsum(~is_bad & remaining)
            )
            % 3
            == 0
        )
        rule = _prune_rule(
            _grow_rule(columns, thresholds, is_bad, remaining & ~prune_mask),
            columns,
            is_bad,
            prune_mask,
        )
        covered = _coverage_mask(rule, columns, remaining)
        passes_holdout = _margin(is_bad[covered & prune_mask]) > 0
        if not (
            rule
            and passes_holdout
            and _margin(is_bad[covered]) >= _MIN_EVIDENCE * np.sqrt(covered.sum())
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    columns: dict, thresholds: dict, is_bad: np.ndarray, row_mask: np.ndarray
) -> Rule:
    """Greedily add conditions by information gain until the rule covers no good rows or there is no further gain."""
    rule = ()
    while 0 < is_bad[row_mask].sum() < row_mask.sum():
        candidates = [
            candidate
            for name, feature_thresholds in thresholds.items()
            if len(feature_thresholds)
            for candidate in _find_best_conditions(
                name, feature_thresholds, columns[name][row_mask], is_bad[row_mask]
            )
        ]
        gain, condition = max(candidates, default=(0, None))
        if gain <= 1e-9:
            break
        rule += (condition,)
        row_mask = _coverage_mask(rule, columns, row_mask)
    return rule


def _find_best_conditions(
    feature: str, thresholds: np.ndarray, values: np.ndarray, is_bad: np.ndarray
):
    """Yield the best FOIL gain and condition per direction. Ties use the middle threshold for the widest margin."""
    bins = np.searchsorted(thresholds, values)
    n_rows_below = np.cumsum(np.bincount(bins, minlength=len(thresholds)))[
        : len(thresholds)
    ]
    n_bad_below = np.cumsum(np.bincount(bins[is_bad], minlength=len(thresholds)))[
        : len(thresholds)
    ]
    directions = (False, n_rows_below, n_bad_below), (
        True,
        len(values) - n_rows_below,
        is_bad.sum() - n_bad_below,
    )
    for is_above, n_rows, n_bad in directions:
        gains = n_bad * np.log2(
            np.maximum(n_bad, 1) / np.maximum(n_rows, 1) / is_bad.mean()
        )
        best_indices = np.flatnonzero(gains == gains.max())
        yield gains.max(), Condition(
            feature, is_above, float(thresholds[best_indices[len(best_indices) // 2]])
        )


def _prune_rule(
    rule: Rule, columns: dict, is_bad: np.ndarray, row_mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the rows in ``row_mask``."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _margin(is_bad[_coverage_mask(prefix, columns, row_mask)]),
        default=(),
    )


def _coverage_mask(rule: Rule, columns: dict, row_mask: np.ndarray) -> np.ndarray:
    return functools.reduce(
        operator.and_,
        (condition.holds(columns[condition.feature]) for condition in rule),
        row_mask,
    )


def _margin(is_bad: np.ndarray) -> int:
    return 2 * int(is_bad.sum()) - len(is_bad)

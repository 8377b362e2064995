"""A quality classifier built as a sum of lookup tables: an additive model with pairwise interactions (GA2M).

Following Lou, Caruana, Gehrke and Hooker (2013), cyclic boosting fits a very shallow tree to one
feature at a time, so each feature's trees sum to a single table over its bins. The feature pairs
that best explain the residuals are then fitted with two-dimensional tables in the same way. Computing
a document's logit takes one lookup per table, and every table can be inspected and plotted.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from triplake.llm import tasks
from triplake.llm.text_statistics import (
    FEATURES,
    MAX_LABELLED_ROWS,
    cut_points,
    labelled_sample,
    text_statistics,
)

_MAIN_CUTS, _PAIR_CUTS = 128, 24
_LEARNING_RATE = 0.05
_L2_PENALTY = 2.0
_MAX_CYCLES, _PATIENCE = 400, 15
_VALIDATION_STRIDE = 5


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of logits with one axis per entry in ``features``. ``cuts`` holds the upper bin edges."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(cuts, rows[:, feature])
            for feature, cuts in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(rows)) for term in self.terms),
            np.full(len(rows), self.intercept),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(rows))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    pairs: int = 6,
) -> AdditiveModel:
    """Train on at most ``max_rows`` documents with a ``quality`` label. If there are none, all scores are 0.5."""
    return fit_additive_model(*labelled_sample(docs, labels, max_rows), pairs)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of quality 1, for each row. Null text is scored as empty.

    Every row is scored on its full text, including duplicates and rows with a null id. Identical texts get
    identical scores. Other columns are ignored, and empty input produces an empty result.
    """

    def score_batches(batches):
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in FEATURES])
            yield batch.column("doc_id"), model.probabilities(rows)

    features = text_statistics(docs).select("doc_id", *FEATURES)
    return tasks.map_batches(
        features, score_batches, f"doc_id {dict(docs.dtypes)['doc_id']}, score double"
    )


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, pairs: int
) -> AdditiveModel:
    """Fit the model to pre-shuffled rows. Every fifth row is held out from boosting for early stopping."""
    intercept = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    nonconstant_features = [
        feature for feature, values in enumerate(rows.T) if len(np.unique(values)) > 1
    ]
    main_effects = [
        _init_term(rows, (feature,), _MAIN_CUTS) for feature in nonconstant_features
    ]
    _boost(
        main_effects, _fit_three_leaf_tree, rows, labels, np.full(len(rows), intercept)
    )

    logits = AdditiveModel(intercept, tuple(main_effects)).logits(rows)
    probs = _sigmoid(logits)
    candidates = [
        _init_term(rows, pair, _PAIR_CUTS)
        for pair in itertools.combinations(nonconstant_features, 2)
    ]
    candidates.sort(
        key=lambda term: -_quadrant_gain(
            _build_histogram(term, term.cells(rows), labels, probs)
        )
    )
    _boost(candidates[:pairs], _fit_four_leaf_tree, rows, labels, logits)
    return AdditiveModel(intercept, (*main_effects, *candidates[:pairs]))


def _init_term(rows: np.ndarray, features: tuple[int, ...], n_cuts: int) -> Term:
    cuts = tuple(cut_points(rows[:, feature], n_cuts) for feature in features)
    return Term(features, cuts, np.zeros([len(edges) + 1 for edges in cuts]))


def _boost(
    terms: Sequence[Term],
    fit_tree: Callable,
    rows: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
):
    """Run cyclic boosting on ``terms`` in place, keeping the tables with the lowest validation loss."""
    order = np.argsort(
        np.arange(len(rows)) % _VALIDATION_STRIDE == _VALIDATION_STRIDE - 1,
        kind="stable",
    )
    rows, labels, logits = rows[order], labels[order], logits[order]
    n_train = len(rows) - len(rows) // _VALIDATION_STRIDE
    term_cells = [term.cells(rows) for term in terms]
    tables = [term.table.copy() for term in terms]
    signs = np.where(labels[n_train:], -1, 1)
    best_loss = np.logaddexp(0, signs * logits[n_train:]).sum()
    best_cycle = 0
    for cycle in range(1, _MAX_CYCLES + 1):
        for term, cells, table in zip(terms, term_cells, tables):
            sums = _build_histogram(
                term, cells[:n_train], labels[:n_train], _sigmoid(logits[:n_train])
            )
            tree = _LEARNING_RATE * fit_tree(sums)
            table += tree
            logits += tree.take(cells)
        if (loss := np.logaddexp(0, signs * logits[n_train:]).sum()) < best_loss:
            best_loss, best_cycle = loss, cycle
            for term, table in zip(terms, tables):
                term.table[...] = table
        elif cycle - best_cycle >= _PATIENCE:
            break


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood gradient and negative Hessian per cell, stacked along a new first axis."""
    sums = [
        np.bincount(cells, values, term.table.size)
        for values in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the two-leaf gain for each split point on the last axis. The last entry represents no split."""
    left_sums = np.cumsum(sums, axis=-1)
    return _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)


def _compute_leaf_values(sums: np.ndarray, splits: Sequence[int]) -> np.ndarray:
    """Return each bin's Newton step, with bins grouped into leaves that end at ``splits`` (inclusive)."""
    leaf_ids = np.searchsorted(sorted(splits), np.arange(sums.shape[1]))
    return (
        np.bincount(leaf_ids, sums[0]) / (np.bincount(leaf_ids, sums[1]) + _L2_PENALTY)
    )[leaf_ids]


def _fit_three_leaf_tree(sums: np.ndarray) -> np.ndarray:
    root_split = int(_split_gains(sums).argmax())
    left = sums[:, : root_split + 1]
    right = sums[:, root_split + 1 :]
    gains = [_split_gains(child) - _gain(child.sum(axis=1)) for child in (left, right)]
    return _compute_leaf_values(sums, [root_split, int(np.concatenate(gains).argmax())])


def _fit_four_leaf_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits on one axis, then splits each child independently on the other."""
    trees = []
    for histogram in (sums, sums.transpose(0, 2, 1)):
        left_sums = np.cumsum(histogram, axis=1)
        children = left_sums, left_sums[:, -1:] - left_sums
        gains = [_split_gains(child) for child in children]
        total_gains = gains[0].max(axis=1) + gains[1].max(axis=1)
        split = int(total_gains.argmax())
        leaf_values = [
            _compute_leaf_values(child[:, split], [int(gain[split].argmax())])
            for child, gain in zip(children, gains)
        ]
        trees.append(
            (
                total_gains[split],
                np.where(np.arange(histogram.shape[1])[:, None] <= split, *leaf_values),
            )
        )
    (gain, tree), (transposed_gain, transposed_tree) = trees
    return tree if gain >= transposed_gain else transposed_tree.T


def _quadrant_gain(sums: np.ndarray) -> float:
    """Return the best gain from one split on each axis. Used to rank feature pairs."""
    left_sums = np.cumsum(sums, axis=1)
    return float(
        (_split_gains(left_sums) + _split_gains(left_sums[:, -1:] - left_sums)).max()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

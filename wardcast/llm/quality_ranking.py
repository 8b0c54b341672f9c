"""A Bradley-Terry quality classifier trained on pairwise document preferences.

A document's strength is a weighted sum of its text statistics and word features. The probability that one document is
preferred to another is the logistic function of their strength difference. Strengths are only identified up to an
additive constant, so the decision threshold is set after fitting, at a quantile of the strengths of the whole corpus.
Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.examples import (
    MAX_EXAMPLES,
    bounded_sample,
    collect_features,
    sample_labelled_examples,
)
from wardcast.llm.expressions import let, hash128
from wardcast.llm.text_statistics import (
    FEATURE_NAMES,
    compute_features,
    text_statistics,
)
from wardcast.llm.word_features import (
    NUM_BUCKETS,
    WordMatrix,
    word_dot_product,
    word_buckets,
)
from wardcast.operators.skew import size_aware_lookup_join
from wardcast.session import checkpoint

_KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98, 1.0)
_PAIRS_PER_EXAMPLE = 4
_RIDGE_PENALTY = 1e-5
_WORD_FEATURE_SCALE = 4
_GRADIENT_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10
_BINS_PER_UNIT = 256


class Ramp(NamedTuple):
    """A basis function rising linearly from 0 to 1 over [low, high]. Combined ramps can penalise both extremes."""

    feature: str
    low: float
    high: float


@dataclass(frozen=True)
class Ranker:
    """A fitted ranking model with one weight per ramp and per word bucket."""

    ramps: Sequence[Ramp]
    weights: Sequence[float]
    word_weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return a text's strength. The difference of two strengths is the log-odds that the first is preferred."""

        def weighted_sum(statistics: Column) -> Column:
            values = compute_features(statistics)
            total = F.lit(0.0)
            for (feature, low, high), weight in zip(self.ramps, self.weights):
                total += weight * F.least(
                    F.greatest((values[feature] - low) / (high - low), F.lit(0.0)),
                    F.lit(1.0),
                )
            return total

        return let(text_statistics(text), weighted_sum) + word_dot_product(
            text, self.word_weights
        )


@dataclass(frozen=True)
class Quantiles:
    """The empirical CDF of corpus strengths: ascending cut points and the fraction of documents below each."""

    cuts: np.ndarray
    shares: np.ndarray

    def at(self, share: float) -> float:
        """Return the highest cut point with at most `share` of the documents below it. Ties all stay above it."""
        return float(self.cuts[np.searchsorted(self.shares, share, side="right") - 1])


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker with a decision threshold at the `reject_share` quantile of the corpus strengths."""

    ranker: Ranker
    threshold: float
    reject_share: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is preferred to one at the threshold. Null text is scored as empty."""
        return self.score_of(self.ranker.strength(text))

    def score_of(self, strength: Column) -> Column:
        return 1 / (1 + F.exp(self.threshold - strength))

    def accepts(self, text: Column | str) -> Column:
        return self.score(text) >= 0.5


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> Ranker:
    """Fit a ranker on at most `max_pairs` preferences (winner_id, loser_id). Pairs are not deduplicated.

    Pairs with a null or unknown id are ignored. If no pairs remain, all texts get the same strength.
    """
    pairs = bounded_sample(
        preferences.select("winner_id", "loser_id").dropna(), max_pairs
    )
    examples = collect_features(
        documents, pairs.to_numpy().ravel(), words=word_buckets("text")
    )
    winners, losers = (examples.index.get_indexer(pairs[column]) for column in pairs)
    is_known = (winners >= 0) & (losers >= 0)
    ranker, _ = _fit_pairwise_logistic(examples, winners[is_known], losers[is_known])
    return ranker


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityClassifier:
    """Fit on at most `max_examples` labels (doc_id, quality), pairing each good document with several bad ones.

    The threshold is the `reject_share` quantile of the strengths of all `documents`. It defaults to the quantile that
    best matches the labels. Empty or single-class labels yield no preference pairs, in which case every text gets the
    same score and is accepted.
    """
    classifier, _ = _fit_and_score(documents, labels, reject_share, max_examples)
    return classifier


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return (doc_id, score) per input row, duplicates included, as in `fit_classifier`. Each text is analysed once."""
    classifier, scored = _fit_and_score(documents, labels, reject_share, max_examples)
    return scored.select(
        "doc_id", classifier.score_of(F.col("strength")).alias("score")
    )


def drop_rejected(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the rows that `fit_classifier` accepts, with all columns. Identical texts are kept or dropped together."""
    classifier, scored = _fit_and_score(documents, labels, reject_share, max_examples)
    rejected = (
        scored.where(classifier.score_of(F.col("strength")) < 0.5)
        .select("digest")
        .distinct()
    )
    rows = documents.select(hash128("text").alias("digest"), F.struct("*").alias("row"))
    return size_aware_lookup_join(rows, rejected, ["digest"], "left_anti").select(
        "row.*"
    )


def _fit_and_score(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None,
    max_examples: int,
) -> tuple[QualityClassifier, DataFrame]:
    examples, is_good = sample_labelled_examples(
        documents, labels, max_examples, words=word_buckets("text")
    )
    ranker, strengths = _fit_pairwise_logistic(
        examples, *_sample_preference_pairs(is_good)
    )
    strength = ranker.strength("text").alias("strength")
    scored = checkpoint(
        documents.select("doc_id", hash128("text").alias("digest"), strength)
    )
    quantiles = _estimate_quantiles(scored)
    if reject_share is None:
        reject_share = _select_reject_share(quantiles, strengths, is_good)
    return QualityClassifier(ranker, quantiles.at(reject_share), reject_share), scored


def _estimate_quantiles(scored: DataFrame) -> Quantiles:
    """Estimate quantiles from a histogram of all strengths. The weights bound the strengths and thus the bin count."""
    histogram = scored.groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT)).count()
    bins, counts = np.array(sorted(histogram.collect()) or [(0, 1)]).T
    midpoints = (bins + 0.5) / _BINS_PER_UNIT
    cuts = np.concatenate(
        [midpoints[:1] - 1, (midpoints[:-1] + midpoints[1:]) / 2, midpoints[-1:] + 1]
    )
    return Quantiles(cuts, np.append(0, np.cumsum(counts)) / counts.sum())


def _sample_preference_pairs(is_good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return winner and loser indices that pair every example with several random examples of the other class."""
    class_indices = (np.flatnonzero(is_good), np.flatnonzero(~is_good))
    rng = np.random.default_rng(0)
    n_pairs = (
        _PAIRS_PER_EXAMPLE * max(map(len, class_indices))
        if all(map(len, class_indices))
        else 0
    )
    winners, losers = (
        rng.permutation(np.resize(indices, n_pairs)) for indices in class_indices
    )
    return winners, losers


def _fit_pairwise_logistic(
    examples: pd.DataFrame, winners: np.ndarray, losers: np.ndarray
) -> tuple[Ranker, np.ndarray]:
    """Minimise the mean pairwise logistic loss with a ridge penalty. Return the ranker and the example strengths."""
    if not len(winners):
        return Ranker((), (), np.zeros(NUM_BUCKETS)), np.zeros(len(examples))
    knots = {
        name: np.unique(np.quantile(examples[name], _KNOT_QUANTILES)).tolist()
        for name in FEATURE_NAMES
    }
    ramps = tuple(
        Ramp(name, *bounds)
        for name, points in knots.items()
        for bounds in pairwise(points)
    )
    design = _build_design_matrix(examples, ramps)
    words = WordMatrix(pa.array(examples["words"], pa.list_(pa.int64())))
    word_scales = _log_count_ratios(words, winners, losers, len(examples))

    def predict(weights: np.ndarray) -> np.ndarray:
        return design @ weights[: len(ramps)] + words.times(
            word_scales * weights[len(ramps) :]
        )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = np.subtract(*predict(weights)[[winners, losers]])
        residuals = np.exp(-np.logaddexp(0, margins)) / len(margins)
        grad = np.bincount(losers, residuals, len(examples)) - np.bincount(
            winners, residuals, len(examples)
        )
        loss = np.logaddexp(0, -margins).mean() + _RIDGE_PENALTY / 2 * weights @ weights
        return (
            loss,
            np.append(grad @ design, word_scales * words.transposed_times(grad))
            + _RIDGE_PENALTY * weights,
        )

    weights = _minimise_lbfgs(loss_and_gradient, np.zeros(len(ramps) + NUM_BUCKETS))
    return Ranker(
        ramps,
        tuple(weights[: len(ramps)].tolist()),
        word_scales * weights[len(ramps) :],
    ), predict(weights)


def _log_count_ratios(
    words: WordMatrix, winners: np.ndarray, losers: np.ndarray, n_examples: int
) -> np.ndarray:
    """Return per-word scales from the smoothed log-count ratio of winners to losers (Wang and Manning, 2012).

    This scaling lets a few discriminative words outweigh thousands that differ only by chance.
    """
    freqs = [
        np.bincount(indices, minlength=n_examples) / len(indices)
        for indices in (winners, losers)
    ]
    smoothing = 1 / min(map(np.count_nonzero, freqs))
    return _WORD_FEATURE_SCALE * np.abs(
        np.subtract(
            *[np.log(words.transposed_times(freq) + smoothing) for freq in freqs]
        )
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective with L-BFGS (Nocedal, 1980). `objective` returns its value and gradient."""
    (value, gradient), history = objective(x), []
    while np.linalg.norm(gradient) > _GRADIENT_TOLERANCE:
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        for delta_x, delta_grad in history[-1:]:
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step += delta_x * (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            )
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        x, (value, gradient) = x + step, trial
    return x


def _build_design_matrix(examples: pd.DataFrame, ramps: Sequence[Ramp]) -> np.ndarray:
    columns = [
        np.clip((examples[feature].to_numpy() - low) / (high - low), 0, 1)
        for feature, low, high in ramps
    ]
    return np.reshape(columns, (len(ramps), len(examples))).T


def _select_reject_share(
    quantiles: Quantiles, strengths: np.ndarray, is_good: np.ndarray
) -> float:
    """Return the quantile with the fewest misclassifications. Among tied cuts, pick the one nearest their midpoint."""
    if not is_good.any():
        return 0.0
    good = np.sort(strengths[is_good])
    bad = np.sort(strengths[~is_good])
    errors = (
        np.searchsorted(good, quantiles.cuts)
        + len(bad)
        - np.searchsorted(bad, quantiles.cuts)
    )
    best_indices = np.flatnonzero(errors == errors.min())
    cuts = quantiles.cuts[best_indices]
    return float(
        quantiles.shares[best_indices[np.abs(cuts - (cuts[0] + cuts[-1]) / 2).argmin()]]
    )

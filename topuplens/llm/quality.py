"""Score document quality with Bradley-Terry ranking (Bradley and Terry, 1952).

Each document has a *strength*, and the probability that one is preferred to another is the logistic
function of the difference. Strength is a sum of piecewise linear functions of the text's features,
so it is fitted with logistic loss on the feature differences of preference pairs. Only differences
are meaningful, so the acceptance threshold is a quantile of the strengths in the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from topuplens.llm.documents import filter_texts, sample_per_label
from topuplens.llm.text_features import (
    FEATURES,
    compute_batch_features,
    extract_text_features,
)
from topuplens.workspace import materialize

MAX_PAIRS = 20_000
RIDGE = 1e-3
# The score of a document whose strength equals the threshold.
PASS_SCORE = 0.3
_RAMPS = 8
_STEPS_PER_UNIT = 128


@dataclass(frozen=True)
class Ranker:
    """A linear model over per-feature ramps that rise from 0 to 1 between adjacent ``knots``."""

    knots: np.ndarray
    weights: np.ndarray

    def evaluate(self, features: pa.Array) -> pa.Array:
        """Return each feature vector's strength, which is bounded by the weights. Nulls stay null."""
        null_mask = features.is_null().to_numpy(zero_copy_only=False)
        strengths = np.zeros(len(features))
        strengths[~null_mask] = (
            _compute_ramp_basis(_to_feature_matrix(features), self.knots) * self.weights
        ).sum(axis=1)
        return pa.array(strengths, mask=null_mask)

    def strength(self, features_col: str) -> Column:
        """Apply :meth:`evaluate` to a features column as an Arrow UDF."""

        def evaluate(vectors: pa.Array) -> pa.Array:
            return self.evaluate(vectors)

        return arrow_udf(evaluate, "double")(features_col)


def compute_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``doc``, ``strength``, a ``score`` from 0 to 1, and an ``accepted`` flag for each row.

    The ranker is trained on at most ``max_pairs`` pairs of a positive and a negative document from
    ``labels`` (doc_id, quality 1 or 0). The threshold is the ``reject_share`` quantile of all
    document strengths, and defaults to the quantile that misclassifies the fewest labelled
    documents. Accepted documents score at least ``PASS_SCORE``, and ties get the same result.

    A text without words has null strength, scores 0 and is excluded from the quantile. Null and
    conflicting labels are ignored, and duplicate labels count once. If either class is missing,
    there is nothing to train on and every text with words is accepted. Long texts are not
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    features = materialize(extract_text_features(docs))
    ranker, threshold = _calibrate(features, labels, reject_share, max_pairs)
    margin = col("strength") - threshold
    score = zeroifnull(1 / (1 + exp(-margin) * (1 / PASS_SCORE - 1)))
    return (
        features.select("doc", ranker.strength("features").alias("strength"))
        .withColumn("score", score)
        .withColumn("accepted", col("score") >= PASS_SCORE)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`compute_quality_scores` accepts, unchanged.

    After calibration, features are recomputed within each partition. This avoids shuffling any
    text, regardless of how many rows are rejected.
    """
    features = materialize(extract_text_features(docs))
    ranker, threshold = _calibrate(features, labels, reject_share, max_pairs)

    def meets_threshold(texts: list[bytes]) -> np.ndarray:
        return (
            ranker.evaluate(compute_batch_features(texts))
            .fill_null(-math.inf)
            .to_numpy()
            >= threshold
        )

    return filter_texts(docs, meets_threshold)


def sample_preference_pairs(labelled: DataFrame, n_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample ``doc_id`` pairs of a ``winner`` (``label`` 1) and a ``loser`` (``label`` 0)."""
    sample = materialize(
        sample_per_label(labelled.select("doc_id", "label"), "doc_id", n_pairs)
    )
    label_counts = dict(sample.groupBy("label").count().collect())
    pairs = labelled.sparkSession.range(n_pairs)
    for role, label in (("winner", 1), ("loser", 0)):
        sampled_rank = pmod(xxhash64("id", lit(role)), lit(label_counts.get(label, 1)))
        candidates = sample.filter(col("label") == label).select(
            "rank", col("doc_id").alias(role)
        )
        pairs = pairs.withColumn("rank", sampled_rank).join(
            broadcast(candidates), "rank"
        )
    return pairs.select("winner", "loser")


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ridge: float = RIDGE,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct ``preferences`` (winner, loser).

    ``features`` has a ``doc_id`` column and a non-null ``features`` column. Pairs that reference an
    unknown id are ignored. If there are no pairs, all strengths are 0.
    """
    pairs = preferences.select("winner", "loser").distinct()
    features_by_id = features.groupBy("doc_id").agg(F.max("features"))
    for role in ("winner", "loser"):
        pairs = pairs.join(features_by_id.toDF(role, f"{role}_features"), role)
    sample = pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    if not len(sample):
        return Ranker(
            np.zeros((len(FEATURES), _RAMPS + 1)), np.zeros(len(FEATURES) * _RAMPS)
        )

    winners = _to_feature_matrix(sample["winner_features"])
    losers = _to_feature_matrix(sample["loser_features"])
    knots = np.quantile(
        np.vstack([winners, losers]), np.linspace(0, 1, _RAMPS + 1), axis=0
    ).T
    return Ranker(
        knots,
        _minimise_loss(
            _compute_ramp_basis(winners, knots) - _compute_ramp_basis(losers, knots),
            ridge,
        ),
    )


def _calibrate(
    features: DataFrame, labels: DataFrame, reject_share: float | None, max_pairs: int
) -> tuple[Ranker, float]:
    """Fit a ranker on the labels and return it with the strength threshold for rejection."""
    unanimous_label = when(
        F.min("quality") == F.max("quality"), F.min("quality")
    ).alias("label")
    valid_labels = (
        labels.groupBy("doc_id").agg(unanimous_label).filter("label in (0, 1)")
    )
    valid_features = features.filter("features is not null").select(
        "doc.doc_id", "features"
    )
    labelled = materialize(valid_features.join(valid_labels, "doc_id"))

    ranker = fit_ranker(
        labelled, sample_preference_pairs(labelled, max_pairs), max_pairs
    )
    strength = ranker.strength("features")
    corpus_histogram = _compute_histogram(valid_features, strength, count("*"))
    if reject_share is None:
        label_counts = [count_if(col("label") == label) for label in (0, 1)]
        reject_share = _find_best_reject_share(
            corpus_histogram, _compute_histogram(labelled, strength, *label_counts)
        )
    return ranker, _quantile_threshold(corpus_histogram, reject_share)


def _minimise_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the ridge-penalised mean logistic loss with Newton's method until convergence."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + ridge / 2 * weights @ weights
        )

    n_pairs, n_weights = differences.shape
    weights, previous_loss = np.zeros(n_weights), math.inf
    while (current_loss := compute_loss(weights)) < previous_loss - 1e-10:
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_prob @ differences / n_pairs
        hessian = (
            (differences.T * error_prob * (1 - error_prob)) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + ridge * np.eye(n_weights), gradient)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights, previous_loss = weights - step, current_loss
    return weights


def _to_feature_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(np.float64)
    )


def _compute_ramp_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand features into the ramp basis. A ramp between equal knots is always 0."""
    widths = np.diff(knots)
    scaled = (features[:, :, None] - knots[:, :-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return np.clip(scaled, 0, 1).reshape(-1, widths.size)


def _compute_histogram(
    df: DataFrame, strength: Column, *count_exprs: Column
) -> np.ndarray:
    """Return the non-empty strength bins in ascending order, and the counts for each bin.

    Strengths are bounded, so the number of bins collected is bounded regardless of the row count.
    """
    strength_bin = F.round(strength * _STEPS_PER_UNIT) / _STEPS_PER_UNIT
    rows = (
        df.withColumn("step", strength_bin).groupBy("step").agg(*count_exprs).collect()
    )
    return np.array(sorted(rows), float).reshape(-1, 1 + len(count_exprs)).T


def _find_best_reject_share(
    corpus_histogram: np.ndarray, label_histogram: np.ndarray
) -> float:
    """Return the corpus fraction below the threshold with the fewest errors on labelled data."""
    bins, negatives, positives = label_histogram
    gains = np.cumsum(negatives - positives)[:-1]
    if not len(gains) or gains.max() <= 0:
        return 0.0
    threshold = bins[gains.argmax() :][:2].mean()
    corpus_bins, counts = corpus_histogram
    return counts[corpus_bins < threshold].sum() / counts.sum()


def _quantile_threshold(corpus_histogram: np.ndarray, quantile: float) -> float:
    """Return the midpoint between bins whose cumulative fraction is closest to ``quantile``."""
    bins, counts = corpus_histogram
    if not len(bins):
        return 0.0
    cdf = np.cumulative_sum(counts, include_initial=True) / counts.sum()
    thresholds = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + bins[1:]) / 2, bins[-1:] + 1]
    )
    return float(thresholds[np.abs(cdf - quantile).argmin()])

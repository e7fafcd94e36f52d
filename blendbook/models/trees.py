"""Gradient-boosted decision stumps, trained on histograms of exact per-row gradients and Hessians."""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx, posexplode

from blendbook.models.base import ExpressionModel
from blendbook.models.features import (
    TrainingSet,
    feature_vector,
    filled_sql,
    filter_labelled,
    sigmoid,
    sum_sql,
)
from blendbook.models.gradient import probabilities
from blendbook.session import register_pickle_by_value
from blendbook.sources.schemas import FEATURES

register_pickle_by_value(__name__)

ALL_FEATURES = np.arange(len(FEATURES))


def _bin_features(thresholds: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Map each value to its bin index: the number of its feature's thresholds that it exceeds."""
    return np.column_stack(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(thresholds, features.T)
        ]
    )


def _histograms(
    effects: np.ndarray, offered: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return per-bin residual sums, Hessian sums and row counts for the candidate features in `offered`.

    `effects` represents the current ensemble as the score contribution of each feature and bin.
    """
    bins, n_bins = inputs[:, 1:], effects.shape[1]
    probs = probabilities(effects[ALL_FEATURES, bins].sum(axis=1))
    columns = bins[:, offered].T.astype(np.intp)
    hist_weights = labels - probs, probs * (1 - probs), None
    return np.concatenate(
        [
            np.bincount(column, weights, n_bins)
            for weights in hist_weights
            for column in columns
        ]
    )


@dataclass(frozen=True)
class BoostedTreesModel(ExpressionModel):
    """Newton boosting for log-loss, with random feature subsampling per tree.

    Candidate splits are quantiles of the full training set, so they are robust to outliers and file layout.
    Rows are cached as one byte per feature, and each tree takes one pass over the data.
    """

    n_trees: int = 500
    learning_rate: float = 0.1
    feature_share: float = 0.3
    n_bins: int = 10
    min_leaf_rows: int = 20
    leaf_penalty: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.n_bins <= 256:
            raise ValueError("There must be from 2 to 256 bins.")

    def _thresholds(self, training: DataFrame) -> np.ndarray:
        levels = (np.arange(1, self.n_bins) / self.n_bins).tolist()
        exploded_df = filter_labelled(training).select(
            posexplode(feature_vector()).alias("feature", "value")
        )
        quantiles = dict(
            exploded_df.groupBy("feature")
            .agg(percentile_approx("value", levels))
            .collect()
        )
        return np.array(
            [quantiles.get(feature, [0.0] * len(levels)) for feature in ALL_FEATURES]
        )

    def fit(self, training: DataFrame) -> dict:
        rng = np.random.default_rng(self.seed)
        thresholds = self._thresholds(training)
        n_candidates = max(round(self.feature_share * len(FEATURES)), 1)
        effects = np.zeros((len(FEATURES), self.n_bins))
        trees = []
        with TrainingSet(
            training, partial(_bin_features, thresholds), np.uint8
        ) as training_set:

            def compute_split_stats(offered: np.ndarray) -> np.ndarray:
                """Sum residuals, Hessians and row counts on each side of every split of the features in `offered`."""
                left_sums = (
                    training_set.total(partial(_histograms, effects, offered))
                    .reshape(3, len(offered), -1)
                    .cumsum(axis=2)
                )
                return np.stack([left_sums, left_sums[:, :, -1:] - left_sums], axis=1)[
                    ..., :-1
                ]

            residuals, _, counts = compute_split_stats(ALL_FEATURES)
            # With an initial score of 0, each row's residual is its label minus 0.5.
            half_count = (counts[:, 0, 0].sum() + 1) / 2
            residual_sum = residuals[:, 0, 0].sum()
            effects[0] = base_score = np.log(
                (half_count + residual_sum) / (half_count - residual_sum)
            ).item()
            is_valid_split = counts.min(axis=0) >= self.min_leaf_rows
            for _ in range(self.n_trees):
                candidates = rng.choice(ALL_FEATURES, n_candidates, replace=False)
                feature, split, left_value, right_value = candidates[0], 0, 0.0, 0.0
                if is_valid_split[candidates].any():
                    residuals, hessians, _ = compute_split_stats(candidates)
                    leaf_values = (
                        is_valid_split[candidates]
                        * residuals
                        / (hessians + self.leaf_penalty)
                    )
                    best_index, split = divmod(
                        int((leaf_values * residuals).sum(axis=0).argmax()),
                        self.n_bins - 1,
                    )
                    feature, (left_value, right_value) = (
                        candidates[best_index],
                        (
                            self.learning_rate * leaf_values[:, best_index, split]
                        ).tolist(),
                    )
                effects[feature] += np.where(
                    np.arange(self.n_bins) > split, right_value, left_value
                )
                threshold = thresholds[feature, split].item()
                trees.append(
                    {
                        "feature": FEATURES[feature],
                        "threshold": threshold,
                        "below": left_value,
                        "above": right_value,
                    }
                )
        return {"base_score": base_score, "trees": trees}

    def probability(self, artifact: dict) -> Column:
        intercept = artifact["base_score"]
        deltas = defaultdict(float)
        for tree in artifact["trees"]:
            intercept += tree["below"]
            deltas[tree["feature"], tree["threshold"]] += tree["above"] - tree["below"]
        terms = [
            f"if({filled_sql(name)} > {threshold!r}D, {delta!r}D, 0D)"
            for (name, threshold), delta in deltas.items()
        ]
        return sigmoid(expr(sum_sql([f"{intercept!r}D", *terms])))

"""A small in-memory second-order gradient booster, used as an independent baseline for the fitted models."""

import numpy as np

BINS = 256


def fit(
    train_x,
    train_y,
    eval_x,
    n_trees=100,
    max_depth=6,
    learning_rate=0.1,
    subsample=0.8,
    seed=42,
):
    """Train the booster and return predicted probabilities for ``eval_x`` and the total gain per feature."""
    rng = np.random.default_rng(seed)
    bin_edges = np.quantile(train_x, np.arange(1, BINS) / BINS, axis=0).T
    rows = np.vstack([train_x, eval_x])
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    weights = compute_class_weights(train_y, train_y)
    margins = np.zeros(len(rows))
    feature_gains = np.zeros(rows.shape[1])
    n_features = rows.shape[1]

    for _ in range(n_trees):
        sample_idx = np.flatnonzero(rng.random(len(train_y)) < subsample)
        sampled_features = rng.choice(
            n_features, int(subsample * n_features), replace=False
        )
        probs = 1 / (1 + np.exp(-margins[sample_idx]))
        gradient, hessian = weights[sample_idx] * (
            probs - train_y[sample_idx]
        ), weights[sample_idx] * probs * (1 - probs)
        node = np.zeros(len(rows), int)
        for level in range(max_depth):
            histogram_indices = [
                node[sample_idx] * BINS + binned[sample_idx, feature]
                for feature in sampled_features
            ]
            g, h = (
                np.stack(
                    [
                        np.bincount(idx, term, BINS << level).reshape(-1, BINS)
                        for idx in histogram_indices
                    ],
                    1,
                ).cumsum(2)
                for term in (gradient, hessian)
            )
            total_g, total_h = g[:, :, -1:], h[:, :, -1:]
            gain = (
                g**2 / (h + 1)
                + (total_g - g) ** 2 / (total_h - h + 1)
                - total_g**2 / (total_h + 1)
            )
            gain = np.where((h >= 1) & (total_h - h >= 1), gain, 0).reshape(
                len(gain), -1
            )
            best_split = gain.argmax(1)
            best_gain = gain.max(1)
            feature, split_bin = sampled_features[best_split // BINS], np.where(
                best_gain > 0, best_split % BINS, BINS
            )
            np.add.at(feature_gains, feature, best_gain)
            node = 2 * node + (
                binned[np.arange(len(rows)), feature[node]] > split_bin[node]
            )
        g, h = (
            np.bincount(node[sample_idx], term, 1 << max_depth)
            for term in (gradient, hessian)
        )
        margins -= learning_rate * (g / (h + 1))[node]
    return 1 / (1 + np.exp(-margins[len(train_y) :])), feature_gains


def compute_class_weights(targets, train_targets):
    return np.where(
        targets == 1, (train_targets == 0).sum() / (train_targets == 1).sum(), 1.0
    )


def compute_roc_auc(probs, targets) -> float:
    negatives = np.sort(probs[targets == 0])
    positives = probs[targets == 1]
    negatives_below = (
        negatives.searchsorted(positives, "left")
        + negatives.searchsorted(positives, "right")
    ) / 2
    return negatives_below.mean() / len(negatives)


def log_loss(probs, targets, weights) -> float:
    return np.average(
        -np.log(np.where(targets == 1, probs, 1 - probs)), weights=weights
    )


def compute_best_f1(probs, targets) -> float:
    preds_by_threshold = [probs >= percent / 100 for percent in range(10, 91)]
    return max(
        2 * (preds & (targets == 1)).sum() / (preds.sum() + targets.sum())
        for preds in preds_by_threshold
    )

"""Plain NumPy reference implementations used to validate the distributed statistics."""

import numpy as np


def distances(left, right):
    return np.sqrt(np.square(left[:, None] - right[None]).sum(axis=2))


def standard_scores(values, reference=None):
    reference = values if reference is None else reference
    has_variance = reference.min(axis=0) < reference.max(axis=0)
    return np.where(
        has_variance,
        (values - reference.mean(axis=0))
        / np.where(has_variance, reference.std(axis=0), 1),
        0,
    )


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def silhouette_scores(points, labels):
    labels = np.asarray(labels)
    cluster_masks = {label: labels == label for label in set(labels)}
    scores = []
    for point, point_label in zip(points, labels):
        dists = np.sqrt(np.square(points - point).sum(axis=1))
        n_others = cluster_masks[point_label].sum() - 1
        intra_dist = dists[cluster_masks[point_label]].sum() / max(n_others, 1)
        inter_dist = min(
            dists[mask].mean()
            for label, mask in cluster_masks.items()
            if label != point_label
        )
        max_dist = max(intra_dist, inter_dist)
        scores.append(
            (inter_dist - intra_dist) / max_dist if n_others and max_dist else 0.0
        )
    return np.array(scores)


def best_inertia(points, k, n_init=10):
    """Return the lowest inertia over several k-means++ initializations, each run to convergence."""
    rng = np.random.default_rng(7)
    inertias = []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            squared_dists = distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=squared_dists / squared_dists.sum())]
            )
        labels, previous_labels = distances(points, centroids).argmin(axis=1), None
        while not np.array_equal(labels, previous_labels):
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
            labels, previous_labels = (
                distances(points, centroids).argmin(axis=1),
                labels,
            )
        inertias.append(np.square(points - centroids[labels]).sum())
    return min(inertias)


def fit_logistic_newton(features, labels):
    """Fit a class-balanced L2 logistic model by Newton's method; return coefficients, intercept last."""
    design = np.column_stack([standard_scores(features), np.ones(len(features))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (weights * (probabilities - labels)) + penalty @ coefficients
        )
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def logistic_probabilities(features, labels, test_features):
    *coefficients, intercept = fit_logistic_newton(features, labels)
    return 1 / (
        1
        + np.exp(-(standard_scores(test_features, features) @ coefficients + intercept))
    )


def mean_silhouette(points, labels):
    """Compute the mean of ``silhouette_scores`` in batches to save memory. Assumes no singleton clusters."""
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    squared_norms = np.square(points).sum(axis=1)
    dist_sums = []
    for batch in np.array_split(np.arange(len(points)), len(points) // 50):
        squared_dists = (
            squared_norms[batch, None]
            + squared_norms
            - 2 * np.einsum("ik,jk", points[batch], points)
        )
        dist_sums.append(
            np.einsum("ij,jk", np.sqrt(np.maximum(squared_dists, 0)), membership * 1.0)
        )
    intra_dist = (np.vstack(dist_sums) / (membership.sum(axis=0) - 1))[membership]
    inter_dist = np.where(
        membership, np.inf, np.vstack(dist_sums) / membership.sum(axis=0)
    ).min(axis=1)
    return ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean()


def forest_importances(features, labels, n_trees=300, min_samples_leaf=3):
    """Return the Gini importances of a class-balanced, bootstrapped forest with exact split search."""
    rng = np.random.default_rng(11)
    n_rows, n_features = features.shape
    weights = np.eye(2)[labels] * n_rows / (2 * np.bincount(labels))

    def impurity(totals):
        return 2 * totals[..., 0] * totals[..., 1] / totals.sum(axis=-1)

    def grow_tree(rows, gains):
        node_totals = weights[rows].sum(axis=0)
        splits = []
        for feature in rng.permutation(n_features)[: round(np.sqrt(n_features))]:
            sorted_rows = rows[np.argsort(features[rows, feature])]
            split_points = np.flatnonzero(np.diff(features[sorted_rows, feature])) + 1
            split_points = split_points[
                (split_points >= min_samples_leaf)
                & (split_points <= len(rows) - min_samples_leaf)
            ]
            left_totals = weights[sorted_rows].cumsum(axis=0)[split_points - 1]
            gain = (
                impurity(node_totals)
                - impurity(left_totals)
                - impurity(node_totals - left_totals)
            )
            if len(split_points) and gain.max() > 1e-9:
                splits.append(
                    (
                        gain.max(),
                        feature,
                        np.split(sorted_rows, [split_points[gain.argmax()]]),
                    )
                )
        if splits:
            gain, feature, children = max(splits, key=lambda split: split[0])
            gains[feature] += gain
            for child_rows in children:
                grow_tree(child_rows, gains)
        return gains

    tree_gains = [
        grow_tree(rng.integers(0, n_rows, n_rows), np.zeros(n_features))
        for _ in range(n_trees)
    ]
    return np.mean([gains / gains.sum() for gains in tree_gains if gains.any()], axis=0)

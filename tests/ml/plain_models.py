"""Reference NumPy classifiers used as accuracy baselines, with exact splits and no shared passes over the data.

Each classifier takes training features ``x``, labels ``y`` and the rows to predict, ``new``.
"""

import numpy as np


def _with_intercept(x):
    return np.column_stack([x, np.ones(len(x))])


def _ridge_penalty(num_features, strength):
    return np.diag([strength] * num_features + [1e-9])


def logistic(x, y, new, penalty=1e-6):
    design = _with_intercept(x)
    weights = np.zeros(x.shape[1] + 1)
    ridge = _ridge_penalty(x.shape[1], penalty)
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        weights -= np.linalg.pinv(hessian, hermitian=True) @ (
            design.T @ (probs - y) + ridge @ weights
        )
    return _with_intercept(new) @ weights > 0


def support_vector(x, y, new):
    """Predict with a linear SVM (hinge loss, C = 1) fitted by iteratively reweighted least squares."""
    signed_x = _with_intercept(x) * (2 * y - 1)[:, None]
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(15):
        residuals = np.maximum(np.abs(1 - signed_x @ weights), 1e-3)
        hessian = signed_x.T / residuals @ signed_x + _ridge_penalty(x.shape[1], 2)
        weights = (
            np.linalg.pinv(hessian, hermitian=True) @ signed_x.T @ (1 + 1 / residuals)
        )
    return _with_intercept(new) @ weights > 0


def quadratic_support_vector(x, y, new):
    i, j = np.triu_indices(x.shape[1])
    scale = np.where(i == j, 1, np.sqrt(2)) / x.shape[1]
    return support_vector(x[:, i] * x[:, j] * scale, y, new[:, i] * new[:, j] * scale)


def _predict_leaf_values(x, target, weight, new, depth, select_features):
    """Fit a decision tree and return the leaf value for each row of ``new``.

    Splits minimise squared error, which is equivalent to Gini impurity for binary labels.
    Each leaf value is sum(target) / sum(weight).
    """
    best_split = (-np.inf,)
    for feature in select_features() if depth and len(new) and np.ptp(target) else ():
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        sums = np.cumsum(target[order])
        sizes = np.arange(1, len(x))
        scores = sums[:-1] ** 2 / sizes + (sums[-1] - sums[:-1]) ** 2 / sizes[::-1]
        scores[values[:-1] == values[1:]] = -np.inf
        if scores.max() > best_split[0]:
            best_split = scores.max(), feature, values[scores.argmax()]
    preds = np.full(len(new), target.sum() / weight.sum())
    if len(best_split) > 1:
        for compare in (np.less_equal, np.greater):
            mask = compare(x[:, best_split[1]], best_split[2])
            new_mask = compare(new[:, best_split[1]], best_split[2])
            preds[new_mask] = _predict_leaf_values(
                x[mask],
                target[mask],
                weight[mask],
                new[new_mask],
                depth - 1,
                select_features,
            )
    return preds


def tree(x, y, new):
    return (
        _predict_leaf_values(x, y, np.ones(len(y)), new, 30, lambda: range(x.shape[1]))
        > 0.5
    )


def forest(x, y, new, num_trees=25):
    rng, votes = np.random.default_rng(0), 0

    def sample_features():
        return rng.permutation(x.shape[1])[: int(np.sqrt(x.shape[1]))]

    for bootstrap_idx in rng.integers(len(y), size=(num_trees, len(y))):
        votes += _predict_leaf_values(
            x[bootstrap_idx],
            y[bootstrap_idx],
            np.ones(len(y)),
            new,
            30,
            sample_features,
        )
    return votes > num_trees / 2


def boosting(x, y, new):
    x_all = np.vstack([x, new])
    log_odds = np.zeros(len(x) + len(new))
    for _ in range(100):
        probs = 1 / (1 + np.exp(-log_odds[: len(x)]))
        log_odds += 0.1 * _predict_leaf_values(
            x, y - probs, probs * (1 - probs), x_all, 3, lambda: range(x.shape[1])
        )
    return log_odds[len(x) :] > 0


def vote(x, y, new):
    return (
        sum(model(x, y, new).astype(int) for model in (logistic, support_vector, tree))
        >= 2
    )


def cross_validate(model, x, y) -> float:
    folds = np.random.default_rng(0).permutation(len(y)) % 5
    return np.mean(
        [
            (model(x[folds != n], y[folds != n], x[folds == n]) == y[folds == n]).mean()
            for n in range(5)
        ]
    )

"""Logistic regression and support vector machines, with all trials fitted in shared passes over the data."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame

from tabulith.errors import ConvergenceError
from tabulith.ml.examples import Arrays, Block, Examples, Model, add_up, is_training

# Width of the margin interval over which the hinge loss is smoothed to make it differentiable everywhere.
HINGE_SMOOTHING = 0.1
# Block size of the preconditioner. Term covariance is block-diagonal, so it grows linearly with the number of terms.
TERMS_PER_BLOCK = 512
# Terms are computed in small row batches so that they fit in the CPU cache.
_ROWS_PER_SLICE = 256


class _LbfgsOptimiser:
    """L-BFGS optimiser for one trial. `observe` takes the objective and gradient at `proposal`, then updates it."""

    def __init__(self, inverse_blocks: list[np.ndarray], tolerance: float):
        self.inverse_blocks = inverse_blocks
        self.tolerance = tolerance
        self.weights = self.proposal = np.zeros(sum(map(len, inverse_blocks)))
        self.objective, self.gradient = np.inf, None
        self.history = deque(maxlen=10)
        self.converged = False

    def observe(self, objective: float, gradient: np.ndarray) -> None:
        self.converged = abs(self.objective - objective) <= self.tolerance * max(
            objective, 1.0
        )
        if not objective < self.objective:
            self.proposal = self.weights + (self.proposal - self.weights) / 3
            return
        if self.gradient is not None:
            step = self.proposal - self.weights
            grad_diff = gradient - self.gradient
            if step @ grad_diff > 1e-10:
                self.history.append((step, grad_diff))
        self.weights, self.objective, self.gradient = self.proposal, objective, gradient
        self.proposal = self.weights - self._newton_step(gradient, list(self.history))

    def _newton_step(self, gradient: np.ndarray, history: list) -> np.ndarray:
        if not history:
            grad_blocks = np.split(
                gradient,
                np.cumsum([len(inverse) for inverse in self.inverse_blocks])[:-1],
            )
            return np.concatenate(
                [
                    inverse @ grad
                    for inverse, grad in zip(self.inverse_blocks, grad_blocks)
                ]
            )
        *older_history, (step, grad_diff) = history
        alpha = step @ gradient / (step @ grad_diff)
        direction = self._newton_step(gradient - alpha * grad_diff, older_history)
        return direction + step * (alpha - grad_diff @ direction / (step @ grad_diff))


@dataclass(frozen=True)
class LinearLearner:
    """Linear classifier that minimises `c * sum(loss) + ||weights||^2 / 2` on standardised features.

    `c=None` disables regularisation. With `quadratic`, the terms are all pairwise feature products, weighted to match
    a support vector machine with the kernel `(dot(x, y) / num_features)^2`. Fitting raises ConvergenceError if it has
    not converged after `max_passes`.
    """

    loss: Literal["logistic", "hinge"]
    c: float | None = 1.0
    quadratic: bool = False
    standardise: bool = True
    max_passes: int = 500
    tolerance: float = 1e-5
    terms_per_block: int = TERMS_PER_BLOCK

    def _factors(self, num_features: int) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.triu_indices(num_features)
            if self.quadratic
            else (np.arange(num_features), np.arange(num_features))
        )

    def _terms(
        self, block: Block, arrays: Arrays
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each row slice of the block with its design matrix, whose last column is 1 for the intercept."""
        left_idx, right_idx = self._factors(len(arrays["mean"]))
        for start in range(0, len(block["y"]), _ROWS_PER_SLICE):
            rows = slice(start, start + _ROWS_PER_SLICE)
            x = np.ascontiguousarray(
                ((block["x"][rows] - arrays["mean"]) / arrays["deviation"]).T
            )
            terms = x[np.append(left_idx, 0)]
            if self.quadratic:
                terms[:-1] *= x[right_idx]
            terms[-1] = 1
            yield rows, terms.T

    def _curvature(self, block: Block, arrays: Arrays) -> np.ndarray:
        """Return the diagonal blocks of the terms' Gram matrix, stacked with one row per term."""

        def compute_gram_blocks(terms: np.ndarray) -> np.ndarray:
            chunks = np.hsplit(
                terms, range(self.terms_per_block, terms.shape[1], self.terms_per_block)
            )
            width = chunks[0].shape[1]
            return np.vstack(
                [
                    np.pad(chunk.T @ chunk, [(0, 0), (0, width - chunk.shape[1])])
                    for chunk in chunks
                ]
            )

        return sum(
            compute_gram_blocks(terms) for _, terms in self._terms(block, arrays)
        )

    def _loss_and_gradient(self, block: Block, arrays: Arrays) -> np.ndarray:
        """Return one column per trial, with the loss in the first row and the gradient in the remaining rows."""
        train_mask = is_training(block, arrays)
        total = 0.0
        for rows, terms in self._terms(block, arrays):
            sign = 2.0 * block["y"][rows, None] - 1
            margin = sign * (terms @ arrays["weights"])
            if self.loss == "logistic":
                loss = np.logaddexp(0, -margin)
                slope = -np.expm1(-loss)
            else:
                slack = 1 + HINGE_SMOOTHING / 2 - margin
                slope = np.clip(slack / HINGE_SMOOTHING, 0, 1)
                loss = slope * (slack - slope * HINGE_SMOOTHING / 2)
            total += np.vstack(
                [
                    (loss * train_mask[rows]).sum(axis=0),
                    terms.T @ (-sign * slope * train_mask[rows]),
                ]
            )
        return total

    def _scaling(self, examples: Examples) -> Arrays:
        if not self.standardise:
            return {
                "mean": np.zeros(examples.width),
                "deviation": np.ones(examples.width),
            }
        sums = add_up(
            examples.blocks,
            lambda block, _: np.array([block["x"].sum(0), (block["x"] ** 2).sum(0)]),
            None,
        )
        mean, mean_square = sums / examples.count
        variance = mean_square - mean**2
        return {
            "mean": mean,
            "deviation": np.sqrt(
                np.where(variance > 1e-12 * mean_square, variance, 1.0)
            ),
        }

    def _penalties(self, feature_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the terms a trial uses and the L2 penalty coefficient of each selected term."""
        i, j = self._factors(len(feature_mask))
        term_mask = np.append(feature_mask[i] & feature_mask[j], True)
        kernel_scale = (
            feature_mask.sum() ** 2 / np.where(i == j, 1, 2)
            if self.quadratic
            else np.ones(len(i))
        )
        return term_mask, np.append(kernel_scale / (self.c or np.inf), 0.0)[term_mask]

    def fit(self, examples: Examples, trials: Arrays) -> Model:
        arrays = {**trials, **self._scaling(examples)}
        # The second derivative of the logistic loss is at most 1/4; that of the hinge loss averages about the same.
        hessian = add_up(examples.blocks, self._curvature, arrays) / 4
        penalties = [
            self._penalties(feature_mask) for feature_mask in trials["columns"]
        ]
        _, first_trials, feature_set_ids = np.unique(
            trials["columns"], axis=0, return_index=True, return_inverse=True
        )
        inverses = [
            _invert_hessian_blocks(hessian, *penalties[trial]) for trial in first_trials
        ]
        optimisers = [
            _LbfgsOptimiser(inverses[set_id], self.tolerance)
            for set_id in feature_set_ids
        ]

        weights = np.zeros((len(hessian), len(optimisers)))
        for _ in range(self.max_passes):
            active_trials = [
                trial
                for trial, optimiser in enumerate(optimisers)
                if not optimiser.converged
            ]
            if not active_trials:
                break
            for trial in active_trials:
                weights[penalties[trial][0], trial] = optimisers[trial].proposal
            params = {
                **arrays,
                "weights": weights[:, active_trials],
                "held_out": trials["held_out"][active_trials],
            }
            for trial, totals in zip(
                active_trials,
                add_up(examples.blocks, self._loss_and_gradient, params).T,
            ):
                (term_mask, penalty), optimiser = penalties[trial], optimisers[trial]
                l2_grad = penalty * optimiser.proposal
                optimiser.observe(
                    totals[0] + l2_grad @ optimiser.proposal / 2,
                    totals[1:][term_mask] + l2_grad,
                )
                weights[term_mask, trial] = optimiser.weights
        if num_unconverged := sum(not optimiser.converged for optimiser in optimisers):
            raise ConvergenceError(
                f"{num_unconverged} of {len(optimisers)} fits of {self} have not converged."
            )
        return Model({**arrays, "weights": weights})

    def predict(
        self, model: Model, examples: Examples, held_out_only: bool = True
    ) -> DataFrame:
        def compute_margins(block: Block, arrays: Arrays) -> np.ndarray:
            return np.vstack(
                [terms @ arrays["weights"] for _, terms in self._terms(block, arrays)]
            )

        return examples.predictions(compute_margins, model.arrays, held_out_only)


def _invert_hessian_blocks(
    hessian: np.ndarray, term_mask: np.ndarray, penalty: np.ndarray
) -> list[np.ndarray]:
    """Invert each Hessian block over one trial's terms. Damping keeps collinear terms from making a block singular."""
    damping = np.full(len(term_mask), 1e-8 * hessian.max())
    block_size = hessian.shape[1]
    inverses = []
    damping[term_mask] += penalty
    for start in range(0, len(term_mask), block_size):
        local_idx = np.flatnonzero(term_mask[start : start + block_size])
        block = hessian[np.ix_(start + local_idx, local_idx)] + np.diag(
            damping[start + local_idx]
        )
        # Avoid np.linalg.inv: some OpenBLAS builds deadlock once the process has forked, which PySpark does.
        inverses.append(np.linalg.pinv(block, hermitian=True))
    return inverses

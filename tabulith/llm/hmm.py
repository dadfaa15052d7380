"""A hidden Markov model over integer symbols, trained by Baum-Welch across the partitions of a DataFrame."""

import functools
import itertools
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulith.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tabulith.llm.batches import prepare_session

log = logging.getLogger(__name__)

SYMBOL_DTYPE = np.dtype("<u2")
# Memory budget for the forward pass, which stores one double per state and symbol in a chunk batch.
FORWARD_BYTES = 16 << 20
LONGEST_UNCUT = 2048
CHUNK = 256
# Additive smoothing for the expected counts, so that no sequence has zero probability.
PSEUDO_COUNT = 0.01
# Probabilities are rescaled before their sum can fall below this, leaving a wide margin against underflow.
UNDERFLOW_THRESHOLD = 1e-200


class ChunkBatch(NamedTuple):
    """A batch of sequence chunks processed in lockstep.

    `symbols` is in time-major order, and `steps` holds the offsets of the time steps. For each chunk, `sequences` holds
    its sequence index, `ends` the position of its last symbol, `past` the state distribution just before it, and
    `future` the scaled backward vector at its end.
    """

    symbols: np.ndarray
    steps: list[int]
    sequences: np.ndarray
    ends: np.ndarray
    past: np.ndarray
    future: np.ndarray


class ForwardResult(NamedTuple):
    """Scaled forward vectors per symbol, scaling divisors per rescaled step, and log10 likelihoods per chunk."""

    vectors: np.ndarray
    scales: dict[int, np.ndarray]
    log10_likelihoods: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities `start[state]`, `transition[state, next state]` and `emission[symbol, state]`.

    Methods take a batch of non-empty sequences and vectorise each time step across the batch.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Build a model from counts with one column per state: a start row, transition rows, then emission rows."""
        start, transition, emission = np.split(
            counts + PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(1, keepdims=True),
            emission / emission.sum(0),
        )

    @classmethod
    def first_guess(
        cls, symbol_counts: np.ndarray, states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise a model that favours self-transitions, with randomly perturbed symbol frequencies per state."""
        noise = np.random.default_rng(seed).lognormal(size=(len(symbol_counts), states))
        transitions = 1 + 8 * states * np.eye(states)
        return cls.from_counts(
            np.vstack([np.ones(states), transitions, symbol_counts[:, None] * noise])
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood, marginalised over all state paths."""
        return row_sums(self._log10_peaks[symbols], offsets) + sum(
            np.bincount(
                batch.sequences,
                self._forward(batch).log10_likelihoods,
                len(offsets) - 1,
            )
            for batch in self._lanes(symbols, offsets)
        )

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the expected counts, in the layout `from_counts` takes, and the total log10 likelihood."""
        counts, log_likelihoods = zip(*map(self._count, self._lanes(symbols, offsets)))
        return sum(counts), sum(log_likelihoods) + self._log10_peaks[symbols].sum()

    @functools.cached_property
    def _moves(self) -> np.ndarray:
        """The transition matrix, with the start probabilities prepended as a virtual initial state."""
        return np.vstack([self.start, self.transition])

    @functools.cached_property
    def _log10_peaks(self) -> np.ndarray:
        return np.log10(self.emission.max(axis=1))

    @functools.cached_property
    def _relative_emission(self) -> np.ndarray:
        """Emissions divided by each symbol's maximum. The maxima are common to all paths and reapplied at the end."""
        return self.emission / self.emission.max(axis=1, keepdims=True)

    @functools.cached_property
    def _steps_per_scaling(self) -> int:
        """The rescaling interval. With relative emissions, each step multiplies the sum by at least `_moves.min()`."""
        return int(
            np.log(UNDERFLOW_THRESHOLD)
            / np.log(self._moves.min().clip(UNDERFLOW_THRESHOLD, 0.5))
        )

    def _forward(self, batch: ChunkBatch) -> ForwardResult:
        """Run the forward pass on relative emissions, periodically rescaling to a sum of 1 to avoid underflow."""
        vectors = self._relative_emission.take(batch.symbols, axis=0)
        predicted = batch.past @ self._moves
        scales = {}
        log10_scales = np.zeros(len(batch.past))
        for step, (low, high) in enumerate(itertools.pairwise(batch.steps)):
            current = vectors[low:high]
            current *= predicted[: high - low]
            if step % self._steps_per_scaling == 0:
                scales[step] = current.sum(axis=1, keepdims=True)
                current /= scales[step]
                log10_scales[: high - low] += np.log10(scales[step][:, 0])
            predicted = current.dot(self.transition)
        return ForwardResult(
            vectors, scales, log10_scales + np.log10(vectors[batch.ends].sum(axis=1))
        )

    def _count(self, batch: ChunkBatch) -> tuple[np.ndarray, float]:
        """Run forward-backward on a batch to compute state posteriors and accumulate expected counts."""
        alpha, scales, log_likelihoods = self._forward(batch)
        beta = batch.future / alpha[batch.ends].sum(axis=1, keepdims=True)
        posteriors = np.empty(alpha.shape[::-1])
        weights = np.zeros_like(self._moves)
        transition_t = self.transition.T.copy()
        for step, (low, high) in reversed(
            list(enumerate(itertools.pairwise(batch.steps)))
        ):
            current_beta = beta[: high - low]
            posteriors[:, low:high] = (alpha[low:high] * current_beta).T
            weighted_beta = self._relative_emission.take(
                batch.symbols[low:high], axis=0
            )
            weighted_beta *= current_beta
            if step in scales:
                weighted_beta /= scales[step]
            if step:
                weights[1:] += alpha[batch.steps[step - 1] :][: high - low].T.dot(
                    weighted_beta
                )
                weighted_beta.dot(transition_t, out=current_beta)
            else:
                weights += batch.past.T.dot(weighted_beta)
        emissions = np.column_stack(
            [
                np.bincount(batch.symbols, probs, len(self.emission))
                for probs in posteriors
            ]
        )
        return np.vstack([weights * self._moves, emissions]), log_likelihoods.sum()

    def _lanes(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[ChunkBatch]:
        """Split long sequences into chunks and group all chunks into batches of bounded size.

        Chunking is exact: each chunk is reduced to a transfer matrix, and the forward and backward vectors are
        propagated through these matrices. Long sequences therefore need no more steps or larger arrays than short ones.
        """
        lengths = np.diff(offsets)
        chunk_counts = np.where(lengths > LONGEST_UNCUT, -(-lengths // CHUNK), 1)
        seq_idx = offsets_to_row_indices(sizes_to_offsets(chunk_counts))
        chunk_offsets = np.append(
            offsets[seq_idx] + CHUNK * concat_ranges(0, chunk_counts), offsets[-1]
        )
        alpha = np.zeros((len(seq_idx), 1 + len(self.start)))
        beta = np.ones((len(seq_idx), len(self.start)))
        alpha[sizes_to_offsets(chunk_counts)[:-1], 0] = 1

        split_chunks = np.flatnonzero(chunk_counts[seq_idx] > 1)
        matrices = dict(
            zip(*self._chunk_matrices(symbols, chunk_offsets, split_chunks))
        )
        transitions = self._moves
        continuation_chunks = np.flatnonzero(np.diff(seq_idx) == 0) + 1
        for chunk in continuation_chunks:
            forward = alpha[chunk - 1] @ transitions @ matrices[chunk - 1]
            alpha[chunk, 1:] = forward / forward.sum()
        for chunk in continuation_chunks[::-1]:
            backward = self.transition @ (matrices[chunk] @ beta[chunk])
            beta[chunk - 1] = backward / (alpha[chunk, 1:] @ backward)

        order = np.argsort(np.diff(chunk_offsets), kind="stable")
        group_ids = (
            np.cumsum(np.diff(chunk_offsets)[order])
            * 8
            * len(self.start)
            // FORWARD_BYTES
        )
        for group in np.split(order, np.flatnonzero(np.diff(group_ids)) + 1):
            group, positions, steps = _to_time_major(chunk_offsets, group)
            ends = np.take(steps, np.diff(chunk_offsets)[group] - 1) + np.arange(
                len(group)
            )
            yield ChunkBatch(
                symbols[positions].astype(np.intp),
                steps,
                seq_idx[group],
                ends,
                alpha[group],
                beta[group],
            )

    def _chunk_matrices(
        self, symbols: np.ndarray, chunk_offsets: np.ndarray, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `wanted` chunks, reordered, and their first-to-last-state transfer matrices, up to a factor."""
        wanted, positions, steps = _to_time_major(chunk_offsets, wanted)
        # Use the first state as the outer axis so each step's emissions multiply one contiguous block per state.
        matrices = np.repeat(np.eye(len(self.start))[:, None], len(wanted), axis=1)
        for step, (low, high) in enumerate(itertools.pairwise(steps)):
            current = matrices[:, : high - low]
            emissions = self._relative_emission.take(
                symbols[positions[low:high]], axis=0
            )
            np.multiply(
                current @ self.transition if step else current, emissions, out=current
            )
            if step % self._steps_per_scaling == 0:
                current /= current.sum(axis=0).sum(axis=1, keepdims=True)
        return wanted, matrices.swapaxes(0, 1)


def _to_time_major(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Compute a time-major ordering of the values in `rows`, with rows sorted by descending length.

    Returns the sorted rows, each value's position in the flat array, and the offsets of the time steps.
    """
    lengths = offsets[rows + 1] - offsets[rows]
    rows, num_active = (
        rows[np.argsort(-lengths, kind="stable")],
        len(rows) - np.cumsum(np.bincount(lengths))[:-1],
    )
    steps = sizes_to_offsets(num_active)
    return (
        rows,
        offsets[rows][concat_ranges(0, num_active)] + offsets_to_row_indices(steps),
        steps.tolist(),
    )


def baum_welch_step(
    sequences: DataFrame, model: HiddenMarkovModel
) -> tuple[HiddenMarkovModel, float]:
    """Run one Baum-Welch iteration over the binary `symbols` column.

    Returns the updated model and the log10 likelihood under the input model. Expected counts are summed per partition
    and then aggregated by matrix row, so only one model-sized table is collected to the driver.
    """
    prepare_session(sequences.sparkSession)
    model_bc = sequences.sparkSession.sparkContext.broadcast(model)
    state_cols = [f"state_{state}" for state in range(len(model.start))]
    shape = (1 + len(state_cols) + len(model.emission), len(state_cols))

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        log_lik = np.zeros(shape[0])
        for batch in batches:
            data, offsets = from_binary(batch["symbols"])
            batch_counts, batch_log_lik = model_bc.value.expected_counts(
                data.view(SYMBOL_DTYPE), offsets // SYMBOL_DTYPE.itemsize
            )
            counts += batch_counts
            log_lik[0] += batch_log_lik
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {
                "row": rows,
                "likelihood": log_lik[rows],
                **dict(zip(state_cols, counts[rows].T)),
            }
        )

    schema = ", ".join(
        ["row long", *(f"{name} double" for name in ("likelihood", *state_cols))]
    )
    partial = sequences.select("symbols").mapInArrow(sum_expected_counts, schema)
    summed = (
        partial.groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in ("likelihood", *state_cols)])
        .toArrow()
    )
    model_bc.destroy()
    totals = np.zeros(shape)
    totals[summed["row"].to_numpy()] = np.column_stack(
        [summed[name].to_numpy() for name in state_cols]
    )
    return HiddenMarkovModel.from_counts(totals), float(
        summed["likelihood"].to_numpy().sum()
    )


def baum_welch(
    sequences: DataFrame, model: HiddenMarkovModel, iterations: int
) -> HiddenMarkovModel:
    for iteration in range(iterations):
        model, log_likelihood = baum_welch_step(sequences, model)
        log.info(
            "Baum-Welch pass %d began at a log10 likelihood of %.1f",
            iteration + 1,
            log_likelihood,
        )
    return model

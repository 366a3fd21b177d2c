"""A hidden Markov model over symbol sequences, vectorized across sequences.

Sequences are given as a flat array of symbols plus boundary offsets; none may be empty. All
recursions are scaled as in Rabiner, "A Tutorial on Hidden Markov Models" (1989).

A million-word sequence would stall the rest of its batch, so long sequences are split into blocks.
Each block's transfer matrix gives the exact state distributions at its boundaries, after which the
blocks can be processed independently with no approximation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickplay.llm.texts import lengths_to_offsets, offsets_to_run_ids

BLOCK_SYMBOLS = 2048
SYMBOLS_AT_ONCE = 600_000
# Small enough that a product of smoothed probabilities cannot underflow between rescalings.
_STEPS_PER_SCALING = 6
_TINY = np.finfo(float).tiny
# Pseudocount for additive smoothing, so that no sequence has zero probability.
PRIOR_USES = 1.0


class ExpectedCounts(NamedTuple):
    """Expected counts for each parameter, and the natural log likelihood of the sequences."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray
    log_likelihood: np.ndarray


class _SequenceBlocks(NamedTuple):
    """Sequence segments, sorted by descending length. Matrices have one column per block."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    # Distributions of the state before the block (zeros if none) and of its first state,
    # conditioned on all preceding symbols.
    previous: np.ndarray
    prior: np.ndarray
    # Backward variable: proportional to the probability of all later symbols, given the last state.
    future: np.ndarray


class Hmm(NamedTuple):
    """HMM probabilities, indexed by [state], [state, next state] and [state, symbol]."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def lasting(cls, emission: np.ndarray) -> "Hmm":
        """Create an initial model with uniform start probabilities and sticky transitions."""
        num_states = len(emission)
        return cls(
            np.full(num_states, 1 / num_states),
            0.9 * np.eye(num_states) + 0.1 / num_states,
            emission,
        )

    @classmethod
    def fitted(cls, counts: ExpectedCounts, emission: np.ndarray) -> "Hmm":
        """Run the M-step for initial and transition probabilities; `emission` is already fitted."""
        return cls(
            _normalize(counts.initial + PRIOR_USES),
            _normalize(counts.transition + PRIOR_USES),
            emission,
        )

    def by_symbol(self) -> "Hmm":
        """Return the model with a column-major emission matrix, for fast lookup by symbol."""
        return self._replace(emission=np.asfortranarray(self.emission))

    def no_counts(self) -> ExpectedCounts:
        return ExpectedCounts(*map(np.zeros_like, self), np.zeros(1))

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log likelihood of each sequence, marginalized over state paths."""
        model = self.by_symbol()
        totals = np.zeros(len(offsets) - 1)
        # Forward variables are not stored, so batches can be larger than in training.
        for blocks in model._blocks(symbols, offsets, 2 * SYMBOLS_AT_ONCE):
            log_probs = np.zeros(len(blocks.start))
            for observed, _, scale in model._forward(symbols, blocks):
                if len(scale):
                    log_probs[len(observed) - len(scale) : len(observed)] += np.log(
                        scale
                    )
            np.add.at(totals, blocks.sequence, log_probs)
        return totals

    def add_counts(
        self, counts: ExpectedCounts, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run the E-step (forward-backward) and add the expected counts to `counts` in place."""
        model = self.by_symbol()
        emission_counts = np.asfortranarray(counts.emission)
        for blocks in model._blocks(symbols, offsets, SYMBOLS_AT_ONCE):
            model._add_block_counts(
                counts._replace(emission=emission_counts), symbols, blocks
            )
        if emission_counts is not counts.emission:
            counts.emission[:] = emission_counts

    def _add_block_counts(
        self, counts: ExpectedCounts, symbols: np.ndarray, blocks: _SequenceBlocks
    ) -> None:
        """Add the expected counts of a batch of blocks to `counts`.

        Only the forward variables are stored; the backward pass converts them to posteriors.
        """
        num_states = len(self.initial)
        emission_counts = counts.emission.T.reshape(-1)
        state_ids = np.arange(num_states)[:, None]
        steps = list(self._forward(symbols, blocks))
        counts.log_likelihood[:] += np.log(
            np.concatenate([scale for *_, scale in steps])
        ).sum()

        transition_weights = np.zeros_like(self.transition)
        posterior = np.empty((num_states, 0))
        for observed, alpha, _ in reversed(steps):
            num_continuing = posterior.shape[1]
            continuing = alpha[:, :num_continuing]
            ending = alpha[:, num_continuing:]
            ratio = _posterior_ratio(posterior, self.transition.T @ continuing)
            transition_weights += continuing @ ratio.T
            continuing *= self.transition @ ratio
            if ending.size:
                ending *= blocks.future[:, num_continuing : len(observed)]
                ending /= ending.sum(axis=0)
            posterior = alpha
            np.add.at(
                emission_counts,
                (observed * num_states + state_ids).ravel(),
                posterior.ravel(),
            )
        transition_weights += (
            blocks.previous @ _posterior_ratio(posterior, blocks.prior.copy()).T
        )

        counts.initial[:] += posterior[:, ~blocks.previous.any(axis=0)].sum(axis=1)
        counts.transition[:] += transition_weights * self.transition

    def _emitting(self, symbols: np.ndarray) -> np.ndarray:
        """Return a new matrix of emission probabilities, with one column per entry in `symbols`."""
        return np.ascontiguousarray(self.emission.T.take(symbols, axis=0).T)

    def _forward(
        self, symbols: np.ndarray, blocks: _SequenceBlocks
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's symbols, forward variables and scale factors for the trailing columns.

        A column is rescaled every `_STEPS_PER_SCALING` steps and at its final step.
        """
        predicted = blocks.prior
        active_counts = _count_active_blocks(blocks.length)
        no_scale = np.empty(0)
        for step, (num_active, num_continuing) in enumerate(
            zip(active_counts, [*active_counts[1:], 0])
        ):
            observed = symbols[step:].take(blocks.start[:num_active]).astype(np.intp)
            alpha = self._emitting(observed)
            alpha *= predicted[:, :num_active]
            first_scaled = num_continuing if step % _STEPS_PER_SCALING else 0
            scale = no_scale
            if first_scaled < num_active:
                scaled = alpha[:, first_scaled:]
                scale = scaled.sum(axis=0)
                scaled *= 1 / scale
            predicted = self.transition.T @ alpha
            yield observed, alpha, scale

    def _blocks(
        self, symbols: np.ndarray, offsets: np.ndarray, symbols_per_batch: int
    ) -> Iterator[_SequenceBlocks]:
        """Split the sequences into independent blocks and yield batches of similar length."""
        block_offsets = lengths_to_offsets(-(-np.diff(offsets) // BLOCK_SYMBOLS))
        sequence_ids = offsets_to_run_ids(block_offsets)
        index_in_sequence = np.arange(len(sequence_ids)) - block_offsets[sequence_ids]
        start = offsets[sequence_ids] + index_in_sequence * BLOCK_SYMBOLS
        length = np.minimum(offsets[sequence_ids + 1] - start, BLOCK_SYMBOLS)
        order = np.argsort(-length, kind="stable")

        split_blocks = order[np.diff(block_offsets)[sequence_ids[order]] > 1]
        transfers = dict(
            zip(
                split_blocks.tolist(),
                self._transfers(symbols, start[split_blocks], length[split_blocks]),
            )
        )
        prior = np.tile(self.initial, (len(start), 1))
        previous = np.zeros_like(prior)
        beta = np.ones_like(prior)
        non_final_blocks = np.flatnonzero(
            sequence_ids[1:] == sequence_ids[:-1]
        ).tolist()
        for block in non_final_blocks:
            previous[block + 1] = _normalize(prior[block] @ transfers[block])
            prior[block + 1] = previous[block + 1] @ self.transition
        for block in reversed(non_final_blocks):
            beta[block] = _normalize(
                self.transition @ transfers[block + 1] @ beta[block + 1]
            )

        batch_ids = lengths_to_offsets(length[order])[:-1] // symbols_per_batch
        for indices in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
            boundaries = (previous[indices].T, prior[indices].T, beta[indices].T)
            yield _SequenceBlocks(
                sequence_ids[indices], start[indices], length[indices], *boundaries
            )

    def _transfers(
        self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Return each block's likelihood by [first state, last state], up to a constant factor."""
        num_states = len(self.initial)
        transfers = np.empty((num_states, num_states, len(start)))
        active_counts = _count_active_blocks(length)
        path_probs = np.eye(num_states)[:, :, None]
        for step, (num_active, num_continuing) in enumerate(
            zip(active_counts, [*active_counts[1:], 0])
        ):
            emission = self._emitting(symbols[start[:num_active] + step])
            path_probs = path_probs[:, :, :num_active]
            if step % _STEPS_PER_SCALING == 0:
                emission /= path_probs[:, 0].sum(axis=0)
            path_probs = path_probs * emission[:, None]
            transfers[:, :, num_continuing:num_active] = path_probs[
                :, :, num_continuing:
            ]
            path_probs = (
                self.transition.T @ path_probs.reshape(num_states, -1)
            ).reshape(path_probs.shape)
        return transfers.T


def _posterior_ratio(posterior: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Return the ratio of posterior to predicted state probabilities, overwriting `predicted`."""
    predicted += _TINY
    return np.divide(posterior, predicted, out=predicted)


def _count_active_blocks(lengths: np.ndarray) -> list[int]:
    """Return the number of blocks still active at each step, given lengths in descending order."""
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)

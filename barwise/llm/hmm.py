"""Discrete hidden Markov model with a scaled forward algorithm and Baum-Welch expected counts.

Sequences are batched so that each time step is a single matrix product. The notation follows
Rabiner, "A Tutorial on Hidden Markov Models" (1989).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from barwise.llm.ragged import Ragged, bounded_slices, lengths_to_offsets

# Batch sizes in tokens: state probabilities held in memory at once, and those that fit CPU cache.
TOKENS_PER_BATCH = 2**21
_TOKENS_IN_CACHE = 2**13

# Pseudocounts that smooth emissions toward the corpus frequencies and allow every transition,
# so that no sequence has zero probability.
_EMISSION_PRIOR = 2000.0
_TRANSITION_PRIOR = 0.1
_INITIAL_STAY = 0.9


@dataclass(frozen=True)
class Hmm:
    """Probabilities or expected counts, by state, (state, next state) and (symbol, state)."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int) -> "Hmm":
        """Initialise states in pairs, each with its own perturbation of the symbol frequencies.

        Transitions favour staying within a pair, so it can specialise in a language or topic. Its
        two states tend to alternate, so they can learn dependencies between adjacent symbols.
        """
        rng = np.random.default_rng(0)
        pair_ids = np.arange(n_states) // 2
        shape = len(frequencies), n_states
        noise = rng.exponential(size=shape)[:, pair_ids] * rng.uniform(0.3, 1, shape)
        emissions = frequencies[:, None] * noise / noise.sum(axis=1, keepdims=True)
        within_pair = (pair_ids[:, None] == pair_ids) - 0.7 * np.eye(n_states)
        within_pair /= within_pair.sum(axis=1, keepdims=True)
        transitions = _INITIAL_STAY * within_pair + (1 - _INITIAL_STAY) / n_states
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray, n_states: int
    ) -> "Hmm":
        """Estimate a smoothed model from summed ``expected_counts`` (the M-step)."""
        table = counts.reshape(-1, n_states)
        state_probs = table[: 1 + n_states] + _TRANSITION_PRIOR
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emissions = table[1 + n_states :] + _EMISSION_PRIOR * frequencies[:, None]
        return cls(state_probs[0], state_probs[1:], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        steps, positions = _to_time_major(sequences)
        scales = np.empty(len(positions))
        prior = self.start[None]
        ones = np.ones(len(self.start))
        for start, end in pairwise(steps.offsets.tolist()):
            alpha = self.emissions.take(steps.values[start:end], axis=0)
            alpha *= prior[: end - start]
            alpha /= alpha.dot(ones, scales[start:end])[:, None]
            prior = alpha.dot(self.transitions)
        return sequences.holding(np.log10(scales)[positions]).reduce()

    def expected_counts(
        self, sequences: Ragged, tokens_per_batch: int = TOKENS_PER_BATCH
    ) -> np.ndarray:
        """Return the expected start, transition and emission counts as a flat array (the E-step).

        The time axis is split into segments of about ``tokens_per_batch`` tokens. The forward pass
        checkpoints only each segment's initial state probabilities and the backward pass recomputes
        the rest, which bounds memory without affecting the result.
        """
        steps, _ = _to_time_major(sequences)
        transitions, emissions = (
            p.astype(np.float32) for p in (self.transitions, self.emissions)
        )
        segments = [
            steps.part(span) for span in bounded_slices(steps.lengths, tokens_per_batch)
        ]
        checkpoints = [np.tile(self.start.astype(np.float32), (steps.offsets[1], 1))]
        for segment in segments[:-1]:
            alpha, _ = _forward(segment, checkpoints[-1], transitions, emissions)
            checkpoints.append(alpha[segment.offsets[-2] :].dot(transitions))

        beta = np.ones_like(checkpoints[0])
        transitions_t = transitions.T.copy()
        weighted_beta = beta[:0]
        xi_sum = np.zeros(transitions.shape)
        emission_counts = np.zeros(emissions.T.shape)
        for segment, checkpoint in zip(segments[::-1], checkpoints[::-1], strict=True):
            alpha, scales = _forward(segment, checkpoint, transitions, emissions)
            for span in reversed(
                list(bounded_slices(segment.lengths, _TOKENS_IN_CACHE))
            ):
                chunk = segment.part(span)
                token_span = slice(*segment.offsets[[span.start, span.stop]])
                gamma = alpha[token_span]
                scaled_emissions = emissions.take(chunk.values, axis=0)
                scaled_emissions *= 1 / scales[token_span]
                for end, start in pairwise(chunk.offsets[::-1].tolist()):
                    step_gamma = gamma[start:end]
                    step_beta = beta[: end - start]
                    xi_sum += step_gamma[: len(weighted_beta)].T.dot(weighted_beta)
                    step_gamma *= step_beta
                    weighted_beta = scaled_emissions[start:end] * step_beta
                    weighted_beta.dot(transitions_t, step_beta)
                for counts, weights in zip(emission_counts, gamma.T, strict=True):
                    counts += np.bincount(chunk.values, weights, len(counts))
        start_counts = gamma[: len(beta)].sum(axis=0, dtype=float)
        return np.vstack(
            [start_counts, xi_sum * self.transitions, emission_counts.T]
        ).ravel()


def _forward(
    steps: Ragged,
    initial_probs: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass and return each token's state probabilities and scaling factor.

    The loop runs once per token of the longest sequence, so its body is kept minimal.
    """
    alpha = emissions.take(steps.values, axis=0)
    prior = initial_probs.copy()
    scales = np.empty_like(alpha[:, :1])
    ones = np.ones_like(transitions[:, :1])
    for start, end in pairwise(steps.offsets.tolist()):
        step_alpha = alpha[start:end]
        step_prior = prior[: end - start]
        step_alpha *= step_prior
        step_alpha /= step_alpha.dot(ones, scales[start:end])
        step_alpha.dot(transitions, step_prior)
    return alpha, scales


def _to_time_major(sequences: Ragged) -> tuple[Ragged, np.ndarray]:
    """Pack the symbols of active sequences into one row per time step, longest sequence first.

    Also return the packed position of each symbol in ``sequences``.
    """
    lengths = sequences.lengths
    time_steps = sequences.places()
    offsets = lengths_to_offsets(np.bincount(time_steps))
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = offsets[time_steps] + np.repeat(length_ranks, lengths)
    symbols = np.empty(len(positions), np.intp)
    symbols[positions] = sequences.values
    return Ragged(symbols, offsets), positions

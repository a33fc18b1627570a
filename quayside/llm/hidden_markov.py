"""Scaled forward-backward algorithm for hidden Markov models, vectorised across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class HiddenMarkovModel(NamedTuple):
    """Initial, transition and emission probabilities (or expected counts), with one column per state."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood, over all state paths, of each sequence concatenated in ``symbols``."""
        scales = np.ones(len(symbols))
        for positions, _, _, scale in self._forward(symbols, lengths):
            scales[positions] = scale
        return np.bincount(
            np.repeat(np.arange(len(lengths)), lengths), np.log10(scales), len(lengths)
        )

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> "HiddenMarkovModel":
        """Compute the expected initial, transition and emission counts for the sequences (the Baum-Welch E-step)."""
        n_symbols, n_states = self.emissions.shape
        steps = list(self._forward(symbols, lengths))
        transition_weights, observations, posteriors = (
            np.zeros((n_states, n_states)),
            [],
            [],
        )
        weighted_backward = np.zeros((n_states, 0), self.emissions.dtype)
        while steps:
            positions, likelihood, forward, scale = steps.pop()
            n_continuing = weighted_backward.shape[1]
            backward = np.ones_like(forward)
            backward[:, :n_continuing] = self.transitions @ weighted_backward
            transition_weights += forward[:, :n_continuing] @ weighted_backward.T
            weighted_backward = likelihood * backward / scale
            observations.append(symbols[positions])
            posteriors.append(forward * backward)
        observations = np.concatenate(observations).astype(np.intp)
        emissions = [
            np.bincount(observations, weights, n_symbols)
            for weights in np.hstack(posteriors)
        ]
        return HiddenMarkovModel(
            posteriors[-1].sum(axis=1),
            transition_weights * self.transitions,
            np.column_stack(emissions),
        )

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the symbol positions, emission likelihoods, normalised forward values and scale factors per time step.

        Matrices have one row per state and one column per sequence. Sequences are sorted by descending length, so the
        active sequences are always the leading columns.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        transposed_transitions = self.transitions.T.copy()
        predicted = self.initial[:, None]
        for step, n_active in enumerate(active_counts.tolist()):
            positions = starts[:n_active] + step
            likelihood = self.emissions.take(symbols[positions], axis=0).T.copy()
            forward = predicted[:, :n_active] * likelihood
            scale = forward.sum(axis=0)
            forward /= scale
            yield positions, likelihood, forward, scale
            predicted = transposed_transitions @ forward

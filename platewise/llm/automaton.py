"""A weighted automaton with failure arcs, used to evaluate a backoff n-gram model.

See Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models" (2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

# The state for the empty history. It has no failure arc.
ROOT = 0

LANE_LENGTH = 128


class Arcs(NamedTuple):
    """Reading ``labels[i]`` in state ``sources[i]`` transitions to ``targets[i]`` and adds ``weights[i]``."""

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


class BackoffAutomaton:
    """An automaton in which a state with no arc for a label adds its failure weight and retries at its failure target.

    A label with no arc even at the root adds ``unknown_weight`` and ends at the root. Each state represents
    a history of at most ``context_length`` labels.
    """

    def __init__(
        self,
        arcs: Arcs,
        failure_targets: np.ndarray,
        failure_weights: np.ndarray,
        unknown_weight: float,
        context_length: int,
    ):
        self._arcs = arcs
        self._index = pd.Index(arcs.sources << 32 | arcs.labels)
        self._failure_targets = failure_targets
        self._failure_weights = failure_weights.copy()
        self._failure_weights[ROOT] = unknown_weight
        self._memory = context_length

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each of ``states`` in place on its label and return the transition weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_ids = self._index.get_indexer(states[pending] << 32 | labels[pending])
            matched = pending[arc_ids >= 0]
            matched_arc_ids = arc_ids[arc_ids >= 0]
            unmatched = pending[arc_ids < 0]
            weights[matched] += self._arcs.weights[matched_arc_ids]
            states[matched] = self._arcs.targets[matched_arc_ids]
            weights[unmatched] += self._failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] != ROOT]
            states[pending] = self._failure_targets[states[pending]]
        return weights

    def traverse(self, labels: np.ndarray, lead_in: int) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal that starts after the label ``lead_in``.

        The input is split into lanes that advance in lockstep. Each lane recovers its initial state by reading
        the preceding ``context_length`` labels, so the weights match those of a single sequential traversal.
        """
        context_length = self._memory
        padding = -len(labels) % LANE_LENGTH
        padded = np.pad(labels, (context_length, padding), constant_values=lead_in)
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, context_length + LANE_LENGTH
        )[::LANE_LENGTH]
        states = np.full(len(lanes), ROOT)
        weights = np.stack(
            [self.step(states, step_labels) for step_labels in lanes.T.copy()], axis=1
        )
        return weights[:, context_length:].ravel()[: len(labels)]

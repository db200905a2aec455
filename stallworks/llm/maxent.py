"""Numerical core of the language model: a class-factored softmax over hashed context features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stallworks.llm.words import combine_hashes, run_positions

# Hierarchical softmax: predict a token's class, then its subclass, then its slot.
FAN_OUT = 16
DEPTH = 3
SLOTS = FAN_OUT**DEPTH

# Lookback distances for each feature: a bigram, a trigram and two skip-grams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))

TOKENS_PER_STEP = 2048
MAX_LOGIT = 30.0
CACHE_LINE_BYTES = 64

_BOS_SLOT = SLOTS
_SLOTS_BELOW = FAN_OUT ** np.arange(DEPTH - 1, -1, -1)
_FIRST_NODE = (FAN_OUT ** np.arange(DEPTH)[:, None] - 1) // (FAN_OUT - 1)
_DISTANCES = np.arange(max(map(max, CONTEXTS)) + 1)

# A feature's hash is the sum of its class hash and one hash per (distance, slot) pair.
_NODE_HASHES = combine_hashes(np.arange((SLOTS - 1) // (FAN_OUT - 1))).view(np.int64)
_SLOT_HASHES = combine_hashes(_DISTANCES[:, None], np.arange(SLOTS + 1)).view(np.int64)


class FactoredSoftmax(NamedTuple):
    """A tree of classes, each with a softmax over its children initialized to their `prior`.

    Each (context feature, class) pair hashes to one row of `weights`, with one logit per child.
    `squares` holds each row's accumulated squared gradients, for AdaGrad.
    """

    prior: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(cls, slot_mass: np.ndarray, table_bits: int) -> FactoredSoftmax:
        """Create a model that predicts slots in proportion to their mass, regardless of context."""
        levels = [
            slot_mass.reshape(-1, FAN_OUT, n_leaves).sum(axis=2)
            for n_leaves in _SLOTS_BELOW
        ]
        mass = np.concatenate(levels)
        totals = mass.sum(axis=1, keepdims=True)
        prior = (mass / np.where(totals > 0, totals, 1.0)).astype(np.float32)
        n_rows = len(CONTEXTS) << table_bits
        return cls(prior, np.zeros((n_rows, FAN_OUT), np.float32), np.zeros(n_rows))

    def copy(self) -> FactoredSoftmax:
        """Return a copy with weight rows aligned to cache lines, which halves cache misses."""
        buffer = np.empty(self.weights.nbytes + CACHE_LINE_BYTES, np.uint8)
        weights = buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][
            : self.weights.nbytes
        ]
        weights = weights.view(np.float32).reshape(self.weights.shape)
        weights[...] = self.weights
        # A plain copy of an unpickled array would keep `np.add.at` on its slow path.
        return FactoredSoftmax(self.prior, weights, self.squares.astype(np.float64))

    def log10_probabilities(
        self, slots: np.ndarray, text_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the conditional log10 probability of each token's slot in concatenated texts."""
        windows = _windows(slots, text_lengths)
        log_probs = np.empty(len(slots))
        for start in range(0, len(slots), TOKENS_PER_STEP):
            batch = slice(start, start + TOKENS_PER_STEP)
            _, probs, target_indices = self._predict(windows[batch])
            log_probs[batch] = (
                np.log10(probs.take(target_indices)).reshape(DEPTH, -1).sum(axis=0)
            )
        return log_probs

    def learn(
        self,
        slots: np.ndarray,
        text_lengths: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one pass of minibatch AdaGrad over the tokens, in random order."""
        windows = _windows(slots, text_lengths).take(
            rng.permutation(len(slots)), axis=0
        )
        # View the weights as complex numbers to update two columns at a time.
        columns = self.weights.view(np.complex64).T
        for start in range(0, len(slots), TOKENS_PER_STEP):
            rows, gradient, target_indices = self._predict(
                windows[start : start + TOKENS_PER_STEP]
            )
            gradient.ravel()[target_indices] -= 1
            grad_sq = np.einsum("ij,ij->i", gradient, gradient).astype(np.float64)
            column_grads = np.ascontiguousarray(gradient.view(np.complex64).T)
            for feature in rows:
                np.add.at(self.squares, feature, grad_sq)
                step_size = -learning_rate / np.sqrt(
                    1 + self.squares.take(feature).astype(np.float32)
                )
                for column, delta in zip(
                    columns, column_grads * step_size.astype(np.complex64)
                ):
                    np.add.at(column, feature, delta)

    def _predict(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the feature rows, probabilities and flat target index per level and token."""
        slots = np.ascontiguousarray(windows.T, np.int64)
        path = np.stack([slots[0] // n_leaves for n_leaves in _SLOTS_BELOW])
        classes = path // FAN_OUT
        nodes = _FIRST_NODE + classes
        targets = (path - classes * FAN_OUT).ravel()
        class_hashes = _NODE_HASHES.take(nodes)
        table_size = len(self.weights) // len(CONTEXTS)
        rows = []
        for table_index, distances in enumerate(CONTEXTS):
            hashes = class_hashes + sum(
                _SLOT_HASHES[lag].take(slots[lag]) for lag in distances
            )
            rows.append((hashes.ravel() & (table_size - 1)) + table_index * table_size)

        logits = self.weights.take(rows[0], axis=0)
        for feature in rows[1:]:
            logits += self.weights.take(feature, axis=0)
        probs = np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
        probs *= self.prior.take(nodes.ravel(), axis=0)
        probs /= (probs @ np.ones(FAN_OUT, np.float32))[:, None]
        return rows, probs, np.arange(len(targets)) * FAN_OUT + targets


def _windows(slots: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    """Build each token's context window: its own slot, then the preceding slots, nearest first."""
    slots, position = slots.astype(np.uint16), run_positions(text_lengths)
    return np.column_stack(
        [
            np.where(position >= lag, np.roll(slots, lag), _BOS_SLOT)
            for lag in _DISTANCES
        ]
    )

"""A small neural network that predicts a symbol from its left and right context.

The embeddings of the context symbols, indexed by symbol and relative position, are summed into one hidden layer.
The output is a two-level hierarchical softmax (Goodman, 2001): first over ``SYMBOLS_PER_GROUP`` groups, then over
that group's ``SYMBOLS_PER_GROUP`` symbols. It is exactly normalized, at 1/16 the cost of a flat softmax.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

SYMBOLS_PER_GROUP = 32
NUM_SYMBOLS = SYMBOLS_PER_GROUP * SYMBOLS_PER_GROUP
# Pads context windows at text boundaries. It is never a prediction target.
PAD_SYMBOL = NUM_SYMBOLS
CONTEXT_OFFSETS = (-2, -1, 1, 2)
HIDDEN_SIZE = 32
MAX_LOGIT = 40

PARAMETER_SHAPES = {
    "embeddings": (len(CONTEXT_OFFSETS) * (NUM_SYMBOLS + 1), HIDDEN_SIZE),
    "group_weights": (HIDDEN_SIZE, SYMBOLS_PER_GROUP),
    "group_biases": (SYMBOLS_PER_GROUP,),
    "member_weights": (SYMBOLS_PER_GROUP, HIDDEN_SIZE, SYMBOLS_PER_GROUP),
    "member_biases": (SYMBOLS_PER_GROUP, SYMBOLS_PER_GROUP),
}
PARAMETER_ENDS = np.cumsum([np.prod(shape) for shape in PARAMETER_SHAPES.values()])
NUM_PARAMETERS = int(PARAMETER_ENDS[-1])
# Flat indices of consecutive value pairs in the embedding table, one row per embedding.
EMBEDDING_PAIRS = np.arange(PARAMETER_ENDS[0] // 2).reshape(-1, HIDDEN_SIZE // 2)


def build_context_windows(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row per symbol: its context at ``CONTEXT_OFFSETS``, then the symbol. ``offsets`` delimits the texts."""
    pad_width = max(map(abs, CONTEXT_OFFSETS))
    padded = np.insert(
        symbols.astype(np.int16), np.repeat(offsets, pad_width), PAD_SYMBOL
    )
    positions = np.flatnonzero(padded != PAD_SYMBOL)
    return np.column_stack(
        [padded[positions + context_offset] for context_offset in (*CONTEXT_OFFSETS, 0)]
    )


def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clip and exponentiate the logits in place, and return the unnormalized values with their row sums."""
    np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
    return logits, logits @ np.ones(SYMBOLS_PER_GROUP, np.float32)


class WindowNetwork:
    """Context window model whose weights are named views into one flat ``parameters`` array."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        views = (
            view.reshape(shape)
            for view, shape in zip(
                np.split(parameters, PARAMETER_ENDS), PARAMETER_SHAPES.values()
            )
        )
        (
            self.embeddings,
            self.group_weights,
            self.group_biases,
            self.member_weights,
            self.member_biases,
        ) = views

    @classmethod
    def untrained(cls, symbol_counts: np.ndarray, seed: int) -> "WindowNetwork":
        """Initialize a network whose predictions approximate the unigram distribution."""
        network = cls(
            np.random.default_rng(seed)
            .normal(0, 0.05, NUM_PARAMETERS)
            .astype(np.float32)
        )
        counts = symbol_counts.reshape(SYMBOLS_PER_GROUP, SYMBOLS_PER_GROUP).T + 0.5
        network.group_biases[:] = np.log(counts.sum(axis=1) / counts.sum())
        network.member_biases[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def hidden_layer(self, inputs: np.ndarray) -> np.ndarray:
        """Compute each window's hidden activations by summing the embeddings at ``inputs`` and applying ReLU."""
        hidden = self.embeddings.take(inputs[0], axis=0)
        for indices in inputs[1:]:
            hidden += self.embeddings.take(indices, axis=0)
        return np.maximum(hidden, np.zeros_like(hidden), out=hidden)

    def log_probabilities(
        self, windows: np.ndarray, batch_size: int = 1024
    ) -> np.ndarray:
        """Return the natural log-probability of each window's target (last) symbol given its context.

        Within a group, one matrix multiplication per cache-sized batch gives the logits of both softmax levels.
        The exponentiated biases weight the normalizing sums, which avoids adding a bias to every logit.
        """
        if not len(windows):
            return np.empty(0, np.float32)
        order, inputs, _, members, group_offsets = _sort_by_group(windows)
        target_logits = np.empty(len(windows), np.float32)
        normalizers = np.empty((len(windows), 2), np.float32)
        exp_biases = np.zeros((2 * SYMBOLS_PER_GROUP, 2), np.float32)
        member_starts = (
            np.arange(batch_size) * 2 * SYMBOLS_PER_GROUP + SYMBOLS_PER_GROUP
        )
        exp_biases[:SYMBOLS_PER_GROUP, 0] = np.exp(self.group_biases)
        for group, (start, stop) in enumerate(pairwise(group_offsets)):
            weights = np.hstack([self.group_weights, self.member_weights[group]])
            exp_biases[SYMBOLS_PER_GROUP:, 1] = np.exp(self.member_biases[group])
            target_logits[start:stop] = self.group_biases[group] + self.member_biases[
                group
            ].take(members[start:stop])
            for batch_start in range(start, stop, batch_size):
                rows = slice(batch_start, min(batch_start + batch_size, stop))
                logits = self.hidden_layer(inputs[:, rows]) @ weights
                logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
                target_logits[rows] += logits[:, group] + logits.take(
                    member_starts[: len(logits)] + members[rows]
                )
                np.matmul(np.exp(logits, out=logits), exp_biases, out=normalizers[rows])
        log_probs = np.empty_like(target_logits)
        log_probs[order] = target_logits - np.add(*np.log(normalizers).T)
        return log_probs

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over the windows."""
        forward = _ForwardPass(self, windows)
        gradient = WindowNetwork(np.zeros(NUM_PARAMETERS, np.float32))
        for exp_logits, normalizers, targets in forward.softmaxes:
            exp_logits /= normalizers[:, None]
            exp_logits[forward.rows, targets] -= 1
        (group_errors, *_), (member_errors, *_) = forward.softmaxes
        gradient.group_weights[:] = forward.hidden.T @ group_errors
        ones = np.ones(len(windows), np.float32)
        member_hidden_errors = np.empty_like(forward.hidden)
        gradient.group_biases[:] = ones @ group_errors
        for group, rows in forward.groups():
            errors = member_errors[rows]
            forward.hidden[rows].T.dot(errors, out=gradient.member_weights[group])
            ones[rows].dot(errors, out=gradient.member_biases[group])
            errors.dot(self.member_weights[group].T, out=member_hidden_errors[rows])
        hidden_errors = (group_errors @ self.group_weights.T + member_hidden_errors) * (
            forward.hidden > 0
        )
        # View float32 pairs as complex64 so the scatter-add updates two values per index.
        embedding_grads, error_pairs = (
            values.ravel().view(np.complex64)
            for values in (gradient.embeddings, hidden_errors)
        )
        for indices in forward.inputs:
            np.add.at(
                embedding_grads,
                EMBEDDING_PAIRS.take(indices, axis=0).ravel(),
                error_pairs,
            )
        return gradient.parameters

    def train(self, windows: np.ndarray, learning_rate: float, batch_size: int) -> None:
        """Run one epoch of AdaGrad over the windows in input order."""
        squared_grad_sum = np.ones(NUM_PARAMETERS, np.float32)
        scratch = np.empty(NUM_PARAMETERS, np.float32)
        for start in range(0, len(windows), batch_size):
            gradient = self.gradient(windows[start : start + batch_size])
            squared_grad_sum += np.square(gradient, out=scratch)
            gradient *= learning_rate
            self.parameters -= np.divide(
                gradient, np.sqrt(squared_grad_sum, out=scratch), out=scratch
            )


def _sort_by_group(
    windows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Sort windows by target group and return the sort order, embedding indices, groups, members and group offsets."""
    order = np.argsort(
        windows[:, -1].astype(np.uint8) & SYMBOLS_PER_GROUP - 1, kind="stable"
    )
    symbols = windows.take(order, axis=0).T.astype(np.int64, order="C")
    inputs = symbols[:-1]
    groups = symbols[-1] & SYMBOLS_PER_GROUP - 1
    members = symbols[-1] // SYMBOLS_PER_GROUP
    inputs += np.arange(len(CONTEXT_OFFSETS))[:, None] * (NUM_SYMBOLS + 1)
    return (
        order,
        inputs,
        groups,
        members,
        np.searchsorted(groups, np.arange(SYMBOLS_PER_GROUP + 1)).tolist(),
    )


class _ForwardPass:
    """Training forward pass, with windows sorted by group so that each group needs one matrix multiplication."""

    def __init__(self, network: WindowNetwork, windows: np.ndarray):
        _, self.inputs, groups, members, self._group_offsets = _sort_by_group(windows)
        self.rows, self.hidden = np.arange(len(windows)), network.hidden_layer(
            self.inputs
        )

        group_logits = self.hidden @ network.group_weights + network.group_biases
        member_logits = np.empty_like(group_logits)
        for group, rows in self.groups():
            self.hidden[rows].dot(
                network.member_weights[group], out=member_logits[rows]
            )
        member_logits += network.member_biases.take(groups, axis=0)
        self.softmaxes = (*_softmax(group_logits), groups), (
            *_softmax(member_logits),
            members,
        )

    def groups(self) -> Iterator[tuple[int, slice]]:
        """Iterate over each group's index and row slice."""
        return enumerate(slice(*bounds) for bounds in pairwise(self._group_offsets))

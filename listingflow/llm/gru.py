"""A gated recurrent unit (GRU) language model with a class-factored output softmax.

A symbol's probability is its class probability times its probability within the class, so a
prediction costs two small softmaxes instead of one over the whole vocabulary. Symbol ``s`` is member
``s % members`` of class ``s // members``. Symbol 0 marks the end of a document and resets the hidden
state when read as input.

Hidden states have one row per sequence. The reset gate, update gate and candidate state are stacked
along a leading axis, which keeps each contiguous in memory.
"""

from collections.abc import Iterator
from math import prod
from typing import NamedTuple

import numpy as np

from listingflow.llm.arrays import sizes_to_offsets, concat_ranges, runs, slices

END = 0

_SCORED_AT_ONCE = 12_000

# States per batch of logits. Each batch fits in the CPU cache and is consumed before the next.
_LOGITS_AT_ONCE = 500

# Weighted sums of exp(logit) stay within float32 range for logits up to this magnitude.
_SAFE_LOGIT = 70

_HALF = np.array(0.5, np.float32)

# Adam's first and second moment decay rates, and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_GUARD = 1e-4


class ModelShape(NamedTuple):
    """Model dimensions: number of classes, symbols per class, and hidden/embedding size."""

    classes: int = 64
    members: int = 64
    hidden: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.members


class Network:
    """A GRU whose weights are named views of one flat vector. Biases use a trailing input of 1."""

    def __init__(self, shape: ModelShape, flat_weights: np.ndarray | None = None):
        hidden = shape.hidden
        layer_shapes = [
            (shape.symbols, hidden),
            (3, hidden + 1, hidden),
            (3, hidden, hidden),
            (1, hidden + 1, shape.classes),
            (shape.classes, hidden + 1, shape.members),
        ]
        offsets = sizes_to_offsets([prod(layer_shape) for layer_shape in layer_shapes])
        self.shape = shape
        self.flat = (
            np.zeros(offsets[-1], np.float32)
            if flat_weights is None
            else flat_weights.astype(np.float32)
        )
        views = map(np.reshape, np.split(self.flat, offsets[1:-1]), layer_shapes)
        self.embeddings, self.inputs, self.recurrent, self.to_class, self.to_member = (
            views
        )

    @classmethod
    def from_counts(
        cls, shape: ModelShape, counts: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialise an untrained network that predicts the unigram distribution of ``counts``."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.inputs[:, :-1] = rng.normal(
            0, shape.hidden**-0.5, network.recurrent.shape
        )
        network.recurrent[:] = rng.normal(
            0, 0.5 * shape.hidden**-0.5, network.recurrent.shape
        )
        # Spread the update gate biases so that units retain state over different time scales.
        network.inputs[1, -1] = np.linspace(-1, 3, shape.hidden)
        smoothed = counts.reshape(shape.classes, shape.members) + 1e-6
        network.to_class[:, -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        network.to_member[:, -1] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability, given the preceding symbols in its document.

        Documents are batched longest first, and the hidden state carries over between windows.
        """
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        previous = np.roll(symbols, 1)
        log_probs = np.empty(len(symbols), np.float32)
        state = np.zeros((len(lengths), self.shape.hidden), np.float32)
        projections = _add_bias_feature(self.embeddings) @ self.inputs
        for window in slices(sizes_to_offsets(active_counts), _SCORED_AT_ONCE):
            batch_sizes = active_counts[window]
            doc_indices = longest_first[
                concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
            ]
            positions = offsets[doc_indices] + np.repeat(
                np.arange(window.start, window.stop), batch_sizes
            )
            projected_inputs = projections.take(previous[positions], axis=1)
            states = []
            step_offsets = sizes_to_offsets(batch_sizes).tolist()
            for start, end in zip(step_offsets, step_offsets[1:]):
                state = self._step(
                    projected_inputs[:, start:end], state[: end - start]
                )[0]
                states.append(state)
            log_probs[positions] = self._predict(
                np.concatenate(states), symbols[positions]
            )
        return log_probs

    def train(
        self,
        symbols: np.ndarray,
        batch_size: int,
        window: int,
        lr_range: tuple[float, float],
    ):
        """Run one epoch of truncated backpropagation through time over concatenated documents.

        The stream is split into ``batch_size`` parallel sequences. Gradients are truncated at the
        start of each ``window``, but the hidden state carries over. The learning rate is linearly
        interpolated across ``lr_range``.
        """
        num_steps = -(-len(symbols) // batch_size)
        targets = np.resize(symbols, (batch_size, num_steps)).T
        previous = np.resize(np.roll(symbols, 1), (batch_size, num_steps)).T
        state = np.zeros((batch_size, self.shape.hidden), np.float32)
        optimiser = _Adam(self.flat)
        starts = range(0, num_steps, window)
        for start, learning_rate in zip(starts, np.linspace(*lr_range, len(starts))):
            batch = slice(start, start + window)
            grad, state = self.gradient(previous[batch], targets[batch], state)
            optimiser.descend(grad.flat, float(learning_rate))

    def gradient(
        self, previous: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple["Network", np.ndarray]:
        """Return the gradient of the mean loss over a (steps, batch) window, and the final state."""
        grad = Network(self.shape)
        cache = []
        state = state.copy()
        embedded = _add_bias_feature(self.embeddings).take(previous, axis=0)
        states = np.empty((*targets.shape, self.shape.hidden), np.float32)
        for step, indices in enumerate(previous):
            prev_state = state
            ended_rows = np.flatnonzero(indices == END)
            prev_state[ended_rows] = 0
            state, *activations = self._step(embedded[step] @ self.inputs, prev_state)
            cache.append((prev_state, ended_rows, *activations))
            states[step] = state

        d_states = self._output_gradient(
            states.reshape(targets.size, -1), targets.ravel(), grad
        )
        d_states = d_states.reshape(states.shape)
        flat_indices = np.arange(self.embeddings.size).reshape(self.embeddings.shape)
        inputs_t = self.inputs[:, :-1].mT.copy()
        recurrent_t = self.recurrent.mT.copy()
        d_state = np.zeros_like(state)
        d_gates = np.empty((3, *state.shape), np.float32)
        for step in reversed(range(len(cache))):
            prev_state, ended_rows, gates, recurrent_term, candidate = cache.pop()
            d_state += d_states[step]
            d_carry = d_state * gates[1]
            np.multiply(d_state - d_carry, 1 - candidate**2, out=d_gates[2])
            np.multiply(d_state, prev_state - candidate, out=d_gates[1])
            np.multiply(d_gates[2], recurrent_term, out=d_gates[0])
            d_gates[:2] *= gates - gates**2
            grad.inputs += embedded[step].T @ d_gates
            d_embedded = _backprop_gates(d_gates, inputs_t)
            indices = flat_indices.take(previous[step], 0)
            np.add.at(grad.embeddings.ravel(), indices.ravel(), d_embedded.ravel())
            d_gates[2] *= gates[0]
            grad.recurrent += prev_state.T @ d_gates
            d_state = np.add(
                d_carry, _backprop_gates(d_gates, recurrent_t), out=d_carry
            )
            d_state[ended_rows] = 0

        grad.flat *= 1 / targets.size
        return grad, state

    def _step(
        self, projected_inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, reset and update gates, candidate's recurrent term, and candidate."""
        recurrent = state @ self.recurrent
        gates = recurrent[:2]
        recurrent_term = recurrent[2]
        gates += projected_inputs[:2]
        gates *= _HALF
        np.tanh(gates, out=gates)
        gates *= _HALF
        gates += _HALF
        candidate = gates[0] * recurrent_term
        candidate += projected_inputs[2]
        state = state - np.tanh(candidate, out=candidate)
        state *= gates[1]
        state += candidate
        return state, gates, recurrent_term, candidate

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log probability of each state's target."""
        states, classes, members, inverse_order = self._by_class(states, targets)
        log_probs = _Softmax(
            self.to_class, states, np.zeros_like(classes), classes
        ).logs()
        log_probs += _Softmax(self.to_member, states, classes, members).logs()
        return log_probs[inverse_order]

    def _output_gradient(
        self, states: np.ndarray, targets: np.ndarray, grad: "Network"
    ) -> np.ndarray:
        """Return the summed loss's gradient w.r.t. the states; add the output layers' to ``grad``."""
        states, classes, members, inverse_order = self._by_class(states, targets)
        class_softmax = _Softmax(self.to_class, states, np.zeros_like(classes), classes)
        d_states = class_softmax.gradient(grad.to_class)
        d_states += _Softmax(self.to_member, states, classes, members).gradient(
            grad.to_member
        )
        return d_states.take(inverse_order, axis=0)

    def _by_class(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return states sorted by target, their class and member ids, and the inverse permutation."""
        order = np.argsort(targets, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        classes, members = np.divmod(targets[order], self.shape.members)
        return (
            _add_bias_feature(states.take(order, axis=0)),
            classes,
            members,
            inverse_order,
        )


class _Softmax(NamedTuple):
    """A batched softmax where each state has a layer index (``numbers``) and target (``chosen``)."""

    layers: np.ndarray
    states: np.ndarray
    numbers: np.ndarray
    chosen: np.ndarray

    def logs(self) -> np.ndarray:
        """Return the log probabilities of the targets."""
        target_logits, exp_sums = np.empty((2, len(self.states)), np.float32)
        ones = np.ones(self.layers.shape[-1], np.float32)
        for _, batch, logits, target_indices in self._logits():
            target_logits[batch] = logits.take(target_indices)
            np.exp(logits, out=logits).dot(ones, out=exp_sums[batch])
        return target_logits - np.log(exp_sums)

    def gradient(self, d_layers: np.ndarray) -> np.ndarray:
        """Return the summed loss's gradient w.r.t. the states; add the layers' to ``d_layers``.

        Normalisation is applied to the states rather than the exponentiated logits, which have
        several times as many elements.
        """
        layers_t = self.layers[:, :-1].mT.copy()
        ones = np.ones(self.layers.shape[-1], np.float32)
        d_states = np.empty((len(self.states), layers_t.shape[-1]), np.float32)
        for layer_index, batch, logits, target_indices in self._logits():
            exp_logits = np.exp(logits, out=logits)
            exp_sums = exp_logits.dot(ones)
            exp_logits.ravel()[target_indices] -= exp_sums
            np.divide(
                exp_logits @ layers_t[layer_index],
                exp_sums[:, None],
                out=d_states[batch],
            )
            d_layers[layer_index] += (
                self.states[batch] / exp_sums[:, None]
            ).T @ exp_logits
        return d_states

    def _logits(self) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Yield each batch's layer index, slice of states, logits, and flat target indices."""
        rows = np.arange(len(self.states))
        offsets = runs(self.numbers, rows // _LOGITS_AT_ONCE)
        target_indices = (
            rows - np.repeat(offsets[:-1], np.diff(offsets))
        ) * self.layers.shape[-1] + self.chosen
        may_overflow = np.abs(self.layers).sum(axis=1).max() > _SAFE_LOGIT
        batches = map(slice, offsets.tolist(), offsets[1:].tolist())
        for layer_index, batch in zip(self.numbers[offsets[:-1]].tolist(), batches):
            logits = self.states[batch] @ self.layers[layer_index]
            if may_overflow:
                logits -= logits.max(axis=1, keepdims=True)
            yield layer_index, batch, logits, target_indices[batch]


class _Adam:
    """In-place Adam optimiser that tracks decayed sums of the gradients and their squares."""

    def __init__(self, weights: np.ndarray):
        self._weights, self._updates = weights, 0
        self._sum, self._squares = np.zeros((2, len(weights)), np.float32)

    def descend(self, grad: np.ndarray, learning_rate: float) -> None:
        """Apply one update. ``grad`` is used as a scratch buffer and is overwritten."""
        self._updates += 1
        self._sum *= _MEAN_DECAY
        self._sum += grad
        self._squares *= _SQUARE_DECAY
        self._squares += np.square(grad, out=grad)
        self._squares += _GUARD**2
        mean_correction, square_correction = (
            (1 - d**self._updates) / (1 - d) for d in (_MEAN_DECAY, _SQUARE_DECAY)
        )
        step = np.divide(self._sum, np.sqrt(self._squares, out=grad), out=grad)
        step *= learning_rate * square_correction**0.5 / mean_correction
        self._weights -= step


def _add_bias_feature(features: np.ndarray) -> np.ndarray:
    extended = np.empty((*features.shape[:-1], features.shape[-1] + 1), np.float32)
    extended[..., :-1], extended[..., -1] = features, 1
    return extended


def _backprop_gates(d_gates: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the gradients backpropagated through the reset gate, update gate and candidate."""
    d_total, d_update, d_candidate = d_gates @ weights
    d_total += d_update
    d_total += d_candidate
    return d_total

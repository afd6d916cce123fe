"""A GRU language model (Cho et al., 2014) with a class-factored softmax.

Documents are packed into parallel lanes (the batch dimension) and processed one window of time
steps at a time. Each lane's hidden state carries over between windows and resets at document
boundaries; backpropagation is truncated at window boundaries. A token's probability is its class
probability times its probability within that class (Goodman, 2001).
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from watchtally.llm.batches import lengths_to_offsets, concat_ranges

END_TOKEN = 0
WINDOW_SIZE = 32
MAX_LANES = 512
# Target number of optimizer updates per stream. Short streams use fewer lanes to approach it.
MIN_UPDATES = 64


@dataclass(frozen=True)
class ModelLayout:
    """Model dimensions: the hidden size, and class start offsets ending with the vocabulary size."""

    hidden: int
    class_starts: np.ndarray

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """Shapes of the input, recurrent, class and token weights. The last two include a bias."""
        hidden_size = self.hidden
        vocab_size = self.class_starts[-1]
        n_classes = len(self.class_starts) - 1
        return [
            (vocab_size, 3 * hidden_size),
            (3 * hidden_size, hidden_size),
            (n_classes, hidden_size + 1),
            (vocab_size, hidden_size + 1),
        ]

    def views(self, flat: np.ndarray) -> list[np.ndarray]:
        bounds = pairwise(
            lengths_to_offsets([math.prod(shape) for shape in self.shapes])
        )
        return [
            flat[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, self.shapes)
        ]


@dataclass(frozen=True)
class Network:
    """A model layout and its weights, stored as a single flat vector."""

    layout: ModelLayout
    weights: np.ndarray

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, hidden_size: int, seed: int
    ) -> "Network":
        """Initialize an untrained model whose output biases match the unigram frequencies.

        Classes are contiguous token ranges with equal sums of square-root frequency, so frequent
        tokens fall into small classes.
        """
        cum_mass = np.cumsum(np.sqrt(frequencies))
        boundaries = np.searchsorted(
            cum_mass,
            np.linspace(0, cum_mass[-1], math.isqrt(len(cum_mass) // 2) + 1)[:-1],
        )
        layout = ModelLayout(hidden_size, np.unique([0, *boundaries, len(cum_mass)]))
        weights = np.zeros(sum(map(math.prod, layout.shapes)), np.float32)
        w_input, w_recurrent, w_class, w_token = layout.views(weights)
        rng = np.random.default_rng(seed)
        w_input[:] = rng.normal(0, 0.1, w_input.shape)
        w_input[:, :hidden_size] += 1
        w_recurrent[:] = rng.normal(0, 0.3 / math.sqrt(hidden_size), w_recurrent.shape)
        w_class[:, :-1] = rng.normal(0, 0.1, (len(w_class), hidden_size))
        class_totals = np.add.reduceat(frequencies, layout.class_starts[:-1])
        w_class[:, -1] = np.log(class_totals / class_totals.sum())
        w_token[:, -1] = np.log(
            frequencies / np.repeat(class_totals, np.diff(layout.class_starts))
        )
        return cls(layout, weights)

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability. Documents must end with ``END_TOKEN``."""
        lengths = np.diff(offsets)
        n_lanes, n_steps, doc_starts = _pack_sequences(lengths)
        positions = concat_ranges(doc_starts, lengths)
        packed = np.full(n_lanes * n_steps, END_TOKEN, tokens.dtype)
        packed[positions] = tokens
        log_probs = []
        state = np.zeros((self.layout.hidden, n_lanes), self.weights.dtype)
        for inputs, targets in _iter_windows(
            packed.reshape(n_lanes, n_steps), WINDOW_SIZE * MAX_LANES // n_lanes
        ):
            states = self._run(inputs, state)[0]
            state = states[:-1, -1]
            log_probs.append(self._predict(states, targets)[0].reshape(targets.shape))
        return np.add.reduceat(
            np.concatenate(log_probs).T.ravel()[positions], offsets[:-1], dtype=float
        )

    def trained(self, streams: Iterable[np.ndarray], learning_rate: float) -> "Network":
        """Return a copy of the model trained with Adam for one pass over the token streams."""
        network = Network(self.layout, self.weights.copy())
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        n_updates = 0
        for stream in streams:
            n_lanes = min(len(stream) // (WINDOW_SIZE * MIN_UPDATES) + 8, MAX_LANES)
            state = np.zeros((self.layout.hidden, n_lanes), self.weights.dtype)
            for inputs, targets in _iter_windows(
                np.resize(stream, (n_lanes, -(-len(stream) // n_lanes)))
            ):
                grad, state = network.gradient(inputs, targets, state)
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad * grad - second_moment)
                n_updates += 1
                step_size = (
                    learning_rate
                    * math.sqrt(1 - 0.99**n_updates)
                    / (1 - 0.9**n_updates)
                )
                network.weights[:] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
                )
        return network

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple:
        """Return the gradient of one window's mean loss and the final hidden state."""
        hidden_size = self.layout.hidden
        w_recurrent = self.layout.views(self.weights)[1]
        grad = np.zeros_like(self.weights)
        d_w_input, d_w_recurrent, *output_grads = self.layout.views(grad)
        states, cache = self._run(inputs, state)
        d_states = self._predict(states, targets, output_grads)[1].reshape(
            hidden_size, *targets.shape
        )

        d_gates = np.empty((3 * hidden_size, *targets.shape), grad.dtype)
        d_state = 0
        for step in reversed(range(len(targets))):
            prev_state, update_gate, reset_gate, candidate_proj, candidate = cache[step]
            d_state = d_state + d_states[:, step]
            d_candidate = d_state * (1 - update_gate)
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_candidate_proj = d_preactivation * reset_gate
            d_update = d_candidate * update_gate * (prev_state - candidate)
            d_hidden_proj = np.concatenate(
                [
                    d_update,
                    d_candidate_proj * candidate_proj * (1 - reset_gate),
                    d_candidate_proj,
                ]
            )
            d_gates[: 2 * hidden_size, step], d_gates[2 * hidden_size :, step] = (
                d_hidden_proj[: 2 * hidden_size],
                d_preactivation,
            )
            d_w_recurrent += d_hidden_proj @ prev_state.T
            d_state = (d_state * update_gate + w_recurrent.T @ d_hidden_proj) * (
                inputs[step] != END_TOKEN
            )
        token_ids = inputs.ravel().astype(np.intp)
        for gate, values in enumerate(d_gates):
            d_w_input[:, gate] = np.bincount(token_ids, values.ravel(), len(d_w_input))
        return grad / targets.size, states[:-1, -1]

    def _run(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run the forward pass and return the hidden states and each step's cached activations.

        States are indexed by (unit, step, lane), with a final unit of ones for the output bias.
        """
        hidden_size, (w_input, w_recurrent, _, _) = (
            self.layout.hidden,
            self.layout.views(self.weights),
        )
        states = np.ones((hidden_size + 1, *inputs.shape), state.dtype)
        cache = []
        for step, (token_ids, state_mask) in enumerate(
            zip(inputs, (inputs != END_TOKEN).astype(state.dtype))
        ):
            prev_state = state * state_mask
            input_proj = np.ascontiguousarray(w_input.take(token_ids, axis=0).T)
            hidden_proj = w_recurrent @ prev_state
            update_gate, reset_gate = _sigmoid(
                input_proj[: 2 * hidden_size] + hidden_proj[: 2 * hidden_size]
            ).reshape(2, hidden_size, -1)
            candidate = np.tanh(
                input_proj[2 * hidden_size :]
                + reset_gate * hidden_proj[2 * hidden_size :]
            )
            states[:-1, step] = state = candidate + update_gate * (
                prev_state - candidate
            )
            cache.append(
                (
                    prev_state,
                    update_gate,
                    reset_gate,
                    hidden_proj[2 * hidden_size :],
                    candidate,
                )
            )
        return states, cache

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, output_grads: list | None = None
    ) -> tuple:
        """Return the log probabilities of ``targets``.

        If ``output_grads`` is given, fill it in place and also return the hidden state gradients.
        """
        class_starts, (_, _, w_class, w_token) = (
            self.layout.class_starts,
            self.layout.views(self.weights),
        )
        token_to_class = np.repeat(
            np.arange(len(w_class), dtype=np.uint8), np.diff(class_starts)
        )
        order = np.argsort(token_to_class[targets.ravel()], kind="stable")
        states = states.reshape(len(states), -1).take(order, axis=1)
        targets = targets.ravel()[order]
        bounds = np.searchsorted(
            token_to_class[targets], np.arange(len(class_starts))
        ).tolist()

        log_probs, d_states = _softmax(
            w_class, states, token_to_class[targets], output_grads and output_grads[0]
        )
        for (start, end), (token_start, token_end) in zip(
            pairwise(bounds), pairwise(class_starts.tolist())
        ):
            class_slice = slice(start, end)
            grad = output_grads and output_grads[1][token_start:token_end]
            token_log_probs, d_class_states = _softmax(
                w_token[token_start:token_end],
                states[:, class_slice],
                targets[class_slice] - token_start,
                grad,
            )
            log_probs[class_slice] += token_log_probs
            if output_grads:
                d_states[:, class_slice] += d_class_states
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_states[:-1].take(inverse_order, axis=1) if output_grads else None
        )


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the softmax log probabilities of ``targets``.

    If ``grad`` is given, fill it with the weight gradient and also return the state gradients.
    """
    scores = weights @ states
    target_idx = (targets, np.arange(len(targets)))
    scores -= scores.max(axis=0)
    target_logits = scores[target_idx]
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if grad is None:
        return target_logits - np.log(sum_exp), None
    scores /= sum_exp
    scores[target_idx] -= 1
    grad[:] = scores @ states.T
    return target_logits - np.log(sum_exp), weights.T @ scores


def _sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def _iter_windows(
    lanes: np.ndarray, window_size: int = WINDOW_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the input tokens and next-token targets of each window, indexed by (step, lane)."""
    steps = np.vstack([np.full(len(lanes), END_TOKEN, lanes.dtype), lanes.T]).copy(
        order="C"
    )
    for start in range(0, len(steps) - 1, window_size):
        window = steps[start : start + window_size + 1]
        yield window[:-1], window[1:]


def _pack_sequences(lengths: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Greedily pack whole documents into lanes, longest first.

    Returns the lane count, the padded lane length, and each document's flat start offset.
    """
    n_lanes = min(int(lengths.sum() // lengths.max()), MAX_LANES)
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    positions = np.empty((len(lengths), 2), np.int64)
    for doc_idx in np.argsort(-lengths, kind="stable").tolist():
        positions[doc_idx] = offset, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (offset + int(lengths[doc_idx]), lane))
    n_steps = max(lane_heap)[0]
    return n_lanes, n_steps, positions[:, 1] * n_steps + positions[:, 0]

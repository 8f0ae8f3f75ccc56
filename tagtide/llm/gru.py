"""A GRU language model (Cho et al., 2014) over a fixed vocabulary, with a class-factored softmax.

Token ``t`` is member ``t % n_classes`` of class ``t // n_classes``, and its probability is
``P(class | state) * P(member | class, state)``. For vocabulary size ``V``, this needs ``2 * sqrt(V)`` logits, not ``V``.
Every document ends with the :data:`END` token, and the hidden state is reset to zero at the start of each document.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tagtide.llm.arrays import lengths_to_offsets, slices_by_size, concat_ranges

END = 0

_WINDOW = 16
_MIN_STREAMS = 8
_MAX_STREAMS = 512
_WANTED_STEPS = 150
_SCORED_AT_ONCE = 2**13
# Below this array size, numpy's call overhead outweighs the cost of the computation.
_FEW_VALUES = 1024
_ADAM_DECAYS = (0.9, 0.99)
_ADAM_FLOOR = 1e-2
_LOWEST_RATE_SHARE = 0.05


class Weights(NamedTuple):
    """Weight tensors as views into a flat parameter vector."""

    # The first axis of these two tensors indexes the update gate, the reset gate and the candidate state.
    inputs: np.ndarray
    recurrent: np.ndarray
    # Softmax 0 predicts the class, and softmax 1 + c predicts the member of class c. Logits are in base 2, and the
    # last weight of each is its bias.
    outputs: np.ndarray


@dataclass(frozen=True)
class Network:
    """The GRU architecture. Parameters are passed as a flat vector so that they can be averaged across tasks."""

    n_hidden: int = 16
    n_classes: int = 24

    @property
    def n_units(self) -> int:
        return self.n_classes**2

    def parts(self, params: np.ndarray) -> Weights:
        offsets = lengths_to_offsets([math.prod(shape) for shape in self._shapes])
        return Weights(
            *[
                params[start:end].reshape(shape)
                for start, end, shape in zip(offsets, offsets[1:], self._shapes)
            ]
        )

    def initial(self, token_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize parameters to predict the unigram distribution of ``token_counts``, which must be positive.

        Update gates are initialized to cover a range of timescales, from short to long.
        """
        rng = np.random.default_rng(seed)
        params = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        weights = self.parts(params)
        counts = token_counts.reshape(self.n_classes, -1)
        weights.inputs[0] = np.linspace(-1.5, 0.5, self.n_hidden)
        weights.inputs[2] = rng.normal(0, 0.3, weights.inputs[2].shape)
        weights.recurrent[:] = rng.normal(
            0, 0.3 / math.sqrt(self.n_hidden), weights.recurrent.shape
        )
        weights.outputs[:, :, -1] = np.log2(np.vstack([counts.sum(axis=1), counts]))
        return params

    def trained(
        self,
        params: np.ndarray,
        corpus: Iterable[np.ndarray],
        n_tokens: int,
        learning_rate: float,
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam over about ``n_tokens`` tokens, in chunks of whole documents.

        Each chunk is split into parallel streams and processed one window at a time. The hidden state carries over
        between windows, and backpropagation through time is truncated at the start of each window. The learning
        rate decays linearly over the second half of the epoch.
        """
        params, exp_avg, exp_avg_sq = (
            params.copy(),
            np.zeros_like(params),
            np.zeros_like(params),
        )
        n_streams = int(
            np.clip(n_tokens // (_WINDOW * _WANTED_STEPS), _MIN_STREAMS, _MAX_STREAMS)
        )
        step, (beta1, beta2) = 0, _ADAM_DECAYS
        for tokens in corpus:
            shape = n_streams, math.ceil(len(tokens) / (_WINDOW * n_streams)), _WINDOW
            inputs, targets = (
                np.resize(sequence, shape).transpose(1, 2, 0)
                for sequence in (np.roll(tokens, 1), tokens)
            )
            state = np.zeros((n_streams, self.n_hidden), params.dtype)
            for window in zip(inputs, targets):
                grad, state = self.gradient(params, state, *window)
                exp_avg += (1 - beta1) * (grad - exp_avg)
                exp_avg_sq += (1 - beta2) * (grad * grad - exp_avg_sq)
                decayed_lr = learning_rate * min(
                    1,
                    max(
                        _LOWEST_RATE_SHARE,
                        2 - 2 * step * _WINDOW * n_streams / n_tokens,
                    ),
                )
                step += 1
                params -= (
                    decayed_lr
                    * math.sqrt(1 - beta2**step)
                    / (1 - beta1**step)
                    * exp_avg
                    / (np.sqrt(exp_avg_sq) + _ADAM_FLOOR)
                )
        return params

    def gradient(
        self,
        params: np.ndarray,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        """Return the gradient of the cross-entropy (in bits) for one ``(time, stream)`` window, and the final state."""
        flat_grad = np.zeros_like(params)
        weights = self.parts(params)
        grads = self.parts(flat_grad)
        states = np.empty((*inputs.shape, self.n_hidden), params.dtype)
        activations = []
        for t, tokens in enumerate(inputs):
            prev_state = state.copy()
            prev_state[np.flatnonzero(tokens == END)] = 0
            state, *intermediates = _forward_step(weights, prev_state, tokens)
            states[t] = state
            activations.append((prev_state, *intermediates))

        grad_from_outputs = self._output_gradient(
            weights, grads, states.reshape(-1, self.n_hidden), targets.ravel()
        )
        grad_from_outputs = grad_from_outputs.reshape(states.shape)
        grad_state = np.zeros_like(state)
        grad_preact = np.empty((3, *state.shape), params.dtype)
        grad_input_weights = _view_as_complex(grads.inputs)
        flat_indices = np.arange(grad_input_weights.size).reshape(
            grad_input_weights.shape
        )
        recurrent_transposed = np.ascontiguousarray(
            weights.recurrent.transpose(0, 2, 1)
        )
        for t, (prev_state, (update, reset), hidden_proj, candidate) in reversed(
            list(enumerate(activations))
        ):
            grad_state += grad_from_outputs[t]
            grad_candidate = grad_state * update
            grad_state -= grad_candidate
            np.multiply(grad_candidate, 1 - candidate * candidate, out=grad_preact[2])
            grad_hidden_proj = grad_preact[2] * reset
            np.multiply(2 * grad_state, states[t] - prev_state, out=grad_preact[0])
            np.multiply(
                grad_hidden_proj * hidden_proj, 2 - 2 * reset, out=grad_preact[1]
            )
            np.add.at(
                grad_input_weights.ravel(),
                flat_indices.take(inputs[t], axis=1).ravel(),
                _view_as_complex(grad_preact).ravel(),
            )
            grad_preact[2] = grad_hidden_proj
            grads.recurrent[:] += prev_state.T @ grad_preact
            for grad_from_gate in grad_preact @ recurrent_transposed:
                grad_state += grad_from_gate
            grad_state[np.flatnonzero(inputs[t] == END)] = 0
        return flat_grad, state

    def log10_likelihoods(
        self, params: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each document's log10 likelihood. Documents are batched, with state carried across windows."""
        weights = self.parts(params)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        inputs = np.roll(tokens, 1)
        log2_likelihoods = np.zeros(len(lengths))
        state = np.zeros((len(lengths), self.n_hidden), params.dtype)
        for window in slices_by_size(n_active, _SCORED_AT_ONCE):
            batch_sizes = n_active[window]
            doc_indices = longest_first[
                concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
            ]
            positions = offsets[doc_indices] + np.repeat(
                np.arange(window.start, window.stop), batch_sizes
            )
            window_inputs = inputs[positions]
            step_offsets = lengths_to_offsets(batch_sizes).tolist()
            states = []
            for start, end in zip(step_offsets, step_offsets[1:]):
                state = _forward_step(
                    weights, state[: end - start], window_inputs[start:end]
                )[0]
                states.append(state)
            order, _, _, probs, target_indices = self._softmaxes(
                weights, np.concatenate(states), tokens[positions]
            )
            token_probs = np.maximum(
                probs.ravel()[target_indices], np.finfo(params.dtype).tiny
            ).prod(axis=0, dtype=np.float64)
            log2_likelihoods += np.bincount(
                doc_indices[order], np.log2(token_probs), len(lengths)
            )
        return log2_likelihoods * math.log10(2)

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        n_hidden = self.n_hidden
        n_classes = self.n_classes
        return [
            (3, self.n_units, n_hidden),
            (3, n_hidden, n_hidden),
            (1 + n_classes, n_classes, n_hidden + 1),
        ]

    def _softmaxes(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        """Compute probabilities over classes and over the members of each target's class, sorted by target class."""
        order = np.argsort(targets, kind="stable")
        states = np.hstack(
            [states.take(order, axis=0), np.ones((len(order), 1), states.dtype)]
        )
        labels = np.array(np.divmod(targets[order], self.n_classes), np.int64)
        class_offsets = np.searchsorted(
            labels[0], np.arange(self.n_classes + 1)
        ).tolist()
        softmax_slices = [
            (0, slice(None)),
            *[(1, slice(*pair)) for pair in zip(class_offsets, class_offsets[1:])],
        ]
        probs = np.empty((2, self.n_classes, len(states)), states.dtype)
        for (level, rows), output_weights in zip(
            softmax_slices, weights.outputs * math.log(2)
        ):
            np.matmul(output_weights, states[rows].T, out=probs[level, :, rows])
        probs -= probs.max(axis=1, keepdims=True)
        np.exp(probs, out=probs)
        probs *= 1 / probs.sum(axis=1, keepdims=True)
        target_indices = (labels + [[0], [self.n_classes]]) * len(states) + np.arange(
            len(states)
        )
        return order, states, softmax_slices, probs, target_indices

    def _output_gradient(
        self, weights: Weights, grads: Weights, states: np.ndarray, targets: np.ndarray
    ):
        """Write the softmax layer gradients into ``grads``, and return the gradient with respect to ``states``."""
        order, states, softmax_slices, grad_logits, target_indices = self._softmaxes(
            weights, states, targets
        )
        grad_logits.ravel()[target_indices] -= 1
        grad_states = np.empty((2, len(states), self.n_hidden), states.dtype)
        for (level, rows), output_weights, grad_output_weights in zip(
            softmax_slices, weights.outputs, grads.outputs
        ):
            delta = grad_logits[level, :, rows]
            np.matmul(delta, states[rows], out=grad_output_weights)
            np.matmul(delta.T, output_weights[:, :-1], out=grad_states[level, rows])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (grad_states[0] + grad_states[1]).take(inverse_order, axis=0)


def _forward_step(
    weights: Weights, state: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state, plus the gates, hidden projection and candidate state for backpropagation."""
    input_proj = weights.inputs.take(tokens, axis=1)
    hidden_proj = state @ weights.recurrent
    gates, candidate = input_proj[:2], input_proj[2]
    gates += hidden_proj[:2]
    _activate_in_place(gates, signed=False)
    candidate += gates[1] * hidden_proj[2]
    _activate_in_place(candidate, signed=True)
    return state + gates[0] * (candidate - state), gates, hidden_proj[2], candidate


def _activate_in_place(values: np.ndarray, signed: bool) -> None:
    """Apply tanh in place, rescaling the result to ``[0, 1]`` unless ``signed``.

    Large arrays use ``exp``, which in numpy is twice as fast as ``tanh`` without AVX-512.
    """
    if values.size < _FEW_VALUES:
        np.tanh(values, out=values)
        if not signed:
            values += 1
            values *= 0.5
        return
    values *= -2
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(2 if signed else 1, values, out=values)
    if signed:
        values -= 1


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """View even-length rows as complex numbers, so that a scatter-add processes two values at a time."""
    return (
        values
        if values.shape[-1] % 2
        else values.view(np.result_type(values, np.complex64))
    )

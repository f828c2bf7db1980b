"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

See Cho et al., "Learning Phrase Representations" (2014) and Yang et al., "Hierarchical Attention Networks" (2016).
Arrays are indexed by (step, direction, unit, window), so every operation is vectorised over a batch of windows.
"""

from typing import NamedTuple, Self

import numpy as np

from shelfspark.llm.batches import sigmoid
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for use in the backward pass."""

    inputs: np.ndarray
    hidden: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


class Network(NamedTuple):
    """Model parameters. The reset gate, update gate and candidate state weights are stacked for each direction."""

    input: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, input_size: int, units: int, rng: np.random.Generator) -> Self:
        """Create a network with randomly initialised weights."""
        shapes = [
            (2, 3 * units, input_size),
            (2, 3 * units, units),
            (2, 3 * units, 1),
            2 * units,
            2 * units,
            1,
        ]
        scales = [input_size**-0.5, 0.3 * units**-0.5, 0, 0.1, 0.1, 0]
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for shape, scale in zip(shapes, scales)
            )
        )

    def forward(
        self, inputs: np.ndarray, mask: np.ndarray, training: bool = False
    ) -> tuple[np.ndarray, ForwardCache]:
        """Compute one logit per window from `inputs[step, feature, window]`, ignoring steps where `mask` is false."""
        units = self.recurrent.shape[2]
        inputs, step_mask = (
            _stack_bidirectional(inputs),
            _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None],
        )
        hidden = np.zeros((len(inputs) + 1, 2, units, inputs.shape[-1]), inputs.dtype)
        gates = []
        for step, prev_hidden in enumerate(hidden[:-1]):
            input_proj = self.input @ inputs[step] + self.bias
            hidden_proj = self.recurrent @ prev_hidden
            gate_values = sigmoid(input_proj[:, :-units] + hidden_proj[:, :-units])
            reset = gate_values[:, :units]
            update = gate_values[:, units:] * step_mask[step]
            candidate = np.tanh(
                input_proj[:, -units:] + reset * hidden_proj[:, -units:]
            )
            np.add(
                prev_hidden, update * (candidate - prev_hidden), out=hidden[step + 1]
            )
            if training:
                gates.append((reset, update, candidate, hidden_proj[:, -units:]))

        states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
        scores = np.where(mask, self.attention @ states, -1e9)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("sw,suw->uw", attention, states)
        return self.output @ pooled + self.output_bias, ForwardCache(
            inputs, hidden, gates, states, attention, pooled
        )

    def backward(
        self, cache: ForwardCache, d_logits: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Backpropagate `d_logits` to get the weight and input gradients. `cache` must come from a training pass."""
        units = self.recurrent.shape[2]
        d_pooled = self.output[:, None] * d_logits
        d_scores = cache.attention * np.einsum(
            "suw,uw->sw", cache.states - cache.pooled, d_pooled
        )
        d_states = (
            cache.attention[:, None] * d_pooled
            + self.attention[:, None] * d_scores[:, None]
        )
        d_outputs = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

        d_input_proj, d_hidden_proj, d_hidden = [], [], 0
        for step, (reset, update, candidate, candidate_hidden_proj) in reversed(
            list(enumerate(cache.gates))
        ):
            d_hidden = d_hidden + d_outputs[step]
            d_candidate = d_hidden * update * (1 - candidate**2)
            d_update = (
                d_hidden * (candidate - cache.hidden[step]) * update * (1 - update)
            )
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_hidden = d_hidden * (1 - update) + self.recurrent.mT @ d_hidden_proj[-1]

        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])
        gradients = type(self)(
            input=(d_input_proj @ cache.inputs.mT).sum(axis=0),
            recurrent=(d_hidden_proj @ cache.hidden[:-1].mT).sum(axis=0),
            bias=d_input_proj.sum(axis=(0, 3))[..., None],
            attention=np.einsum("suw,sw->u", cache.states, d_scores),
            output=cache.pooled @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )
        d_inputs = self.input.mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the network's weights in place."""

    def __init__(self, network: Network):
        self.network, self.steps = network, 0
        self.moments = [np.zeros((2, *weights.shape)) for weights in network]

    def step(self, gradients: Network, learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self.steps += 1
        for weights, gradient, (first_moment, second_moment) in zip(
            self.network, gradients, self.moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self.steps)
                / (np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-6)
            )

"""A NumPy implementation of a causal self-attention block, with backpropagation.

Token and position embeddings feed one masked attention head and a feed-forward layer, both with residual
connections, followed by a softmax over token classes. With a single head, the query and key projections are fused into
one matrix, as are the value and output projections. There are no bias terms; the position embedding can absorb them.

Each window has `context` inputs and makes predictions only at the last `stride` positions. Consecutive windows
therefore overlap, and every token is predicted once, conditioned on at least `context - stride + 1` preceding tokens
or on everything since the start of the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tardiline.llm import arrays

_LOG2_E = math.log2(math.e)
# Softmax denominators between this value and its reciprocal are safe from float32 overflow and underflow.
_MAX_SAFE_SUM = 2.0**40
_MIN_EXPONENT = -86
_MICROBATCH_SIZE = 48
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class Network:
    """Dimensions of the transformer block. Weights are stored separately as a single flat vector."""

    inputs: int = 2048
    width: int = 16
    hidden: int = 32
    classes: int = 48
    context: int = 24
    stride: int = 16

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights that give a near-uniform distribution over classes."""
        size = sum(math.prod(shape) for shape in self._shapes().values())
        weights = 0.2 * np.random.default_rng(seed).standard_normal(size, np.float32)
        self._named(weights)["output"] *= 0.1
        return weights

    def windows(
        self, tokens: np.ndarray, offsets: np.ndarray, filler: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into sliding windows of `context + 1` tokens, the last `stride` of which are the targets.

        `filler` serves as the left padding, the end-of-text token and the right padding of each text. Returns the
        windows, a mask of the non-padding targets, and the offsets that group the windows by text.
        """
        left_pad = self.context + 1 - self.stride
        lengths = np.diff(offsets) + 1
        window_offsets = arrays.lengths_to_offsets(-(-lengths // self.stride))
        pad_len = left_pad + self.stride
        padded = np.insert(tokens, np.repeat(offsets, pad_len), filler)
        text_idx = arrays.parent_indices(window_offsets)
        start = self.stride * arrays.local_indices(window_offsets)
        windows = sliding_window_view(padded, self.context + 1)[
            offsets[text_idx] + pad_len * (text_idx + 1) + start - left_pad
        ]
        return (
            windows,
            np.arange(self.stride) < (lengths[text_idx] - start)[:, None],
            window_offsets,
        )

    def probabilities(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the predicted probability of each target class for the given input windows."""
        block = _TransformerBlock(self, self._named(weights))
        return np.concatenate(
            [
                block.probabilities(inputs[batch], targets[batch])
                for batch in _microbatch_slices(inputs)
            ]
        )

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood over the targets selected by `mask`."""
        gradient = np.zeros_like(weights)
        block = _TransformerBlock(self, self._named(weights))
        grads = self._named(gradient)
        loss_weights = mask * weights.dtype.type(1 / np.count_nonzero(mask))
        for batch in _microbatch_slices(inputs):
            block.add_gradient(
                grads, inputs[batch], targets[batch], loss_weights[batch].ravel()
            )
        return gradient

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "token": (self.inputs, self.width),
            "position": (self.context, self.width),
            "query": (self.width, self.width),
            "value": (self.width, self.width),
            "widen": (self.width, self.hidden),
            "narrow": (self.hidden, self.width),
            "output": (self.width, self.classes),
        }

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        views, offset = {}, 0
        for name, shape in self._shapes().items():
            views[name] = flat[offset : (offset := offset + math.prod(shape))].reshape(
                shape
            )
        return views


class _TransformerBlock:
    """Forward and backward passes for one set of weights. Softmax uses `exp2`, which costs half as much as `exp`."""

    def __init__(self, network: Network, weights: dict[str, np.ndarray]) -> None:
        self._w = weights
        self._width = network.width
        self._stride = network.stride
        # Without scaling, scores grow so fast that the softmax saturates before useful attention patterns are learned.
        self._query = weights["query"] * (_LOG2_E / network.width)
        self._output = weights["output"] * _LOG2_E
        # Causal mask: 1 where a query position may attend to an input, 0 for future positions.
        self._visible = np.tri(
            network.stride,
            network.context,
            network.context - network.stride,
            np.float32,
        )
        # Preallocate zeros for ReLU: NumPy compares two arrays faster than an array and a scalar.
        self._zeros = np.zeros(
            (_MICROBATCH_SIZE * network.stride, network.hidden), weights["widen"].dtype
        )
        # Viewing float pairs as complex numbers halves the number of scatter-add operations.
        self._pair = np.result_type(
            weights["token"], np.float32 if network.width % 2 else np.complex64
        )
        self._token_cells = np.arange(weights["token"].view(self._pair).size).reshape(
            network.inputs, -1
        )
        # Small matrix multiplications are twice as fast when the right operand is row-major.
        self._back = {
            name: weights[name].T.copy()
            for name in ("query", "value", "widen", "narrow", "output")
        }
        self._back["query"] /= network.width

    def probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the probability of each target class, clamped so that it is never zero."""
        *_, exp_logits, sums = self._forward(inputs)
        probs = (
            exp_logits.take(_flat_target_indices(targets, exp_logits)) / sums.ravel()
        )
        return np.maximum(probs, 2.0**_MIN_EXPONENT).reshape(targets.shape)

    def add_gradient(
        self,
        grads: dict[str, np.ndarray],
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_weights: np.ndarray,
    ) -> None:
        """Accumulate into `grads` the gradient of the targets' negative log-likelihood, weighted by `loss_weights`."""
        *activations, d_logits, sums = self._forward(inputs)
        (
            embedded,
            keys,
            query_inputs,
            queries,
            attention,
            attn_output,
            ffn_input,
            hidden,
            block_output,
        ) = activations
        d_logits *= loss_weights[:, None] / sums
        d_logits.ravel()[_flat_target_indices(targets, d_logits)] -= loss_weights
        grads["output"] += block_output.T @ d_logits
        # Reuse one buffer to backpropagate through the residual connections.
        d_residual = np.matmul(d_logits, self._back["output"], out=block_output)

        grads["narrow"] += hidden.T @ d_residual
        relu_mask = hidden > 0
        d_hidden = np.matmul(d_residual, self._back["narrow"], out=hidden)
        d_hidden *= relu_mask
        grads["widen"] += ffn_input.T @ d_hidden
        d_residual += np.matmul(d_hidden, self._back["widen"], out=ffn_input)

        grads["value"] += attn_output.T @ d_residual
        d_attn_output = np.matmul(
            d_residual, self._back["value"], out=ffn_input
        ).reshape(queries.shape)
        d_scores = d_attn_output @ keys
        d_scores -= _row_sums(d_attn_output * attn_output.reshape(queries.shape))
        d_scores *= attention
        d_queries = (d_scores @ embedded).reshape(query_inputs.shape)
        grads["query"] += query_inputs.T @ d_queries / self._width
        d_residual += np.matmul(d_queries, self._back["query"], out=attn_output)
        d_embedded = np.matmul(attention.mT, d_attn_output, out=embedded)
        d_embedded += d_scores.mT @ np.multiply(queries, 1 / _LOG2_E, out=queries)
        d_embedded[:, -self._stride :] += d_residual.reshape(queries.shape)

        grads["position"] += d_embedded.sum(axis=0)
        scatter_indices = self._token_cells.take(inputs, axis=0).ravel()
        np.add.at(
            grads["token"].view(self._pair).ravel(),
            scatter_indices,
            d_embedded.view(self._pair).ravel(),
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self._w["token"].take(inputs, axis=0)
        embedded += self._w["position"]
        keys = embedded.mT.copy()
        query_inputs = embedded[:, -self._stride :].reshape(-1, self._width)
        queries = (query_inputs @ self._query).reshape(-1, self._stride, self._width)
        attention, sums = _unnormalized_softmax(queries @ keys, self._visible)
        attention *= np.reciprocal(sums, out=sums)
        attn_output = (attention @ embedded).reshape(query_inputs.shape)
        ffn_input = attn_output @ self._w["value"]
        ffn_input += query_inputs
        hidden = ffn_input @ self._w["widen"]
        np.maximum(hidden, self._zeros[: len(hidden)], out=hidden)
        block_output = hidden @ self._w["narrow"]
        block_output += ffn_input
        exp_logits, sums = _unnormalized_softmax(block_output @ self._output)
        return (
            embedded,
            keys,
            query_inputs,
            queries,
            attention,
            attn_output,
            ffn_input,
            hidden,
            block_output,
            exp_logits,
            sums,
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Operates on a copy of the given weights."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self.steps = 0
        self._rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights with one optimization step."""
        self.steps += 1
        # Add an epsilon so the moment estimates of unused rows don't decay into subnormal floats, which are slow.
        gradient = gradient + 1e-12
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SCALE_MEMORY) * (gradient * gradient - self._square)
        step_size = (
            self._rate
            * math.sqrt(1 - _SCALE_MEMORY**self.steps)
            / (1 - _MOMENTUM**self.steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def _microbatch_slices(windows: np.ndarray) -> Iterator[slice]:
    """Yield microbatch slices small enough for their activations to fit in the per-core CPU cache."""
    return (
        slice(start, start + _MICROBATCH_SIZE)
        for start in range(0, len(windows), _MICROBATCH_SIZE)
    )


def _unnormalized_softmax(
    scores: np.ndarray, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and denominator of each row's base-2 softmax.

    The row maximum is subtracted for numerical stability only in rows at risk of overflow or underflow.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        exp_scores = np.exp2(scores)
        if mask is not None:
            exp_scores *= mask
        sums = _row_sums(exp_scores)
    if not 1 / _MAX_SAFE_SUM < sums.min() <= sums.max() < _MAX_SAFE_SUM:
        unstable_idx = np.nonzero(
            ~((1 / _MAX_SAFE_SUM < sums) & (sums < _MAX_SAFE_SUM))
        )[:-1]
        rows = (
            scores[unstable_idx]
            if mask is None
            else np.where(mask[unstable_idx[-1]], scores[unstable_idx], -np.inf)
        )
        rows = np.exp2(
            np.maximum(rows - rows.max(axis=1, keepdims=True), _MIN_EXPONENT)
        ) * np.isfinite(rows)
        exp_scores[unstable_idx], sums[unstable_idx] = rows, _row_sums(rows)
    return exp_scores, sums


def _flat_target_indices(targets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.arange(0, scores.size, scores.shape[1]) + targets.ravel()


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis using a matrix product, which is much faster than `sum` for a short axis."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *values.shape[:-1], 1
    )

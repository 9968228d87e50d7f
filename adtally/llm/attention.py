"""A small causal self-attention network with manual backpropagation.

Tokens are split into blocks, and each block attends to a window of itself and the previous
block. Windows therefore overlap by half, and every token is predicted once, with at least a
block of context. A single attention head with a learned relative position bias feeds a ReLU
layer and a softmax. The key and value projections are folded into the adjacent weight matrices.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from adtally.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from adtally.llm.tensor_graphs import Graph

BLOCK_SIZE = 16
BLOCKS_PER_STRIP = 17
# Beginning-of-sequence input id, which precedes the first token of each text.
BOS_INPUT = 0
_STRIP_LENGTH = BLOCK_SIZE * BLOCKS_PER_STRIP
_STRIPS_PER_BATCH = 8
# Indices of each block's attention window within its strip's inputs.
_WINDOWS = BLOCK_SIZE * np.arange(BLOCKS_PER_STRIP)[:, None] + np.arange(2 * BLOCK_SIZE)
# Position of each query in a block (row) relative to each key in its window (column).
_DISTANCES = BLOCK_SIZE + np.arange(BLOCK_SIZE)[:, None] - np.arange(2 * BLOCK_SIZE)
# Clip logits to this magnitude so that probabilities never underflow to 0.
_LOGIT_LIMIT = 30 * math.log(2)


class Strips(NamedTuple):
    """Token sequences, padded to whole blocks and packed into fixed-length strips.

    Attributes:
        inputs: Per strip, one block of preceding context, then its tokens shifted right by one.
        targets: The classes to predict.
        real: Mask of non-padding targets.
        opens: Mask of blocks that start a sequence and must not attend to the previous block.
    """

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, inputs: Ragged, targets: np.ndarray) -> Self:
        """Pack non-empty sequences into strips, given each token's input id and target class."""
        block_offsets = lengths_to_offsets(-(-inputs.lengths // BLOCK_SIZE))
        num_strips = -(-block_offsets[-1] // BLOCKS_PER_STRIP)
        starts = block_offsets[:-1] * BLOCK_SIZE
        token_mask = np.zeros(num_strips * _STRIP_LENGTH, bool)
        token_mask[concat_ranges(starts, inputs.lengths)] = True
        shifted_inputs = np.full(
            BLOCK_SIZE + 1 + len(token_mask), BOS_INPUT, inputs.values.dtype
        )
        shifted_inputs[BLOCK_SIZE + 1 :][token_mask] = inputs.values
        shifted_inputs[BLOCK_SIZE + starts] = BOS_INPUT
        labels = np.zeros(len(token_mask), targets.dtype)
        labels[token_mask] = targets
        is_first_block = np.zeros(num_strips * BLOCKS_PER_STRIP, bool)
        is_first_block[block_offsets[:-1]] = True
        return cls(
            sliding_window_view(shifted_inputs, BLOCK_SIZE + _STRIP_LENGTH)[
                ::_STRIP_LENGTH
            ],
            *(
                array.reshape(num_strips, -1)
                for array in (labels, token_mask, is_first_block)
            ),
        )

    def batches(self, order: np.ndarray | None = None) -> list["Strips"]:
        """Split the strips, optionally reordered by ``order``, into batches that fit CPU cache."""
        arrays = self if order is None else [array[order] for array in self]
        return [
            Strips(*(array[start : start + _STRIPS_PER_BATCH] for array in arrays))
            for start in range(0, len(self.inputs), _STRIPS_PER_BATCH)
        ]


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: input vocabulary size, embedding width, hidden units and classes."""

    inputs: int = 1024
    width: int = 16
    hidden: int = 32
    classes: int = 64

    def layout(self) -> dict[str, tuple[int, int]]:
        """Return the shape of each weight matrix, in storage order."""
        return {
            "embedding": (self.inputs, self.width),
            "query": (self.width, self.width),
            "distance": (1, 2 * BLOCK_SIZE),
            "hidden": (self.hidden, 2 * self.width),
            "output": (self.classes, self.hidden),
        }

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into named matrix views."""
        layout = self.layout()
        parts = np.split(
            flat, np.cumsum([rows * columns for rows, columns in layout.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(layout.items(), parts)
        }

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights that favour nearby tokens and predict the class priors."""
        size = sum(rows * columns for rows, columns in self.layout().values())
        flat = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        weights = self.split(flat)
        weights["distance"][0] = -2 * np.log(np.maximum(np.arange(2 * BLOCK_SIZE), 1))
        weights["output"][:] = 0
        weights["output"][:, 0] = np.log(class_priors)
        return flat


class _ForwardBackward(Graph):
    """Computation graph for the forward and backward passes over a batch, one row per token.

    Attributes:
        chances: The class probabilities of each token.
    """

    def __init__(self, shape: NetworkShape, dtype: np.dtype) -> None:
        super().__init__()
        self._shape, self._dtype, op = shape, dtype, self.apply
        for name, dims in shape.layout().items():
            self.input(name, dtype, *dims)
        self._windows = self.input(
            "windows", dtype, "blocks", 2 * BLOCK_SIZE, shape.width
        )
        is_first_block = self.input("opens", np.int32, "blocks")
        self._own = op("Slice", self._windows, [BLOCK_SIZE], [2 * BLOCK_SIZE], [1])
        self._queries = op("MatMul", self._own, op("Transpose", "query"))
        scores = self._clipped(
            op("MatMul", self._queries, self._flipped(self._windows))
        )
        # Build two masked bias matrices: one for continuation blocks and one for first blocks.
        masks = [
            (_DISTANCES >= 0) & (np.arange(2 * BLOCK_SIZE) >= start)
            for start in (0, BLOCK_SIZE)
        ]
        biases = op("Gather", "distance", _DISTANCES, axis=1)
        biases = op("Add", biases, np.where(masks, 0, -np.inf).astype(dtype))
        self._attention = op(
            "Softmax", op("Add", scores, op("Gather", biases, is_first_block))
        )
        self._context = op("MatMul", self._attention, self._windows)
        self._both = self._rows(op("Concat", self._own, self._context, axis=2))
        # The first hidden unit is fixed at 1, so its output weights act as the class biases.
        self._varies = (np.arange(shape.hidden) > 0).astype(dtype)
        weights = op("Mul", op("Transpose", "hidden"), self._varies)
        self._hidden = op("Relu", op("Gemm", self._both, weights, 1 - self._varies))
        logits = op("MatMul", self._hidden, op("Transpose", "output"))
        self.chances = op("Softmax", self._clipped(logits))

    def _flipped(self, tensor: str) -> str:
        return self.apply("Transpose", tensor, perm=(0, 2, 1))

    def _rows(self, tensor: str) -> str:
        return self.apply("Flatten", tensor, axis=-1)

    def _clipped(self, logits: str) -> str:
        return self.apply(
            "Clip", logits, *np.array([-_LOGIT_LIMIT, _LOGIT_LIMIT], self._dtype)
        )

    def _summed_products(self, left: str, right: str) -> str:
        """Sum the per-token outer products of ``left`` and ``right``."""
        return self.apply("Gemm", self._rows(left), self._rows(right), transA=1)

    def gradients(self) -> tuple[str, ...]:
        """Build the backward pass and return the gradients that ``Network.gradient`` combines."""
        shape = self._shape
        dtype = self._dtype
        op = self.apply
        targets = self.input("targets", np.int32, "tokens")
        padding_indices = self.input("padding", np.int64, "padded", 1)
        zeros = self.input("zeros", dtype, "padded", shape.hidden)
        one_hot_targets = op("Gather", np.eye(shape.classes, dtype=dtype), targets)
        d_logits = op("Sub", self.chances, one_hot_targets)
        # Inactive ReLU units pass no gradient, so zeroing them excludes padding from all gradients.
        hidden = op("ScatterND", self._hidden, padding_indices, zeros)
        d_hidden = op("MatMul", d_logits, op("Mul", "output", self._varies))
        d_hidden = op(
            "Mul",
            d_hidden,
            op("CastLike", op("Greater", hidden, dtype.type(0)), hidden),
        )
        d_hidden = op("Reshape", d_hidden, [-1, BLOCK_SIZE, shape.hidden])
        d_block, d_context = (
            op(
                "MatMul",
                d_hidden,
                op("Slice", "hidden", [start], [start + shape.width], [1]),
            )
            for start in (0, shape.width)
        )
        d_attention = op("MatMul", d_context, self._flipped(self._windows))
        # Multiplying by a ones matrix computes and repeats each row sum faster than broadcasting.
        ones = np.ones((shape.width, 2 * BLOCK_SIZE), dtype)
        weighted_means = op("MatMul", op("Mul", d_context, self._context), ones)
        d_scores = op("Mul", op("Sub", d_attention, weighted_means), self._attention)
        d_queries = op("MatMul", d_scores, self._windows)
        d_values = op("MatMul", self._flipped(self._attention), d_context)
        d_keys = op("MatMul", self._flipped(d_scores), self._queries)
        return (
            op("Add", d_values, d_keys),
            op("Add", d_block, op("MatMul", d_queries, "query")),
            self._summed_products(d_queries, self._own),
            op("ReduceSum", d_scores, [0]),
            self._summed_products(d_hidden, self._both),
            # Return this gradient transposed, since transposing the narrower operand is faster.
            self._summed_products(hidden, d_logits),
        )


class Network:
    """Computes log probabilities and gradients over strips from a flat weight vector."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape = shape
        self.weights = weights.copy()
        self._matrices = shape.split(self.weights)
        self._pair_cells = np.arange(shape.inputs * shape.width // 2).reshape(
            shape.inputs, -1
        )

    @cached_property
    def _forward(self) -> Callable:
        graph = _ForwardBackward(self.shape, self.weights.dtype)
        return graph.function(graph.chances)

    @cached_property
    def _backward(self) -> Callable:
        graph = _ForwardBackward(self.shape, self.weights.dtype)
        return graph.function(*graph.gradients())

    def _arguments(self, batch: Strips) -> dict[str, np.ndarray]:
        input_ids = batch.inputs.take(_WINDOWS, axis=1).reshape(-1, 2 * BLOCK_SIZE)
        return self._matrices | {
            "windows": self._matrices["embedding"].take(input_ids, axis=0),
            "opens": batch.opens.ravel().astype(np.int32),
        }

    def _sums_by_input(self, batch: Strips, vectors: np.ndarray) -> np.ndarray:
        """Scatter-add vectors by input id, using a complex view to add two floats at a time."""
        pairs = vectors.view(np.result_type(vectors, np.complex64))
        sums = np.zeros(self._pair_cells.size, pairs.dtype)
        np.add.at(
            sums, self._pair_cells.take(batch.inputs, axis=0).ravel(), pairs.ravel()
        )
        return sums.view(vectors.dtype)

    def log_probabilities(self, strips: Strips) -> np.ndarray:
        """Return the natural log probability of each non-padding target, in input order."""
        target_probs = []
        for batch in strips.batches():
            [probs] = self._forward(self._arguments(batch))
            row_offsets = np.arange(0, probs.size, self.shape.classes)
            target_probs.append(probs.take(row_offsets + batch.targets.ravel()))
        return np.log(np.concatenate(target_probs)[strips.real.ravel()])

    def gradient(self, batch: Strips) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over non-padding targets."""
        dtype = self.weights.dtype
        padding_indices = np.flatnonzero(~batch.real)
        graph_inputs = self._arguments(batch) | {
            "targets": batch.targets.ravel().astype(np.int32),
            "padding": padding_indices[:, None],
            "zeros": np.zeros((len(padding_indices), self.shape.hidden), dtype),
        }
        d_windows, d_block, d_query, d_biases, d_weights, d_output = self._backward(
            graph_inputs
        )
        halves = d_windows.reshape(len(batch.inputs), BLOCKS_PER_STRIP, 2, -1)
        d_embedded = np.zeros(
            (len(halves), BLOCKS_PER_STRIP + 1, halves.shape[-1]), dtype
        )
        np.add(
            halves[:, :, 1],
            d_block.reshape(len(halves), BLOCKS_PER_STRIP, -1),
            out=d_embedded[:, 1:],
        )
        d_embedded[:, :-1] += halves[:, :, 0]
        gradients = (
            self._sums_by_input(batch, d_embedded),
            d_query,
            np.bincount(np.abs(_DISTANCES).ravel(), d_biases.ravel()),
            d_weights,
            d_output.T,
        )
        return np.concatenate(gradients, axis=None, dtype=dtype)


class Trainer:
    """Trains a network with Adam (Kingma and Ba, 2015), using learning rate warmup and decay."""

    def __init__(self, network: Network, learning_rate: float, seed: int) -> None:
        self._network = network
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._mean, self._square = np.zeros(
            (2, len(network.weights)), network.weights.dtype
        )
        self._steps = 0

    def train(self, strips: Strips) -> None:
        """Shuffle the strips and run one optimizer step per batch."""
        for batch in strips.batches(self._random.permutation(len(strips.inputs))):
            # The epsilon keeps the moments of unused weights from decaying into slow subnormals.
            gradient = self._network.gradient(batch) + 1e-12
            self._steps += 1
            self._mean += (gradient - self._mean) * max(0.1, 1 / self._steps)
            self._square += (gradient * gradient - self._square) * max(
                0.01, 1 / self._steps
            )
            learning_rate = self._rate * min(
                self._steps / 4, (1 + self._steps / 100) ** -0.5
            )
            self._network.weights -= (
                learning_rate * self._mean / (np.sqrt(self._square) + 1e-2)
            )

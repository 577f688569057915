"""A small NumPy neural network that predicts a masked token from its context window.

The context embeddings feed one tanh layer. The output is an exact two-level hierarchical softmax over 64
classes of 64 tokens each, which requires 128 logits instead of 4,096.
"""

import math
from collections.abc import Iterator

import numpy as np

BRANCHING_FACTOR = 64
VOCAB_SIZE = BRANCHING_FACTOR**2
# Padding for context positions beyond either end of the text.
PAD_TOKEN_ID = VOCAB_SIZE
CONTEXT_RADIUS = 2
EMBEDDING_DIM = 12
HIDDEN_DIM = 32

PARAMETER_SHAPES = {
    "embeddings": (VOCAB_SIZE + 1, EMBEDDING_DIM),
    "hidden_weights": (2 * CONTEXT_RADIUS * EMBEDDING_DIM, HIDDEN_DIM),
    "hidden_bias": (HIDDEN_DIM,),
    "class_weights": (BRANCHING_FACTOR, HIDDEN_DIM),
    "class_bias": (BRANCHING_FACTOR, 1),
    "unit_weights": (BRANCHING_FACTOR, BRANCHING_FACTOR, HIDDEN_DIM),
    "unit_bias": (BRANCHING_FACTOR, BRANCHING_FACTOR, 1),
}
NUM_PARAMETERS = sum(map(math.prod, PARAMETER_SHAPES.values()))


class WindowNetwork:
    """A network whose weights and biases are views of one flat vector, laid out by ``PARAMETER_SHAPES``."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        end_offsets = np.cumsum(
            [math.prod(shape) for shape in PARAMETER_SHAPES.values()]
        )
        for (name, shape), values in zip(
            PARAMETER_SHAPES.items(), np.split(parameters, end_offsets)
        ):
            setattr(self, name, values.reshape(shape))

    @staticmethod
    def from_counts(token_counts: np.ndarray, seed: int) -> "WindowNetwork":
        """Initialise a network that predicts the unigram distribution in any context. Counts must be positive."""
        network = WindowNetwork(np.zeros(NUM_PARAMETERS, np.float32))
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.hidden_weights[:] = rng.normal(
            0, len(network.hidden_weights) ** -0.5, network.hidden_weights.shape
        )
        counts = token_counts.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR, 1)
        network.class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
        network.unit_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log-probability, given its row of ``2 * CONTEXT_RADIUS`` context tokens."""
        order = _argsort_by_class(targets)
        classes, token_offsets = np.divmod(targets[order], BRANCHING_FACTOR)
        _, _, class_logits, token_logits = self._forward(
            contexts.take(order, axis=0), classes
        )
        log_probs = np.empty(len(targets), self.parameters.dtype)
        log_probs[order] = _log_softmax_at(class_logits, classes) + _log_softmax_at(
            token_logits, token_offsets
        )
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as the parameters."""
        order = _argsort_by_class(targets)
        contexts, (classes, token_offsets) = contexts.take(order, axis=0), np.divmod(
            targets[order], BRANCHING_FACTOR
        )
        inputs, hidden, class_logits, token_logits = self._forward(contexts, classes)
        class_grad = _cross_entropy_gradient(class_logits, classes)
        token_grad = _cross_entropy_gradient(token_logits, token_offsets)

        grads = WindowNetwork(np.zeros_like(self.parameters))
        grads.class_weights[:] = class_grad @ hidden
        grads.class_bias[:] = class_grad.sum(axis=1, keepdims=True)
        hidden_grad = class_grad.T @ self.class_weights
        for class_id, rows in _iter_class_slices(classes):
            grads.unit_weights[class_id] = token_grad[:, rows] @ hidden[rows]
            grads.unit_bias[class_id] = token_grad[:, rows].sum(axis=1, keepdims=True)
            hidden_grad[rows] += token_grad[:, rows].T @ self.unit_weights[class_id]
        hidden_grad *= 1 - hidden**2
        grads.hidden_weights[:] = inputs.T @ hidden_grad
        grads.hidden_bias[:] = hidden_grad.sum(axis=0)
        flat_indices = (
            contexts.reshape(-1, 1).astype(np.intp) * EMBEDDING_DIM
            + np.arange(EMBEDDING_DIM)
        ).reshape(-1)
        np.add.at(
            grads.embeddings.reshape(-1),
            flat_indices,
            (hidden_grad @ self.hidden_weights.T).reshape(-1),
        )
        return grads.parameters

    def _forward(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass on examples sorted by class.

        Return inputs and hidden activations (one row per example) and class and token logits (one column per example).
        """
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        class_logits = self.class_weights @ hidden.T
        class_logits += self.class_bias
        token_logits = np.empty_like(class_logits)
        for class_id, rows in _iter_class_slices(classes):
            np.add(
                self.unit_weights[class_id] @ hidden[rows].T,
                self.unit_bias[class_id],
                out=token_logits[:, rows],
            )
        return inputs, hidden, class_logits, token_logits


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates a parameter vector in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # A tiny offset keeps the moment estimates of zero-gradient parameters out of the slow subnormal range.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)


def _argsort_by_class(targets: np.ndarray) -> np.ndarray:
    return np.argsort((targets // BRANCHING_FACTOR).astype(np.uint8), kind="stable")


def _iter_class_slices(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    bounds = np.searchsorted(classes, np.arange(BRANCHING_FACTOR + 1)).tolist()
    return (
        (class_id, slice(start, end))
        for class_id, (start, end) in enumerate(zip(bounds, bounds[1:]))
        if start < end
    )


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    grad = np.exp(logits - logits.max(axis=0))
    grad /= grad.sum(axis=0) * len(targets)
    grad[targets, np.arange(len(targets))] -= 1 / len(targets)
    return grad

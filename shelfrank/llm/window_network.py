"""A small feed-forward network that predicts a class from the context window around a position."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``radius`` tokens on each side, followed by one ReLU hidden layer and a softmax.

    All parameters are stored in one flat array, so tasks can train independently and sum their results.
    """

    n_inputs: int
    n_classes: int
    radius: int = 2
    embedding: int = 16
    hidden: int = 32

    def _shapes(self) -> list[tuple[int, ...]]:
        input_dim = 2 * self.radius * self.embedding
        return [
            (self.n_inputs, self.embedding),
            (input_dim, self.hidden),
            (self.hidden,),
            (self.hidden, self.n_classes),
            (self.n_classes,),
        ]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([math.prod(shape) for shape in self._shapes()])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(parameters, ends), self._shapes())
        ]

    def initial(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the class priors regardless of context."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self._layers(parameters)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        output_bias[:] = np.log((class_counts + 0.01) / (class_counts + 0.01).sum())
        return parameters

    def _forward(
        self, parameters: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated embeddings, hidden activations and logits.

        Logits have one row per class and are shifted so that each example's maximum is 0.
        """
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(parameters)
        )
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        logits = output_weights.T @ hidden.T
        logits += output_bias[:, None]
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        logits = self._forward(parameters, contexts)[2]
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the target classes."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers(parameters)
        inputs, hidden, logits = self._forward(parameters, contexts)
        grad_logits = np.exp(logits)
        grad_logits /= grad_logits.sum(axis=0)
        grad_logits[targets, np.arange(len(targets))] -= 1
        grad_logits = grad_logits.T / len(targets)
        grad_hidden = (grad_logits @ output_weights.T) * (hidden > 0)
        flat_indices = contexts.reshape(-1, 1) * self.embedding + np.arange(
            self.embedding
        )
        grads = [
            np.bincount(
                flat_indices.ravel(),
                (grad_hidden @ hidden_weights.T).ravel(),
                embeddings.size,
            ),
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]
        return np.concatenate([grad.ravel() for grad in grads], dtype=parameters.dtype)

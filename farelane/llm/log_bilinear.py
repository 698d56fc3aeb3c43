"""A log-bilinear model that predicts the next unit from the preceding units.

Each context unit has an input embedding. One matrix per context position projects these to a predicted embedding. A
unit's score is the dot product of that prediction with its output embedding, plus its bias and its log prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from farelane.llm.optimizer import sigmoid

_SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class LogBilinear:
    """All weights are stored in the flat ``parameters`` array for averaging across tasks. ``prior`` sums to one."""

    prior: np.ndarray
    context: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts ``prior`` in every context."""
        num_params = len(prior) * (2 * dimensions + 1) + context * dimensions**2
        model = cls(prior, context, dimensions, np.zeros(num_params, np.float32))
        inputs, projections, _, _ = model._parts(model.parameters)
        rng = np.random.default_rng(seed)
        inputs[:] = rng.normal(0, 0.1, inputs.shape)
        projections[:] = np.tile(
            np.eye(dimensions), (context, 1)
        ) / context + rng.normal(0, 0.05, projections.shape)
        return model

    def _parts(
        self, flat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, stacked projection matrices, output embeddings and biases."""
        num_units = len(self.prior)
        inputs, outputs, projections = np.split(
            flat[num_units:].reshape(-1, self.dimensions), [num_units, 2 * num_units]
        )
        return inputs, projections, outputs, flat[:num_units]

    def nce_gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean noise-contrastive estimation loss, with ``noise`` sampled from the prior.

        The prior is both the noise distribution and a factor of the model, so it cancels out of the odds and no
        normalisation is needed.
        """
        inputs, projections, outputs, biases = self._parts(self.parameters)
        context_vectors = inputs.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_vectors @ projections
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs.take(noise, axis=0)
        log_odds = biases - np.float32(np.log(len(noise)))
        target_error = (
            sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors) + log_odds[targets]
            )
            - 1
        )
        noise_error = sigmoid(predicted @ noise_vectors.T + log_odds[noise])
        grad_predicted = (
            target_error[:, None] * target_vectors + noise_error @ noise_vectors
        )

        gradient = np.empty_like(self.parameters)
        grad_inputs, grad_projections, grad_outputs, grad_biases = self._parts(gradient)
        units = np.concatenate([targets, noise])
        grad_inputs[:] = self._by_unit(contexts.ravel(), grad_predicted @ projections.T)
        grad_projections[:] = context_vectors.T @ grad_predicted
        grad_outputs[:] = self._by_unit(
            units,
            np.vstack([target_error[:, None] * predicted, noise_error.T @ predicted]),
        )
        grad_biases[:] = np.bincount(
            units,
            np.concatenate([target_error, noise_error.sum(axis=0)]),
            len(self.prior),
        )
        return gradient / len(targets)

    def _by_unit(self, units: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Sum ``vectors`` grouped by unit."""
        flat_indices = units[:, None] * self.dimensions + np.arange(self.dimensions)
        totals = np.bincount(
            flat_indices.ravel(), vectors.ravel(), len(self.prior) * self.dimensions
        )
        return totals.reshape(-1, self.dimensions)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, using a batched softmax over all units."""
        inputs, projections, outputs, biases = self._parts(self.parameters)
        weights = (self.prior * np.exp(biases)).astype(np.float32)
        outputs = np.ascontiguousarray(outputs.T)
        normalised_scores = np.empty(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            scores = (
                inputs.take(contexts[batch], axis=0).reshape(-1, len(projections))
                @ projections
                @ outputs
            )
            exp_scores = np.exp(scores, out=scores)
            normalised_scores[batch] = exp_scores[
                np.arange(len(exp_scores)), targets[batch]
            ] / (exp_scores @ weights)
        return np.log(normalised_scores * weights[targets])

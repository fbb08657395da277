"""A dense neural network with input scaling, evaluated in batches inside Spark tasks."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

# Matrix kernels handle remainder rows differently. Padding every chunk to a fixed size, a multiple of the common
# kernel widths, ensures that identical inputs produce bitwise-identical outputs.
_CHUNK_ROWS = 192


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-margin))


def softplus(margin: np.ndarray) -> np.ndarray:
    """Compute ln(1 + exp(margin)) without overflow."""
    return np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))


def logistic_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Compute the binary cross-entropy of a margin (logit) against a 0/1 label."""
    return softplus(margin) - label * margin


# Each activation function and its derivative, expressed in terms of the activation's output.
ACTIVATIONS = {
    "identity": (lambda z: z, lambda out: 1),
    "relu": (lambda z: np.maximum(z, 0), lambda out: out > 0),
    "tanh": (np.tanh, lambda out: 1 - out * out),
    "sigmoid": (sigmoid, lambda out: out * (1 - out)),
}


@dataclass(frozen=True, eq=False)
class DenseNetwork:
    """Fully connected network. ``parameters`` is a flat vector of each layer's weights (units x inputs), then biases.

    A network with a single sigmoid output unit is a classifier. A network whose output width equals its input width
    is an autoencoder, which reconstructs its scaled inputs.
    """

    name: str
    inputs: tuple[str, ...]
    center: np.ndarray
    spread: np.ndarray
    widths: tuple[int, ...]
    activations: tuple[str, ...]
    parameters: np.ndarray

    @property
    def is_classifier(self) -> bool:
        return self.widths[-1] == 1 and self.activations[-1] == "sigmoid"

    def with_parameters(self, parameters: np.ndarray) -> "DenseNetwork":
        return replace(self, parameters=parameters)

    def layers(
        self, vector: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's (weights, biases) as views into the parameters, or a ``vector`` with the same layout."""
        remaining = self.parameters if vector is None else vector
        layers = []
        for n_in, n_out in pairwise((len(self.inputs), *self.widths)):
            n_weights = n_in * n_out
            layers.append(
                (
                    remaining[:n_weights].reshape(n_out, n_in),
                    remaining[n_weights : n_weights + n_out],
                )
            )
            remaining = remaining[n_weights + n_out :]
        return layers

    def scale(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.center) / self.spread

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return a classifier's logits; NaN for rows with a missing input."""
        return self._before_last_activation(self.scale(rows))[:, 0]

    def squared_errors(self, rows: np.ndarray) -> np.ndarray:
        """Return an autoencoder's squared error per scaled input; all NaN for rows with a missing input."""
        scaled = self.scale(rows)
        activate, _ = ACTIVATIONS[self.activations[-1]]
        return np.square(activate(self._before_last_activation(scaled)) - scaled)

    def _before_last_activation(self, scaled: np.ndarray) -> np.ndarray:
        *hidden_layers, (output_weights, output_biases) = self.layers(
            self.parameters.astype(np.float64)
        )
        padded = np.pad(scaled, ((0, -len(scaled) % _CHUNK_ROWS), (0, 0)))
        result = np.empty((len(padded), self.widths[-1]))
        for start in range(0, len(padded), _CHUNK_ROWS):
            layer_input = padded[start : start + _CHUNK_ROWS]
            for (weights, biases), activation in zip(hidden_layers, self.activations):
                layer_input = ACTIVATIONS[activation][0](
                    layer_input @ weights.T + biases
                )
            result[start : start + _CHUNK_ROWS] = (
                layer_input @ output_weights.T + output_biases
            )
        return result[: len(scaled)]

    def loss_and_gradient(
        self,
        scaled: np.ndarray,
        labels: np.ndarray,
        dropout_mask: np.ndarray | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return a batch's mean cross-entropy (classifier) or mean squared error (autoencoder), and its gradient.

        ``dropout_mask`` multiplies the outputs of the first layer only.
        """
        layers = self.layers()
        layer_inputs, derivatives = [scaled], []
        for (weights, biases), activation in zip(layers[:-1], self.activations):
            activate, derivative_fn = ACTIVATIONS[activation]
            output = activate(layer_inputs[-1] @ weights.T + biases)
            derivative = derivative_fn(output)
            if dropout_mask is not None and not derivatives:
                output = output * dropout_mask
                derivative = derivative * dropout_mask
            layer_inputs.append(output)
            derivatives.append(derivative)

        logits = layer_inputs[-1] @ layers[-1][0].T + layers[-1][1]
        if self.is_classifier:
            loss = logistic_loss(logits, labels[:, None]).mean()
            delta = sigmoid(logits) - labels[:, None]
        else:
            activate, derivative_fn = ACTIVATIONS[self.activations[-1]]
            decoded = activate(logits)
            loss = np.square(decoded - scaled).mean()
            delta = 2 * (decoded - scaled) * derivative_fn(decoded)
        delta /= delta.size

        gradient = np.empty_like(self.parameters)
        for layer_idx, (weight_gradient, bias_gradient) in reversed(
            list(enumerate(self.layers(gradient)))
        ):
            np.matmul(delta.T, layer_inputs[layer_idx], out=weight_gradient)
            delta.sum(axis=0, out=bias_gradient)
            if layer_idx:
                delta = (delta @ layers[layer_idx][0]) * derivatives[layer_idx - 1]
        return float(loss), gradient

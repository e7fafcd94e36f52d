"""Models with a few hundred parameters, trained with full-batch gradient descent or Gauss-Newton."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit

from blendbook.models.base import ExpressionModel
from blendbook.models.features import TrainingSet, linear_score, sigmoid
from blendbook.session import register_pickle_by_value
from blendbook.sources.schemas import FEATURES

register_pickle_by_value(__name__)

# A unit's parameters are its bias and one weight per feature.
UNIT_SIZE = len(FEATURES) + 1
IS_WEIGHT = np.arange(UNIT_SIZE) > 0
TOLERANCE = 1e-13
# Training inputs are clipped to this multiple of their column's scale, which is effectively infinite for log-loss.
SATURATION = 1e10

# Maps parameters and a block of inputs to the scores and their Jacobian with respect to the parameters.
Network = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def probabilities(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def _single_unit(
    parameters: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return inputs @ parameters, inputs


def _two_relu_units(
    parameters: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the difference of two ReLU units and its Jacobian. Their softmax is the sigmoid of this difference."""
    activations = (inputs @ parameters.reshape(2, UNIT_SIZE).T).clip(0)
    return activations[:, 1] - activations[:, 0], np.hstack(
        [-inputs * (activations[:, :1] > 0), inputs * (activations[:, 1:] > 0)]
    )


def loss_and_derivatives(
    scores: np.ndarray,
    jacobian: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted row count, total log-loss, gradient and Gauss-Newton matrix as one flat vector."""
    probs = probabilities(scores)
    scaled = jacobian * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
    loss = sample_weights @ np.logaddexp(0, scores * (1 - 2 * labels))
    return np.concatenate(
        [
            sample_weights.sum(),
            loss,
            sample_weights * (probs - labels) @ jacobian,
            scaled.T @ scaled,
        ],
        None,
    )


def _exponent_stats(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the count of non-zero values and the sum of their binary exponents for each column."""
    return np.append(np.count_nonzero(inputs, axis=0), np.frexp(inputs)[1].sum(axis=0))


def _network_sums(
    network: Network,
    parameters: np.ndarray,
    scales: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    scores, jacobian = network(
        parameters, (inputs / scales).clip(-SATURATION, SATURATION)
    )
    return loss_and_derivatives(scores, jacobian, labels, np.ones(len(labels)))


def _gradient(
    parameters: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return np.append(
        len(labels), (probabilities(inputs @ parameters) - labels) @ inputs
    )


@dataclass
class NewtonSearch:
    """Newton optimiser that minimises total log-loss plus `penalties @ parameters**2 / 2`, one data pass per step."""

    best: np.ndarray
    penalties: np.ndarray
    step: np.ndarray | float = 0.0
    least: float = np.inf

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    def advance(self, sums: np.ndarray, tolerance: float) -> bool:
        """Run one iteration given `loss_and_derivatives` summed over all rows at `trial`.

        The step is halved if it increased the objective. Return True on convergence: the next step's expected
        improvement is below `tolerance` per row, or the last step changed the objective only within rounding
        error. `trial` is then the optimum.
        """
        n_params, trial = len(self.best), self.trial
        (n_rows, loss), gradient, hessian = np.split(sums, [2, 2 + n_params])
        objective = loss + self.penalties @ trial**2 / 2
        if not objective <= self.least * (1 + 1e-12):
            self.step = self.step / 2
            return False
        if objective >= self.least:
            return True
        self.best, self.least = trial, objective
        gradient = gradient + self.penalties * trial
        hessian = hessian.reshape(n_params, n_params) + np.diag(self.penalties + 1e-12)
        scale = np.sqrt(hessian.diagonal())
        scaled_hessian = hessian / np.outer(scale, scale) + 1e-10 * np.eye(n_params)
        self.step = -np.linalg.solve(scaled_hessian, gradient / scale) / scale
        return bool(abs(gradient @ self.step) < tolerance * max(n_rows, 1))


def _gauss_newton(
    training: DataFrame,
    network: Network,
    initial_params: np.ndarray,
    penalties: np.ndarray,
    max_passes: int,
    tolerance: float = 0.0,
) -> np.ndarray:
    """Fit the parameters in at most `max_passes` Gauss-Newton iterations.

    If `tolerance` is set, raise ArithmeticError when the fit does not converge.

    Columns are divided by a power of two near their geometric mean to avoid overflow when squared. The penalties
    are rescaled to match, so the optimisation problem is unchanged.
    """
    with TrainingSet(training) as training_set:
        nonzero_counts, exponent_sums = training_set.total(_exponent_stats).reshape(
            2, -1
        )
        scales = 2 ** np.floor(exponent_sums / nonzero_counts.clip(1) - 1).clip(0)
        inverse_scales = np.resize(1 / scales, len(initial_params))
        search = NewtonSearch(
            initial_params / inverse_scales, penalties * inverse_scales**2
        )
        for _ in range(max_passes):
            if search.advance(
                training_set.total(
                    partial(_network_sums, network, search.trial, scales)
                ),
                tolerance,
            ):
                return search.trial * inverse_scales
    if tolerance:
        raise ArithmeticError(f"The fit did not converge in {max_passes} passes.")
    return search.best * inverse_scales


@dataclass(frozen=True)
class LogisticModel(ExpressionModel):
    """Logistic regression on unscaled features, with a ridge penalty on all but the intercept."""

    penalty: float = 1.0
    tolerance: float = TOLERANCE
    max_passes: int = 100

    def fit(self, training: DataFrame) -> dict:
        initial_params = np.zeros(UNIT_SIZE)
        penalties = self.penalty * IS_WEIGHT
        parameters = _gauss_newton(
            training,
            _single_unit,
            initial_params,
            penalties,
            self.max_passes,
            self.tolerance,
        )
        return {"unit": parameters.tolist()}

    def probability(self, artifact: dict) -> Column:
        return sigmoid(linear_score(artifact["unit"]))


@dataclass(frozen=True)
class MomentumSigmoidModel(ExpressionModel):
    """A single sigmoid unit trained for a fixed number of full-batch gradient descent steps with momentum."""

    steps: int = 2
    learning_rate: float = 0.001
    momentum: float = 0.9
    start: Sequence[float] = (0.0,) * UNIT_SIZE

    def fit(self, training: DataFrame) -> dict:
        parameters = np.array(self.start, float)
        velocity = np.zeros(UNIT_SIZE)
        with TrainingSet(training) as training_set:
            for _ in range(self.steps):
                sums = training_set.total(partial(_gradient, parameters))
                velocity = self.momentum * velocity + sums[1:] / max(sums[0], 1)
                parameters = parameters - self.learning_rate * velocity
        return {"unit": parameters.tolist()}

    def probability(self, artifact: dict) -> Column:
        return sigmoid(linear_score(artifact["unit"]))


@dataclass(frozen=True)
class SoftmaxNetModel(ExpressionModel):
    """A dense layer of two rectified linear units followed by a softmax.

    Both units are initialised with a positive bias to avoid dead ReLUs at the start of training.
    """

    passes: int = 10
    weight_decay: float = 1.0
    initial_bias: float = 2.0

    def fit(self, training: DataFrame) -> dict:
        initial_params = np.tile(self.initial_bias * ~IS_WEIGHT, 2)
        penalties = np.tile(self.weight_decay * IS_WEIGHT, 2)
        parameters = _gauss_newton(
            training, _two_relu_units, initial_params, penalties, self.passes
        )
        return {"units": parameters.reshape(2, UNIT_SIZE).tolist()}

    def probability(self, artifact: dict) -> Column:
        negative, positive = (
            greatest(linear_score(unit), lit(0.0)) for unit in artifact["units"]
        )
        return sigmoid(positive - negative)

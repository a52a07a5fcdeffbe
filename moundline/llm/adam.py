"""Adam optimiser for small models trained on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.99


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update `parameters` in place with Adam, decaying the learning rate towards zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, num_steps + 1):
        bias_correction = (1 - _SECOND_MOMENT_DECAY**step) ** 0.5 / (
            1 - _FIRST_MOMENT_DECAY**step
        )
        step_size = (
            rate * bias_correction * min(1, 2 * (num_steps - step + 1) / num_steps)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _FIRST_MOMENT_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

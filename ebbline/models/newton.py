"""Newton's method for the smooth convex losses of models with few coefficients."""

from collections.abc import Callable, Generator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

_MAX_PASSES = 200
_RELATIVE_TOLERANCE = 1e-11


class TaylorExpansion(NamedTuple):
    """The loss, gradient and Hessian evaluated at one point."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def minimize(
    evaluate_loss: Callable[[np.ndarray], TaylorExpansion], penalties: np.ndarray
) -> np.ndarray:
    """Return the coefficients that minimise a loss plus ``sum(penalties * coefficients ** 2) / 2``.

    Each call to ``evaluate_loss`` is a pass over the data, and convergence usually takes fewer than
    ten. The step size is halved whenever a step fails to reduce the loss.
    """
    return minimize_together(lambda points: [evaluate_loss(points[0])], [penalties])[0]


def minimize_together(
    evaluate_losses: Callable[[Mapping[int, np.ndarray]], Sequence[TaylorExpansion]],
    penalties: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Run ``minimize`` on several losses, sharing each pass among those yet to converge.

    ``evaluate_losses`` receives points keyed by loss index and must return results in that order.
    """
    solvers = [*map(_newton_search, penalties)]
    optima = {}
    points = dict(enumerate(map(next, solvers)))
    while points:
        for i, expansion in zip([*points], evaluate_losses(dict(points)), strict=True):
            try:
                points[i] = solvers[i].send(expansion)
            except StopIteration as stop:
                optima[i] = stop.value
                del points[i]
    return [optima[i] for i in range(len(solvers))]


def _newton_search(
    penalties: np.ndarray,
) -> Generator[np.ndarray, TaylorExpansion, np.ndarray]:
    """Yield points to evaluate, receive their expansions via ``send``, and return the optimum."""

    def evaluate_objective(
        point: np.ndarray,
    ) -> Generator[np.ndarray, TaylorExpansion, TaylorExpansion]:
        loss, gradient, hessian = yield point
        l2_grad = penalties * point
        return TaylorExpansion(
            loss + l2_grad @ point / 2, gradient + l2_grad, hessian + np.diag(penalties)
        )

    point = np.zeros(len(penalties))
    current, step_size = (yield from evaluate_objective(point)), 1.0
    for _ in range(_MAX_PASSES):
        step = -np.linalg.solve(current.hessian, current.gradient)
        if -current.gradient @ step <= _RELATIVE_TOLERANCE * max(abs(current.loss), 1):
            return point + step
        candidate = yield from evaluate_objective(point + step_size * step)
        if np.isfinite(candidate.loss) and candidate.loss < current.loss:
            point, current, step_size = point + step_size * step, candidate, 1.0
        else:
            step_size /= 2
    raise ArithmeticError(f"no convergence in {_MAX_PASSES} passes")

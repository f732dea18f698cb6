"""Helpers for iterating a fit to convergence and reporting when it fails to converge."""

import logging
from collections.abc import Callable, Iterator

import numpy as np

logger = logging.getLogger(__name__)

MAX_REWEIGHTINGS = 100
MISFIT_TOLERANCE_M = 1e-3

_RELATIVE_TOLERANCE = 1e-3


def iterations(model_name: str, max_iterations: int) -> Iterator[int]:
    """Yield iteration indices for a loop that breaks on convergence. Log a warning if the iterations run out."""
    yield from range(max_iterations)
    logger.warning(
        "%s did not settle in %d iterations; the last estimate is used",
        model_name,
        max_iterations,
    )


def fit_tracks_irls(
    refit: Callable[[np.ndarray, np.ndarray], np.ndarray], residuals: np.ndarray
) -> np.ndarray:
    """Refit each track until its residuals converge, and return a boolean mask of the converged tracks.

    ``refit`` takes track indices and their residuals, stores the updated fits and returns the new residuals.
    Convergence is checked per track, so a track's result does not depend on the others in its batch.
    """
    converged = np.zeros(len(residuals), bool)
    for _ in range(MAX_REWEIGHTINGS):
        active = np.flatnonzero(~converged)
        if not len(active):
            break
        prev_residuals, residuals[active] = residuals[active], refit(
            active, residuals[active]
        )
        converged[active] = np.isclose(
            prev_residuals, residuals[active], _RELATIVE_TOLERANCE, MISFIT_TOLERANCE_M
        ).all(axis=1)
    return converged

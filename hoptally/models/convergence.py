"""Convergence warnings for iterative model fitting."""

from __future__ import annotations

import logging

log = logging.getLogger(__name__)


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    """Log a warning if a fit stopped at its iteration limit rather than at its tolerance."""
    if iterations >= max_iterations:
        log.warning("%s has not converged in %d iterations", model_name, max_iterations)

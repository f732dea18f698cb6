"""The annual cycle of ice speed, fitted jointly across all stakes."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.models.convergence import iterations
from firnflow.models.trials import build_backtest_trials
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

RADIANS_PER_DAY = 2 * math.pi / 365.25
MAX_REWEIGHTINGS = 30

_STEADY_PACE = np.array([1.0, 0.0, 0.0])
_TOLERANCE = 2e-3

# Floating-point sums vary in their last bits with row order. Rounding keeps the model reproducible.
_COEFFICIENT_DECIMALS = 6


def horizon_integrals() -> Column:
    """Integrate the constant, annual cosine and annual sine terms over a trial's horizon, in days."""
    end_phase = F.unix_date(F.col("observed.fix_date")) * RADIANS_PER_DAY
    start_phase = end_phase - F.col("days") * RADIANS_PER_DAY
    harmonics = (
        F.sin(end_phase) - F.sin(start_phase),
        F.cos(start_phase) - F.cos(end_phase),
    )
    return F.array(
        F.col("days").cast("double"),
        *(harmonic / RADIANS_PER_DAY for harmonic in harmonics),
    )


def effective_days(integrals: Column, coefficients: np.ndarray) -> Column:
    """Return the seasonally adjusted horizon as the equivalent number of days at a stake's recent velocity."""
    return sum(
        integrals[term] * float(coefficient)
        for term, coefficient in enumerate(coefficients)
    )


def fit_seasonal_cycle(tracks: DataFrame, settings: Settings = DEFAULTS) -> np.ndarray:
    """Fit the seasonal multiplier on recent velocity, and return its mean, cosine and sine coefficients.

    Uses robust regression over all backtest trials. Each reweighting iteration runs one aggregation that returns
    twelve sums. Falls back to constant velocity if there is no data.
    """
    trials = checkpoint_rows(
        build_backtest_trials(tracks, settings).select(
            horizon_integrals().alias("integrals"),
            *(
                (F.col(f"pace_{axis}") / F.col("tolerance")).alias(f"pace_{axis}")
                for axis in "xy"
            ),
            *(
                (
                    (F.col("observed")[a] - F.col(f"start_{a}")) / F.col("tolerance")
                ).alias(f"moved_{a}")
                for a in "xy"
            ),
        )
    )
    integrals = F.col("integrals")
    terms = range(len(_STEADY_PACE))
    speed_squared = sum(F.pow(f"pace_{axis}", 2.0) for axis in "xy")
    velocity_dot_displacement = sum(
        F.col(f"pace_{axis}") * F.col(f"moved_{axis}") for axis in "xy"
    )

    coefficients = _STEADY_PACE
    for _ in iterations("The seasonal cycle", MAX_REWEIGHTINGS):
        adjusted_days = effective_days(integrals, coefficients)
        sq_residual = sum(
            F.pow(F.col(f"moved_{axis}") - F.col(f"pace_{axis}") * adjusted_days, 2.0)
            for axis in "xy"
        )
        weighted_terms = [F.col("weight") * integrals[term] for term in terms]
        gram_matrix, rhs = (
            trials.withColumn("weight", F.pow(1 + sq_residual, -2.0))
            .select(
                F.array(
                    *(
                        F.sum(row * integrals[term] * speed_squared)
                        for row in weighted_terms
                        for term in terms
                    )
                ),
                F.array(
                    *(F.sum(row * velocity_dot_displacement) for row in weighted_terms)
                ),
            )
            .first()
        )
        if rhs[0] is None:
            break
        # Regularise towards constant velocity with unit weight to keep the fit stable when there is little history.
        solution = np.linalg.solve(
            np.reshape(gram_matrix, (len(terms), -1)) + np.eye(len(terms)),
            rhs + _STEADY_PACE,
        )
        prev_coefficients = coefficients
        coefficients = solution.round(_COEFFICIENT_DECIMALS)
        if np.abs(coefficients - prev_coefficients).max() < _TOLERANCE:
            break
    return coefficients

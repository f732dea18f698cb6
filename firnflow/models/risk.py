"""Estimate the probability that a monitored stake has no fix in the next campaign.

Training data comes from stakes in past campaigns that met the same criteria as the currently predicted ones:
measured in the closing survey, with a known velocity. Low stakes melt out and fast ones fall into crevasses, so
the model is a logistic regression on point-in-time height, speed and age. Spark aggregates the outcomes into
narrow feature bins, and the regression is fitted to the counts.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.dates import season_year
from firnflow.functions.labels import source_order_to_year
from firnflow.functions.numeric import round_to_bin_centre, planar_length
from firnflow.functions.tracks import (
    array_median,
    days_between_points,
    last_point,
    median_rate,
)
from firnflow.models.convergence import iterations
from firnflow.operators.forecast import is_predicted
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

MAX_NEWTON_STEPS = 100

# Bin widths for typical values. Bins widen for extreme values, keeping the bin count small for any range.
_BAND_WIDTHS = {"height": 25.0, "log_speed": 0.2, "age": 1.0}
_BAND_GROWTH = 0.02
_RIDGE = 5.0
_TOLERANCE = 1e-10
_COEFFICIENT_DECIMALS = 9


def loss_risk(
    stakes: DataFrame, holdout: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``risk`` for each predicted row of ``with_status`` and whether it is missing from the hold-out."""
    stakes = checkpoint_rows(
        stakes.select("stake_id", "track", "surveys", "prediction_status")
    )
    risk = _fit_risk_model(_count_historical_outcomes(stakes, settings))
    holdout_stakes = (
        holdout.select("stake_id").distinct().withColumn("seen_again", F.lit(True))
    )
    return (
        stakes.where(is_predicted())
        .select("stake_id", *_build_binned_features(F.col("track"), settings))
        .join(holdout_stakes, "stake_id", "left")
        .select(
            "stake_id", risk.alias("risk"), F.isnull("seen_again").alias("went_missing")
        )
    )


def _build_binned_features(track: Column, settings: Settings) -> list[Column]:
    """Return a track's features, each rounded to its bin centre. The height is null if no fix has one."""
    features = {
        "height": array_median(F.array_compact(track["z"])),
        "log_speed": F.log1p(
            planar_length(*(median_rate(track, axis) for axis in "xy"))
            * settings.days_per_year
        ),
        "age": days_between_points(track[0], last_point(track))
        / settings.days_per_year,
    }
    return [
        round_to_bin_centre(features[name], width, _BAND_GROWTH).alias(name)
        for name, width in _BAND_WIDTHS.items()
    ]


def _count_historical_outcomes(stakes: DataFrame, settings: Settings) -> DataFrame:
    """Count stakes in past closing surveys and those missing from the next campaign, grouped by feature bins."""
    # Safe to collect: file names allow at most three survey orders per year over a hundred years.
    survey_orders = stakes.select(F.explode("surveys").alias("order"))
    last_order_by_year = dict(
        survey_orders.groupBy(source_order_to_year(F.col("order")))
        .agg(F.max("order"))
        .collect()
    )
    training_orders = [
        order
        for year, order in last_order_by_year.items()
        if year + 1 in last_order_by_year
    ]

    year = source_order_to_year(F.col("order"))
    observed_next_year = F.exists(
        "surveys", lambda order: source_order_to_year(order) == year + 1
    )
    return (
        stakes.withColumn("order", F.explode("surveys"))
        .where(F.col("order").isin(training_orders))
        .where(season_year(F.get("track", settings.min_segments)["fix_date"]) <= year)
        .withColumn(
            "track", F.filter("track", lambda fix: season_year(fix["fix_date"]) <= year)
        )
        .groupBy(*_build_binned_features(F.col("track"), settings))
        .agg(
            F.count("*").alias("n_stakes"),
            F.count_if(~observed_next_year).alias("n_missing"),
        )
    )


def _fit_risk_model(outcomes: DataFrame) -> Column:
    """Fit a logistic regression with a linear and a quadratic term per feature, and return it as an expression."""
    counts = (
        outcomes.toArrow()
        .sort_by([(name, "ascending") for name in _BAND_WIDTHS])
        .to_pandas()
    )
    n_stakes = counts["n_stakes"].to_numpy()
    n_missing = counts["n_missing"].to_numpy()

    design, terms = [np.ones(len(counts))], [F.lit(1.0)]
    for name, width in _BAND_WIDTHS.items():
        not_null = counts[name].notna().to_numpy()
        if not_null.any():
            mean = np.average(counts[name][not_null], weights=n_stakes[not_null])
            scale = max(
                width,
                np.average(
                    (counts[name][not_null] - mean) ** 2, weights=n_stakes[not_null]
                )
                ** 0.5,
            )
            # Apply tanh so that outliers cannot dominate the fit or a prediction.
            scaled = np.tanh(
                (counts[name].fillna(mean).to_numpy() - mean) / (2 * scale)
            )
            term = F.tanh(
                (F.coalesce(name, F.lit(float(mean))) - float(mean)) / float(2 * scale)
            )
            design += [scaled, scaled**2]
            terms += [term, term * term]
    design = np.column_stack(design)

    prior = np.zeros(len(terms))
    prior[0] = np.log((n_missing.sum() + 1) / (n_stakes.sum() - n_missing.sum() + 1))
    weights = prior
    for _ in iterations("The loss risk", MAX_NEWTON_STEPS):
        p_missing = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (n_missing - n_stakes * p_missing) - _RIDGE * (
            weights - prior
        )
        hessian = design.T @ (
            design * (n_stakes * p_missing * (1 - p_missing))[:, None]
        ) + _RIDGE * np.eye(len(terms))
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    log_odds = sum(
        term * weight
        for term, weight in zip(terms, weights.round(_COEFFICIENT_DECIMALS).tolist())
    )
    return 1 / (1 + F.exp(-log_odds))

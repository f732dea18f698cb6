"""Queries that forecast positions and validate them against the holdout."""

from pyspark.sql import DataFrame, SparkSession

from firnflow.operators import forecast, sensitivity, validation
from firnflow.queries import inputs
from firnflow.sources.tables import read_table


def prediction_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stake is eligible for a forecast and, if not, why."""
    return forecast.prediction_status(inputs.stakes(spark, folder))


def position_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Extrapolate each monitored stake from its last position to the target date."""
    return forecast.position_forecast(inputs.stakes(spark, folder))


def forecast_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a point-in-time forecast for each request, using only the history up to its cutoff date."""
    requests = read_table(spark, folder, "forecast_requests")
    return forecast.forecast_as_of(
        requests, inputs.cleaning(spark, folder).day_states(requests)
    )


def forecasts_from_rejected_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Find forecasts that start from a fix rejected during cleaning, and measure the resulting position shift."""
    return forecast.forecasts_from_rejected_fixes(inputs.stakes(spark, folder))


def validation_details(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stake's forecast with its first holdout observation."""
    return validation.validation_details(inputs.load_holdout_pairs(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean errors, RMSE and the exact median error over the holdout."""
    return validation.validation_summary(validation_details(spark, folder))


def holdout_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stake was validated and, if not, why it was excluded."""
    return validation.holdout_exclusions(
        inputs.histories(spark, folder), inputs.holdout(spark, folder)
    )


def validation_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate holdout error and bias by glacier and prediction status, with subtotals."""
    pairs = validation.build_holdout_pairs(
        inputs.stakes(spark, folder), inputs.holdout(spark, folder)
    )
    return validation.validation_breakdown(pairs)


def worst_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each glacier's 20 largest forecast errors and their share of its total squared error."""
    return validation.worst_forecasts(validation_details(spark, folder))


def forecast_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate four velocity estimators on the same stakes."""
    return validation.forecast_model_comparison(
        inputs.load_holdout_pairs(spark, folder)
    )


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each accepted fix from the preceding ones and report errors by year and horizon."""
    return validation.rolling_backtest(inputs.tracks(spark, folder))


def speed_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fixes retained by cleaning and the forecast accuracy across six speed limits."""
    return sensitivity.speed_limit_sweep(
        inputs.cleaning(spark, folder), inputs.holdout(spark, folder)
    )

"""Approximate aggregations based on mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.labels import glacier_group
from firnflow.operators.coverage import distinct_campaigns_subquery, get_campaign_visits
from firnflow.settings import DEFAULTS, Settings

# A theta sketch keeps about 2^14 hashes, for a standard error of 0.8%. Smaller sets are counted exactly.
_LOG_SKETCH_ENTRIES = 14


def _approx_quantile_columns(
    column: str, probabilities: dict[str, float], rank_error: float
) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(probabilities.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def approx_error_quantiles(details: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 hold-out error to within ``rank_error``. Empty input returns no rows."""
    quantiles = _approx_quantile_columns(
        "err_dist_m", {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}, rank_error
    )
    return details.agg(F.count("*").alias("n_stakes"), *quantiles).filter(
        F.col("n_stakes") > 0
    )


def approx_speed_quantiles(
    segments: DataFrame, settings: Settings = DEFAULTS, rank_error: float = 0.002
) -> DataFrame:
    """Estimate daily segment speed quantiles per glacier and calendar year, to help tune the speed limit."""
    quantiles = _approx_quantile_columns(
        "daily_segment_speed", {"p10": 0.1, "p50": 0.5, "p95": 0.95}, rank_error
    )
    return segments.groupBy(
        glacier_group(settings), F.year("date_end").alias("year")
    ).agg(F.count("*").alias("n_segments"), *quantiles)


def campaign_sketches(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each campaign's row count and ``stakes``, a theta sketch of its stake ids.

    The ids are hashed first because the sketch would skip an empty string.
    """
    return (
        get_campaign_visits(fixes, settings)
        .groupBy("campaign")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(F.xxhash64("stake_id"), _LOG_SKETCH_ENTRIES).alias(
                "stakes"
            ),
        )
        .filter(F.col("campaign").isNotNull())
    )


def _cross_join_campaigns(sketches: DataFrame) -> DataFrame:
    """Pair each campaign's sketch with every campaign name, added as the column ``other``."""
    return sketches.withColumn(
        "other", distinct_campaigns_subquery(sketches)
    ).withColumn("other", F.explode("other"))


def approx_stake_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-campaign and cumulative distinct stake counts from ``campaign_sketches``."""
    is_same_campaign = F.col("campaign") == F.col("other")
    return (
        _cross_join_campaigns(sketches)
        .filter(F.col("campaign") <= F.col("other"))
        .groupBy("other")
        .agg(
            F.max(F.when(is_same_campaign, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_campaign, F.theta_sketch_estimate("stakes"))).alias(
                "approx_stakes"
            ),
            F.theta_sketch_estimate(
                F.theta_union_agg("stakes", _LOG_SKETCH_ENTRIES)
            ).alias("approx_stakes_to_date"),
        )
        .withColumnRenamed("other", "campaign")
    )


def approx_campaign_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct stakes shared by each pair of campaigns from ``campaign_sketches``."""
    return (
        _cross_join_campaigns(sketches)
        .filter(F.col("campaign") != F.col("other"))
        .groupBy(
            F.least("campaign", "other").alias("campaign_a"),
            F.greatest("campaign", "other").alias("campaign_b"),
        )
        .agg(
            F.theta_sketch_estimate(F.theta_intersection_agg("stakes")).alias(
                "approx_shared"
            )
        )
    )

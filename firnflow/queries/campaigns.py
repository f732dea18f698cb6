"""Queries on campaign coverage and the lifecycle of the stake network."""

from pyspark.sql import DataFrame, SparkSession

from firnflow.operators import coverage, monitoring
from firnflow.queries import inputs


def file_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the campaign, phase and survey order from each source file name."""
    return coverage.file_campaigns(inputs.fixes(spark, folder))


def recent_campaign_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stakes measured in all of the most recent campaigns."""
    return coverage.recent_campaign_coverage(
        coverage.collect_stake_campaigns(inputs.fixes(spark, folder))
    )


def campaign_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the runs of consecutive campaigns that a stake missed before it was measured again."""
    return coverage.campaign_gaps(inputs.fixes(spark, folder))


def network_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per campaign, the stakes first seen, retained, returning after a gap, and reported new or lost."""
    return coverage.network_turnover(
        inputs.fixes(spark, folder), inputs.notes(spark, folder)
    )


def stake_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stake survival curve for each glacier, with age measured in campaigns."""
    return coverage.stake_survival(inputs.stakes(spark, folder))


def first_lost_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date, source file and comment of each stake's first loss report."""
    return monitoring.first_lost_reports(inputs.notes(spark, folder))


def replacement_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each replacement stake back to the original stake at its location."""
    return monitoring.replacement_chains(inputs.notes(spark, folder))

"""Data quality checks for source files and fixes."""

from pyspark.sql import DataFrame, SparkSession

from firnflow.operators import quality, sensitivity
from firnflow.queries import inputs


def file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fixes kept and rejected by cleaning for each source file."""
    return quality.file_quality(
        inputs.cleaning(spark, folder).verdicts(carry=["z", "source_file"])
    )


def copied_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate files ingested under a different name."""
    return quality.copied_files(inputs.fixes(spark, folder))


def same_day_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the spread of each stake's same-day fixes to assess GPS repeatability and detect conflicts."""
    return quality.same_day_spread(inputs.fixes(spark, folder))


def campaign_date_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find fixes dated outside their source file's campaign, for example because of a mistyped year."""
    return quality.campaign_date_mismatches(inputs.fixes(spark, folder))


def height_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find height outliers, which the horizontal speed filter does not detect."""
    return quality.height_jumps(inputs.tracks(spark, folder))


def suspect_first_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Find stakes whose first fix, which cleaning always keeps, is likely an outlier."""
    return sensitivity.suspect_first_fixes(inputs.cleaning(spark, folder))


def swapped_axis_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers explained by swapped easting and northing values."""
    return quality.swapped_axis_fixes(inputs.cleaning(spark, folder).verdicts())


def mislabelled_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers that are likely a neighbouring stake's position recorded under the wrong stake ID."""
    return quality.mislabelled_fixes(inputs.cleaning(spark, folder).verdicts())

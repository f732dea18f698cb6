"""Campaign coverage: which stakes were measured in which campaigns, based on raw, uncleaned fixes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.labels import (
    parse_campaign,
    file_labels,
    glacier_group,
    source_order_to_year,
)
from firnflow.functions.text import contains_ignore_case
from firnflow.operators.forecast import LOST
from firnflow.operators.monitoring import NOTE_COLUMNS
from firnflow.schemas import require_columns
from firnflow.settings import DEFAULTS, Settings


def file_campaigns(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each source file's row count and the campaign, phase and survey order parsed from its name."""
    require_columns(fixes, ["source_file"], "fixes")
    file_counts = fixes.groupBy("source_file").agg(F.count("*").alias("n_rows"))
    return file_counts.select(
        "source_file", *file_labels("source_file", settings), "n_rows"
    )


def get_campaign_visits(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each row's ``stake_id`` and ``campaign``. The campaign is null if the file name contains none."""
    require_columns(fixes, ["stake_id", "source_file"], "fixes")
    return fixes.select(
        "stake_id", parse_campaign("source_file", settings).alias("campaign")
    )


def distinct_campaigns_subquery(visits: DataFrame) -> Column:
    """Return a scalar subquery of the distinct campaigns in ascending order. Their format allows at most 10,000."""
    return visits.select(F.sort_array(F.collect_set("campaign"))).scalar()


def count_fixes_by_campaign(
    fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per stake with ``counts``, a map from campaign to row count."""
    entry = F.when(F.isnotnull("campaign"), F.struct("campaign", "count"))
    return (
        get_campaign_visits(fixes, settings)
        .groupBy("stake_id", "campaign")
        .count()
        .repartition("stake_id")
        .groupBy("stake_id")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
    )


def campaign_summary(counts: DataFrame) -> DataFrame:
    """Explode ``count_fixes_by_campaign`` output to one row per stake and known campaign, including missed ones.

    Stakes are range-partitioned by id before the explode, so sorting the result needs no shuffle.
    The input is read three times, so checkpoint it.
    """
    n_fixes = F.coalesce(F.try_element_at("counts", F.col("campaign")), F.lit(0))
    status = (
        F.when(n_fixes == 0, "NO_DATA")
        .when(n_fixes == 1, "ONE_MEASUREMENT")
        .otherwise("MULTIPLE_MEASUREMENTS")
    )
    return (
        counts.repartitionByRange("stake_id")
        .withColumn(
            "campaigns",
            distinct_campaigns_subquery(
                counts.select(F.explode(F.map_keys("counts")).alias("campaign"))
            ),
        )
        .select("stake_id", "counts", F.explode("campaigns").alias("campaign"))
        .select(
            "stake_id",
            "campaign",
            n_fixes.alias("n_measurements"),
            status.alias("status"),
        )
    )


def collect_stake_campaigns(
    fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per stake with ``seen``, the sorted array of its distinct campaigns."""
    campaigns = F.sort_array(F.collect_set("campaign"))
    return (
        get_campaign_visits(fixes, settings)
        .groupBy("stake_id")
        .agg(campaigns.alias("seen"))
    )


def recent_campaign_coverage(
    stakes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with all campaigns, the most recent ones, and the number of stakes measured in every recent one.

    A stake was measured in all recent campaigns if and only if they are also its own latest campaigns. So a
    single pass is enough: count the rows of ``collect_stake_campaigns``, grouped by their latest campaigns.
    """
    n_recent = settings.recent_campaigns

    def get_latest_campaigns(campaigns: Column) -> Column:
        return F.slice(F.sort_array(campaigns, asc=False), 1, n_recent)

    pattern_counts = (
        stakes.select(
            get_latest_campaigns(F.col("seen")).alias("latest"),
            F.explode("seen").alias("campaign"),
        )
        .groupBy("latest", "campaign")
        .count()
    )
    summary = pattern_counts.agg(
        F.sort_array(F.collect_set("campaign")).alias("campaigns"),
        F.max(F.struct("latest", "count")).alias("newest"),
    )
    recent_campaigns = get_latest_campaigns(F.col("campaigns"))
    is_covered = (F.size(recent_campaigns) == n_recent) & (
        F.col("newest.latest") == recent_campaigns
    )
    return summary.select(
        "campaigns",
        F.reverse(recent_campaigns).alias("recent_campaigns"),
        F.when(is_covered, F.col("newest.count"))
        .otherwise(0)
        .alias("stakes_with_recent_campaigns"),
    )


def _with_previous_campaign(fixes: DataFrame, settings: Settings) -> DataFrame:
    """Return each stake's distinct campaigns, each with the previous campaign in which the stake was measured."""
    return (
        collect_stake_campaigns(fixes, settings)
        .select("*", F.posexplode("seen").alias("position", "campaign"))
        .select(
            "stake_id",
            "campaign",
            F.get("seen", F.col("position") - 1).alias("previous"),
        )
    )


def campaign_gaps(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find runs of consecutive known campaigns that a stake missed before it was measured again."""
    campaigns = F.col("campaigns")
    prev_pos, curr_pos = (
        F.array_position(campaigns, F.col(name)).cast("int")
        for name in ("previous", "campaign")
    )
    return (
        _with_previous_campaign(fixes, settings)
        .withColumn(
            "campaigns",
            distinct_campaigns_subquery(get_campaign_visits(fixes, settings)),
        )
        .filter(curr_pos - prev_pos > 1)
        .select(
            "stake_id",
            F.element_at(campaigns, prev_pos + 1).alias("first_missed"),
            F.element_at(campaigns, curr_pos - 1).alias("last_missed"),
            (curr_pos - prev_pos - 1).cast("long").alias("n_missed"),
        )
    )


def network_turnover(
    fixes: DataFrame, notes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stakes first seen, retained, returning after a gap, reported new and reported lost per campaign."""
    require_columns(notes, NOTE_COLUMNS, "visit notes")
    transition_counts = (
        _with_previous_campaign(fixes, settings).groupBy("campaign", "previous").count()
    )
    comment = F.col("gps_comment")
    markers = {"new": settings.new_marker, "lost": settings.lost_marker}
    report_counts = (
        notes.groupBy(
            parse_campaign("source_file", settings).alias("campaign"), "stake_id"
        )
        .agg(
            *(
                F.bool_or(contains_ignore_case(comment, marker)).alias(name)
                for name, marker in markers.items()
            )
        )
        .groupBy("campaign")
        .agg(*(F.count_if(name).alias(name) for name in markers))
        .filter(F.col("campaign").isNotNull())
    )

    def sum_or_zero(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    # Only the maximum ``previous`` value can be the immediately preceding campaign.
    campaigns = (
        transition_counts.unionByName(report_counts, allowMissingColumns=True)
        .groupBy("campaign")
        .agg(
            sum_or_zero("count").alias("n_measured"),
            sum_or_zero(F.when(F.isnull("previous"), F.col("count"))).alias("n_first"),
            F.max(F.struct("previous", "count")).alias("nearest"),
            *(sum_or_zero(name).alias(f"n_reported_{name}") for name in markers),
        )
    )
    timeline = campaigns.agg(
        F.sort_array(F.collect_list(F.struct(*campaigns.columns))).alias("timeline")
    )
    preceding_campaign = F.get(F.col("timeline.campaign"), F.col("position") - 1)
    ordered_campaigns = timeline.select(
        "timeline", F.posexplode("timeline").alias("position", "entry")
    ).select("entry.*", preceding_campaign.alias("just_before"))
    n_retained = F.when(
        F.col("nearest.previous") == F.col("just_before"), F.col("nearest.count")
    ).otherwise(0)
    return ordered_campaigns.withColumn("n_retained", n_retained).select(
        "campaign",
        "n_measured",
        "n_first",
        "n_retained",
        (F.col("n_measured") - F.col("n_first") - F.col("n_retained")).alias(
            "n_returned"
        ),
        "n_reported_new",
        "n_reported_lost",
    )


def stake_survival(stakes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each glacier's Kaplan-Meier curve, by stake age in campaigns, from ``with_status`` output.

    Stakes that are not lost are right-censored at their age. Each window partition has only one row per age.
    """
    age = (
        source_order_to_year(F.array_max("surveys"))
        - source_order_to_year(F.array_min("surveys"))
        + 1
    )
    age_counts = (
        stakes.filter(F.size("surveys") > 0)
        .groupBy(glacier_group(settings), age.alias("age"))
        .agg(
            F.count("*").alias("n_stakes"),
            F.count_if(F.col("prediction_status_detail") == LOST).alias("n_lost"),
        )
    )
    age_window = Window.partitionBy("glacier").orderBy("age")
    n_at_risk = F.sum("n_stakes").over(
        age_window.rowsBetween(0, Window.unboundedFollowing)
    )
    survival = F.product(1 - F.col("n_lost") / F.col("n_at_risk")).over(age_window)
    return age_counts.select(
        "glacier", "age", n_at_risk.alias("n_at_risk"), "n_lost"
    ).withColumn("survival", survival)

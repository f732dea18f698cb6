"""Running summaries of incoming data. Each is an aggregation, so hot keys are pre-aggregated before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.dates import days_between, utc_date
from firnflow.functions.labels import UNKNOWN, glacier_group
from firnflow.functions.tracks import point
from firnflow.operators.sheets import OPTIONAL_LOG_COLUMNS, monitoring_log, read_cells
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.keyed_table import KeyedTable
from firnflow.streaming.inputs import each_once
from firnflow.streaming.job import StreamJob


def campaign_progress(
    sheet_rows: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Maintain counts of visits, measurements, lost stakes and new stakes per survey, deduplicated by ``row_id``."""
    counts = (
        monitoring_log(read_cells(sheet_rows, settings, OPTIONAL_LOG_COLUMNS), settings)
        .select(
            "row_id",
            "campaign",
            "phase",
            "date",
            "has_measurement",
            "is_lost",
            "is_new",
        )
        .transform(each_once, "row_id")
        .fillna({"campaign": UNKNOWN, "phase": "none"})
        .groupBy("campaign", "phase")
        .agg(
            F.count("*").alias("n_visits"),
            F.count_if("has_measurement").alias("n_measurements"),
            F.count_if("is_lost").alias("n_lost"),
            F.count_if("is_new").alias("n_new"),
            F.max(F.when(F.col("has_measurement"), F.col("date"))).alias("last_date"),
        )
    )
    return StreamJob.upserting(
        counts, folder, "campaign_progress", ["campaign", "phase"]
    )


def last_positions(
    fixes: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Maintain each stake's latest raw fix and earliest fix date. An older fix never overwrites a newer one."""
    positions = (
        fixes.groupBy("stake_id")
        .agg(F.max(point("z")).alias("last"), F.min("fix_date").alias("first_date"))
        .select(
            "stake_id",
            "last.fix_id",
            "last.fix_date",
            "last.x",
            "last.y",
            "last.z",
            "first_date",
        )
    )
    return StreamJob.upserting(
        positions, folder, "last_positions", ["stake_id"], settings.table_buckets
    )


def arrival_lag(fixes: DataFrame, folder: str, late_after_days: int = 30) -> StreamJob:
    """Maintain fix counts and measurement-to-arrival lag per arrival week. Weeks start on Monday in UTC."""
    arrival_date = utc_date("received_at")
    weekly_stats = (
        fixes.select(
            "fix_id",
            F.date_sub(arrival_date, F.weekday(arrival_date)).alias("week_start"),
            days_between("fix_date", arrival_date).alias("lag"),
        )
        .transform(each_once, "fix_id")
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_if(F.col("lag") > late_after_days).alias("n_late"),
            F.avg("lag").alias("mean_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
    return StreamJob.upserting(weekly_stats, folder, "arrival_lag", ["week_start"])


def field_sessions(
    fixes: DataFrame, folder: str, settings: Settings = DEFAULTS, max_gap_days: int = 7
) -> StreamJob:
    """Maintain each glacier's field work sessions, in which consecutive fixes are at most ``max_gap_days`` apart.

    A session window would send all of a glacier's fixes to one task. Instead, the state is a count per glacier
    and day, bounded by the number of calendar days, and the sessions are recomputed from it after each batch.
    """
    daily_counts = (
        fixes.select("fix_id", glacier_group(settings), "fix_date")
        .transform(each_once, "fix_id")
        .groupBy("glacier", "fix_date")
        .count()
    )
    schema = {
        "glacier": "string",
        "first_date": "date",
        "last_date": "date",
        "n_fixes": "bigint",
    }
    table = KeyedTable(
        fixes.sparkSession, f"{folder}/field_sessions", schema, "glacier"
    )

    def recompute_sessions(all_daily_counts: DataFrame, batch_id: int) -> None:
        date_window = Window.partitionBy("glacier").orderBy("fix_date")
        gap_days = F.datediff("fix_date", F.lag("fix_date").over(date_window))
        sessions = (
            checkpoint_rows(all_daily_counts)
            .withColumn("opens", gap_days > max_gap_days)
            .withColumn("session", F.count_if("opens").over(date_window))
            .groupBy("glacier", "session")
            .agg(
                F.min("fix_date").alias("first_date"),
                F.max("fix_date").alias("last_date"),
                F.sum("count").alias("n_fixes"),
            )
        )
        table.replace_all(sessions, batch_id)

    return StreamJob(daily_counts, folder, table, recompute_sessions, "complete")

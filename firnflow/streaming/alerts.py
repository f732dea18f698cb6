"""Streaming alerts for field crews, computed as soon as the data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.dates import days_between
from firnflow.functions.labels import parse_source_order
from firnflow.functions.numeric import planar_length
from firnflow.functions.tracks import POINT_FIELDS, point
from firnflow.operators.cleaning import Cleaning
from firnflow.operators.monitoring import get_lost_reports
from firnflow.operators.validation import forecast_error
from firnflow.scale.buckets import BUCKET_COLUMN, bucket_id
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_rows,
    checkpoint_with_metrics,
)
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.append_table import AppendTable
from firnflow.sinks.keyed_table import KeyedTable
from firnflow.streaming.inputs import each_once
from firnflow.streaming.job import StreamJob

_MICROSECONDS_PER_DAY = 86_400_000_000
_EVENT_BUCKETS = 16

_FORECAST_BASIS_SCHEMA = {
    "stake_id": "string",
    "last_fix": "struct<fix_date: date, fix_id: bigint, x: double, y: double, z: double>",
    "vx": "double",
    "vy": "double",
}
_SCORE_SCHEMA = {
    "fix_id": "bigint",
    "stake_id": "string",
    "delta_t_days": "bigint",
    **dict.fromkeys(["err_x_m", "err_y_m", "err_dist_m"], "double"),
    "is_alert": "boolean",
}
_MATCH_SCHEMA = {
    "note_id": "bigint",
    "fix_id": "bigint",
    "stake_id": "string",
    "lost_order": "bigint",
    "found_order": "bigint",
    "fix_date": "date",
}


def forecast_errors(
    new_fixes: DataFrame,
    history: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    alert_m: float = 10.0,
) -> StreamJob:
    """Score each incoming fix once against its stake's forecast, and flag errors above ``alert_m``.

    Starting positions and velocities are computed from the static ``history`` on the first run and persisted.
    """
    spark = new_fixes.sparkSession
    basis = KeyedTable(
        spark,
        f"{folder}/forecast_basis",
        _FORECAST_BASIS_SCHEMA,
        "stake_id",
        settings.table_buckets,
    )
    scores = AppendTable(spark, f"{folder}/forecast_errors", _SCORE_SCHEMA)
    if basis.version() is None:
        basis.replace_all(
            Cleaning(history, settings).histories().filter(F.isnotnull("vx")), 0
        )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = prepare_lookup(batch)
        # Join from the stored table so Spark plans a batch query, which can split skewed stake partitions.
        errors = (
            basis.read(near=incoming)
            .join(incoming, "stake_id")
            .withColumns(
                {
                    "observed": point(),
                    "delta_t_days": days_between("last_fix.fix_date", "fix_date"),
                }
            )
            .filter(F.col("delta_t_days") > 0)
            .withColumns(
                {
                    f"err_{axis}_m": forecast_error(axis, F.col(f"v{axis}"))
                    for axis in "xy"
                }
            )
            .withColumn("err_dist_m", planar_length("err_x_m", "err_y_m"))
        )
        scores.append(
            errors.withColumn("is_alert", F.col("err_dist_m") > alert_m), batch_id
        )

    return StreamJob(
        each_once(new_fixes.select("stake_id", *POINT_FIELDS), "fix_id"),
        folder,
        scores,
        score_batch,
    )


def refound_stakes(
    notes: DataFrame,
    fixes: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    within_days: int = 400,
) -> StreamJob:
    """Match lost-stake reports to the stake's fixes from later surveys, received at most ``within_days`` apart.

    Either side may arrive at any time, so a stream-stream join would keep every fix in state indefinitely and send
    all fixes for a hot key to one task. Instead, both sides are stored as Parquet, organized by stake bucket and
    arrival time. Each batch reads only the relevant buckets and time range, and never reads previous matches.
    """
    spark = fixes.sparkSession
    received = F.unix_micros("received_at").alias("received")
    reports = get_lost_reports(notes, settings).select(
        "note_id", "stake_id", F.col("source_order").alias("lost_order"), received
    )
    fix_events = fixes.select(
        "fix_id",
        "stake_id",
        parse_source_order("source_file", settings).alias("found_order"),
        "fix_date",
        received,
    )
    events = reports.unionByName(fix_events, allowMissingColumns=True)
    events = events.withColumn(BUCKET_COLUMN, bucket_id("stake_id", _EVENT_BUCKETS))
    event_log = AppendTable(
        spark, f"{folder}/reports_and_fixes", dict(events.dtypes), [BUCKET_COLUMN]
    )
    matches = AppendTable(spark, f"{folder}/refound_stakes", _MATCH_SCHEMA)
    window_micros = within_days * _MICROSECONDS_PER_DAY

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        event_log.append(batch.hint("rebalance", BUCKET_COLUMN), batch_id)
        incoming, scan_bounds = checkpoint_with_metrics(
            event_log.read(after=batch_id - 1, until=batch_id).distinct(),
            first=F.min("received") - window_micros,
            last=F.max("received") + window_micros,
            buckets=F.collect_set(BUCKET_COLUMN),
        )
        existing = event_log.read(until=batch_id - 1).filter(
            F.col(BUCKET_COLUMN).isin(scan_bounds["buckets"])
        )
        existing = existing.filter(
            F.col("received").between(scan_bounds.get("first"), scan_bounds.get("last"))
        )
        # After removing redelivered rows, every pair that includes a new row is a new match.
        new = checkpoint_rows(incoming.subtract(existing))
        matches.append(
            _join_lost_and_found(new, existing.union(new), window_micros)
            .union(_join_lost_and_found(existing, new, window_micros))
            .distinct(),
            batch_id,
        )

    return StreamJob(events, folder, matches, match_batch)


def _join_lost_and_found(
    report_events: DataFrame, fix_events: DataFrame, window_micros: int
) -> DataFrame:
    period = F.floor(F.col("received") / window_micros)
    reports = (
        report_events.filter(F.isnotnull("lost_order"))
        .distinct()
        .withColumn("period", F.explode(F.sequence(period - 1, period + 1)))
        .select(
            "note_id",
            "stake_id",
            "lost_order",
            "period",
            F.col("received").alias("reported"),
        )
    )
    fixes = fix_events.select(
        "fix_id",
        "stake_id",
        "found_order",
        "fix_date",
        "received",
        period.alias("period"),
    )
    return (
        fixes.join(prepare_lookup(reports), ["stake_id", "period"])
        .filter(
            (F.col("found_order") > F.col("lost_order"))
            & (F.abs(F.col("received") - F.col("reported")) <= window_micros)
        )
        .select(*_MATCH_SCHEMA)
    )

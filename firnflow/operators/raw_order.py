"""Fixes in survey order before any cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.labels import parse_source_order
from firnflow.functions.numeric import distance
from firnflow.functions.tracks import (
    POINT_FIELDS,
    days_between_points,
    point,
    speed_between,
)
from firnflow.operators.cleaning import ClusteredFixes, split_skewed_stakes
from firnflow.scale.workspace import prepare_lookup, checkpoint_rows
from firnflow.schemas import require_columns
from firnflow.settings import DEFAULTS, Settings


def raw_trajectories(
    fixes: DataFrame | ClusteredFixes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number each stake's rows and compute the time and distance from the previous row. No rows are dropped."""
    require_columns(fixes, ["stake_id", *POINT_FIELDS], "fixes")
    regular, skewed = split_skewed_stakes(
        fixes.select("stake_id", *POINT_FIELDS), settings
    )
    numbered = _number_rows_by_key(regular, ["stake_id"])
    if skewed is not None:
        numbered = numbered.unionByName(_number_skewed_rows(skewed))

    previous, current = F.col("previous"), point()
    return numbered.select(
        "stake_id",
        "seq",
        "fix_id",
        "fix_date",
        days_between_points(previous, current).cast("long").alias("step_days"),
        distance(previous, current).alias("step_m"),
        F.coalesce(
            speed_between(previous, current) > settings.max_speed, F.lit(False)
        ).alias("too_fast"),
    )


def _number_rows_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(keys).orderBy(*POINT_FIELDS)
    return df.withColumns(
        {
            "seq": F.row_number().over(window).cast("long"),
            "previous": F.lag(point()).over(window),
        }
    )


def _number_skewed_rows(df: DataFrame) -> DataFrame:
    """Number the rows of skewed stakes within range partitions, offset by the row counts of preceding partitions.

    The input partition id is the last range key, so even identical rows are spread across partitions.
    Range boundaries are nondeterministic, so the partitioned data is checkpointed before it is used twice.
    """
    partitioned = checkpoint_rows(
        df.withColumn("block", F.spark_partition_id())
        .repartitionByRange("stake_id", *POINT_FIELDS, "block")
        .withColumn("block", F.spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy("stake_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = prepare_lookup(
        partitioned.groupBy("stake_id", "block")
        .agg(F.count("*").alias("n_rows"), F.max(point()).alias("last_point"))
        .select(
            "stake_id",
            "block",
            F.coalesce(F.sum("n_rows").over(preceding_window), F.lit(0)).alias(
                "n_before"
            ),
            F.max("last_point").over(preceding_window).alias("point_before"),
        )
    )
    return (
        _number_rows_by_key(partitioned, ["stake_id", "block"])
        .join(partition_offsets, ["stake_id", "block"])
        .select(
            *df.columns,
            (F.col("n_before") + F.col("seq")).alias("seq"),
            F.coalesce("previous", "point_before").alias("previous"),
        )
    )


def last_positions(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each stake's latest raw fix, flagged as stale if the stake missed the latest survey in the table."""
    file_order = F.col("file_order")
    fixes_with_order = fixes.withColumn(
        "file_order", parse_source_order("source_file", settings)
    )
    stakes = fixes_with_order.groupBy("stake_id").agg(
        F.max(point("z", "source_file")).alias("last"),
        F.count("*").alias("n_points"),
        F.max(F.when(file_order.isNotNull(), F.struct("fix_date", file_order)))[
            "file_order"
        ].alias("source_order"),
    )
    is_stale = (
        F.col("source_order") < fixes_with_order.select(F.max(file_order)).scalar()
    )
    return stakes.select(
        "stake_id",
        *(
            f"last.{name}"
            for name in ("fix_id", "fix_date", "x", "y", "z", "source_file")
        ),
        "n_points",
        "source_order",
        F.coalesce(is_stale, F.lit(False)).alias("is_stale"),
    )

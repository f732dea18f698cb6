"""Classify fixes during cleaning as kept, duplicate date or outlier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.tracks import (
    is_within_max_speed,
    days_between_points,
    group_by_anchor,
    speed_between,
)

KEPT = "KEPT"
DUPLICATE_DATE = "DUPLICATE_DATE"
OUTLIER = "OUTLIER"


def with_verdicts(stakes: DataFrame, max_speed: Column | float) -> DataFrame:
    """Explode each row's sorted ``points`` into rows of ``point``, ``anchor``, ``verdict`` and ``speed``."""
    passthrough_columns = [name for name in stakes.columns if name != "points"]
    anchor, point = F.col("anchor"), F.col("point")
    verdict = (
        F.when(anchor.isNull() | is_within_max_speed(anchor, point, max_speed), KEPT)
        .when(days_between_points(anchor, point) == 0, DUPLICATE_DATE)
        .otherwise(OUTLIER)
    )
    return (
        stakes.select(
            *passthrough_columns, F.inline(group_by_anchor(F.col("points"), max_speed))
        )
        .select(*passthrough_columns, "anchor", F.explode("points").alias("point"))
        .withColumns({"verdict": verdict, "speed": speed_between(anchor, point)})
    )


def verdict_counts() -> list[Column]:
    """Return the aggregate expressions ``n_kept``, ``n_duplicates`` and ``n_outliers``."""
    verdict_by_alias = {
        "n_kept": KEPT,
        "n_duplicates": DUPLICATE_DATE,
        "n_outliers": OUTLIER,
    }
    return [
        F.count_if(F.col("verdict") == verdict).alias(name)
        for name, verdict in verdict_by_alias.items()
    ]


def explode_speed_limits(max_speeds: Sequence[float]) -> Column:
    """Return a generator column, ``max_speed``, that produces one row per distinct speed limit."""
    return F.explode(F.lit(sorted({float(limit) for limit in max_speeds}))).alias(
        "max_speed"
    )

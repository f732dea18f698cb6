"""Exact medians for groups of any size.

Spark's ``median`` collects all of a group's values in one task. For large groups, this module first computes
lower and upper bounds on the middle values. Quantile sketches with a guaranteed rank error narrow the bounds
until few values lie between them. Only those values are collected, and the values below them are counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.tracks import array_median
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_NUM_QUANTILES = 1_000
_SKETCH_ACCURACY = 2 * _NUM_QUANTILES

# New bounds span at most four quantile intervals, plus the sketch's error of half an interval at each end.
_REDUCTION_PER_PASS = _NUM_QUANTILES / 5

_GLOBAL_GROUP_KEY = "whole_table"


def aggregate_with_medians(
    rows: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    *aggregates: Column,
    max_gathered: int,
) -> DataFrame:
    """Compute ``rows.groupBy(keys).agg(*aggregates)`` with additional exact median columns.

    Args:
        rows: Input DataFrame. It is checkpointed, so select only the required columns.
        keys: Non-null grouping columns. If empty, the result has one row, or none for empty input.
        medians: Mapping from each output median column to its input column. Nulls are ignored.
        aggregates: Additional aggregates, computed in the same pass.
        max_gathered: Approximate maximum number of values that a task collects per group.
    """
    if not keys:
        single_group = rows.withColumn(_GLOBAL_GROUP_KEY, F.lit(True))
        result = aggregate_with_medians(
            single_group,
            [_GLOBAL_GROUP_KEY],
            medians,
            *aggregates,
            max_gathered=max_gathered,
        )
        return result.drop(_GLOBAL_GROUP_KEY)

    rows, n_rows = checkpoint_with_count(rows)
    bounds = (
        _compute_median_bounds(rows, list(keys), list(medians.values()), max_gathered)
        if n_rows > max_gathered
        else None
    )
    if bounds is None:
        median = _collect_median
    else:
        rows, median = rows.join(bounds, list(keys), "left"), _median_within_bounds
    return rows.groupBy(*keys).agg(
        *aggregates, *(median(column).alias(name) for name, column in medians.items())
    )


def _compute_median_bounds(
    rows: DataFrame, keys: list[str], columns: list[str], max_gathered: int
) -> DataFrame | None:
    """Compute ``low`` and ``high`` bounds on each column's middle values per large group. Null means unbounded."""
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    large_groups, metrics = checkpoint_with_metrics(
        group_sizes.filter(F.col("group_rows") > max_gathered),
        largest=F.max("group_rows"),
    )
    max_candidates = metrics["largest"]
    if max_candidates is None:
        return None

    unbounded = F.lit(None).cast("struct<low: double, high: double>")
    bounds = prepare_lookup(
        large_groups.select(
            *keys, *(unbounded.alias(f"{column}_bracket") for column in columns)
        )
    )
    while max_candidates > max_gathered:
        narrowed = (
            _narrow_bounds(column).alias(f"{column}_bracket") for column in columns
        )
        bounds = prepare_lookup(rows.join(bounds, keys).groupBy(*keys).agg(*narrowed))
        max_candidates /= _REDUCTION_PER_PASS
    return bounds


def _split_by_bounds(name: str) -> tuple[Column, Column, Column, Column]:
    """Return the group's bounds, its count of values at or below ``low``, and the value if strictly within bounds."""
    value = F.col(name)
    low = F.col(f"{name}_bracket.low")
    high = F.col(f"{name}_bracket.high")
    candidate = F.when(
        (low.isNull() | (value > low)) & (high.isNull() | (value < high)), value
    )
    return F.max(low), F.max(high), F.count_if(value <= low), candidate


def _middle_ranks(name: str) -> tuple[Column, Column]:
    """Return the one-based ranks of the two middle values. They are equal for an odd count."""
    return F.shiftright(F.count(name) + 1, 1), F.shiftright(F.count(name), 1) + 1


def _narrow_bounds(name: str) -> Column:
    """Return an aggregate for tighter bounds, padded one quantile beyond the middle ranks to allow for sketch error."""
    low, high, n_below, candidate = _split_by_bounds(name)
    fractions = F.expr(
        f"array({', '.join(f'{i / _NUM_QUANTILES}d' for i in range(_NUM_QUANTILES + 1))})"
    )
    quantiles = F.percentile_approx(candidate, fractions, _SKETCH_ACCURACY)

    def to_quantile_index(rank: Column) -> Column:
        return (
            F.least(
                F.greatest(
                    F.try_divide(rank - n_below, F.count(candidate)), F.lit(0.0)
                ),
                F.lit(1.0),
            )
            * _NUM_QUANTILES
        )

    lower_rank, upper_rank = _middle_ranks(name)
    return F.struct(
        F.coalesce(
            F.get(quantiles, F.floor(to_quantile_index(lower_rank)).cast("int") - 1),
            low,
        ).alias("low"),
        F.coalesce(
            F.get(quantiles, F.ceil(to_quantile_index(upper_rank)).cast("int") + 1),
            high,
        ).alias("high"),
    )


def _collect_median(name: str) -> Column:
    return array_median(F.collect_list(name))


def _median_within_bounds(name: str) -> Column:
    """Return an aggregate for the median. A middle rank outside the collected values resolves to the nearest bound."""
    low, high, n_below, candidate = _split_by_bounds(name)
    sorted_candidates = F.sort_array(F.collect_list(candidate))

    def get_value_at(rank: Column) -> Column:
        position = rank - n_below
        return (
            F.when(position <= 0, low)
            .when(position > F.count(candidate), high)
            .otherwise(F.element_at(sorted_candidates, position.cast("int")))
        )

    lower_rank, upper_rank = _middle_ranks(name)
    return get_value_at(lower_rank) / 2 + get_value_at(upper_rank) / 2

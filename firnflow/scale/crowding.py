"""Utilities for detecting skewed keys and balancing work across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.scale.workspace import prepare_lookup

MAX_LISTED_KEYS = 1_000
COPIES_PER_CHUNK = 100_000


def split_skewed_keys(
    rows: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by a non-null key into ``(non_skewed, skewed)``. ``skewed`` is None if no key is skewed.

    Each non-skewed key has at most ``max_rows`` rows, so it fits in a single task. With up to ``MAX_LISTED_KEYS``
    skewed keys, the split uses a filter that can be pushed down to the scan. Otherwise it uses a join.
    """
    skewed_keys = (
        rows.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    )
    collected_keys = [
        row[key] for row in skewed_keys.orderBy(key).head(MAX_LISTED_KEYS + 1)
    ]
    if len(collected_keys) <= MAX_LISTED_KEYS:
        return split_known_skewed_keys(rows, key, collected_keys)
    skewed_keys = prepare_lookup(skewed_keys)
    return rows.join(skewed_keys, key, "left_anti"), rows.join(
        skewed_keys, key, "left_semi"
    )


def split_known_skewed_keys(
    rows: DataFrame, key: str, skewed_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows like ``split_skewed_keys``, using a known list of skewed keys."""
    if not skewed_keys:
        return rows, None
    return rows.filter(~F.col(key).isin(*skewed_keys)), rows.filter(
        F.col(key).isin(*skewed_keys)
    )


def skew_aware_left_join(
    rows: DataFrame, table: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Left-join rows to a table of any size that is unique on a non-null join key.

    Few keys have more than ``max_rows`` rows, so those are joined separately against a lookup of their table rows.
    """
    non_skewed, skewed = split_skewed_keys(rows, key, max_rows)
    joined = non_skewed.join(table, key, "left")
    if skewed is None:
        return joined
    skewed_lookup = prepare_lookup(table.join(skewed.select(key).distinct(), key))
    return joined.unionByName(skewed.join(skewed_lookup, key, "left"))


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_column``, which must be at least 1.

    That column is replaced by a zero-based ``copy`` index. Large counts are split across tasks.
    """
    last_index = F.col(count_column) - 1
    chunk_start = F.col("chunk_start")
    return (
        rows.withColumn(
            "chunk_start",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(*rows.columns, "chunk_start")
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    chunk_start, F.least(last_index, chunk_start + COPIES_PER_CHUNK - 1)
                )
            ),
        )
        .drop(count_column, "chunk_start")
    )


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cluster cores. Use before expensive per-row work."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= cores else scan.repartition(cores)


def repartition_for_compute(
    rows: DataFrame, keys: list[str], min_tasks: int = 1
) -> DataFrame:
    """Repartition small, compute-heavy data. An explicit partition count prevents AQE from coalescing it.

    The count is the larger of ``spark.sql.shuffle.partitions`` and ``min_tasks``.
    """
    return rows.repartition(
        max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_tasks),
        *keys,
    )

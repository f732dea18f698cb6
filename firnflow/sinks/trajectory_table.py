"""Fixes stored as a bucketed, sorted Spark table, so that per-stake trajectory processing needs no shuffle.

The data is shuffled once, at write time, which pays off when the history is cleaned or summarised more than
once. Skewed stakes would produce oversized buckets, so they are stored separately, spread across many files.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from firnflow.functions.tracks import POINT_FIELDS
from firnflow.operators.cleaning import FIX_COLUMNS, ClusteredFixes, split_skewed_stakes
from firnflow.schemas import require_columns
from firnflow.settings import DEFAULTS, Settings
from firnflow.sinks.editions import SnapshotStore, get_current_snapshot
from firnflow.sources.filesystem import exists, literal_glob, read_text, write_text

ROWS_PER_BUCKET = 4_000_000

_SORT_COLUMNS = ("stake_id", *POINT_FIELDS)
_ORDINARY = "ordinary"
_CROWDED = "crowded"
_LAYOUT = "_layout.json"


def store_trajectories(
    fixes: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> ClusteredFixes:
    """Publish all rows and columns of ``fixes`` as a new snapshot with one file per bucket, then open it."""
    require_columns(fixes, FIX_COLUMNS, "fixes")
    spark = fixes.sparkSession
    regular_df, skewed_df = split_skewed_stakes(fixes, settings)
    n_buckets = max(
        fixes.count() // ROWS_PER_BUCKET, spark.sparkContext.defaultParallelism
    )
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with SnapshotStore(spark, folder).drafting() as snapshot:
        writer = (
            regular_df.repartition(n_buckets, "stake_id")
            .write.bucketBy(n_buckets, "stake_id")
            .sortBy(*_SORT_COLUMNS)
        )
        writer.saveAsTable(
            _table_name(snapshot), "parquet", path=f"{snapshot}/{_ORDINARY}"
        )
        if skewed_df is not None:
            skewed_df.hint("rebalance").write.parquet(f"{snapshot}/{_CROWDED}")
        write_text(
            spark,
            f"{snapshot}/{_LAYOUT}",
            json.dumps({"columns": fixes.schema.toDDL(), "buckets": n_buckets}),
        )
    return open_trajectories(spark, folder)


def open_trajectories(spark: SparkSession, folder: str) -> ClusteredFixes:
    """Load the stored fixes for use with ``Cleaning``, ``raw_trajectories`` or ``archive_run``.

    Spark reads bucketing metadata only from its catalog, so the table is registered here if the session lacks it.
    """
    snapshot = get_current_snapshot(spark, folder)
    if snapshot is None:
        raise FileNotFoundError(f"No stored trajectories at {folder}")
    layout = json.loads(read_text(spark, f"{snapshot}/{_LAYOUT}"))
    table_name = _table_name(snapshot)
    location = f"{snapshot}/{_ORDINARY}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({layout['columns']}) USING parquet CLUSTERED BY (stake_id) "
        f"SORTED BY ({', '.join(_SORT_COLUMNS)}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
    )
    skewed_path = f"{snapshot}/{_CROWDED}"
    return ClusteredFixes(
        spark.table(table_name),
        (
            spark.read.parquet(literal_glob(skewed_path))
            if exists(spark, skewed_path)
            else None
        ),
    )


def _table_name(snapshot: str) -> str:
    return f"trajectories_{hashlib.sha256(snapshot.encode()).hexdigest()[:16]}"

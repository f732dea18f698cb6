"""Stratified sampling of stakes for a control survey."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.labels import glacier_group
from firnflow.operators.forecast import is_predicted
from firnflow.operators.motion import stake_velocity
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

SLOW_BELOW_M_PER_YEAR = 3.0
MEDIUM_BELOW_M_PER_YEAR = 10.0

_STRATUM_COLUMNS = ["glacier", "speed_class"]
_BUCKET_BITS = 16


def resurvey_sample(
    stakes: DataFrame, settings: Settings = DEFAULTS, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Flag a ``share`` of predicted stakes as ``chosen`` per glacier and speed class, at least one per stratum.

    Stakes are ranked by a hash of the seed and their id, and the lowest are selected. A histogram of the
    hashes' leading bits locates the bucket containing each stratum's cutoff, so only that bucket is sorted.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    speed = F.col("speed_m_per_year")
    speed_class = (
        F.when(speed < SLOW_BELOW_M_PER_YEAR, "slow")
        .when(speed < MEDIUM_BELOW_M_PER_YEAR, "medium")
        .otherwise("fast")
    )
    stake_hash = F.xxhash64(F.lit(seed).cast("long"), "stake_id")
    candidates = checkpoint_rows(
        stake_velocity(stakes.filter(is_predicted()), settings).select(
            glacier_group(settings),
            speed_class.alias("speed_class"),
            F.shiftright(stake_hash, 64 - _BUCKET_BITS).alias("bucket"),
            F.struct(stake_hash.alias("number"), "stake_id").alias("ticket"),
        )
    )

    stratum_window = Window.partitionBy(_STRATUM_COLUMNS)
    sample_size = F.greatest(
        F.floor(F.sum("count").over(stratum_window) * share + 0.5), F.lit(1)
    )
    n_preceding = F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count")
    cutoff_buckets = (
        candidates.groupBy(*_STRATUM_COLUMNS, "bucket")
        .count()
        .withColumn("places", sample_size - n_preceding)
        .filter(F.col("places").between(1, F.col("count")))
    )
    # Both broadcast tables have one row per stratum: three for each configured glacier.
    cutoffs = (
        candidates.join(F.broadcast(cutoff_buckets), [*_STRATUM_COLUMNS, "bucket"])
        .withColumn("rank", F.row_number().over(stratum_window.orderBy("ticket")))
        .filter(F.col("rank") == F.col("places"))
        .select(*_STRATUM_COLUMNS, F.col("ticket").alias("last_winner"))
    )
    return candidates.join(F.broadcast(cutoffs), _STRATUM_COLUMNS).select(
        "ticket.stake_id",
        *_STRATUM_COLUMNS,
        (F.col("ticket") <= F.col("last_winner")).alias("chosen")
    )

"""Hash buckets used as a partition column, so a small batch can prune the partitions of a large table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_COLUMN = "bucket"


def bucket_id(column: str, n_buckets: int) -> Column:
    """Return the zero-based hash bucket ID of a column's value."""
    return F.pmod(F.hash(column), F.lit(n_buckets))


def collect_bucket_ids(column: str, n_buckets: int) -> Column:
    """Aggregate a column into its distinct bucket IDs (at most ``n_buckets`` values)."""
    return F.collect_set(bucket_id(column, n_buckets))

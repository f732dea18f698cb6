"""Input tables stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory.

    The stored schema is used, so that a missing column is reported instead of being read as nulls.
    """
    return spark.read.parquet(f"{folder}/{name}.parquet")

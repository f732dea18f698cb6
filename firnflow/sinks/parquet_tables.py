"""Helpers for overwriting Parquet tables and reading selected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firnflow.schemas import Schema, to_ddl, empty_table
from firnflow.sources.filesystem import literal_glob


def replace_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table ``name`` in ``folder`` and return a DataFrame that reads the written files.

    Forces static partition overwrite, so partitions absent from ``rows`` are removed regardless of the session config.
    """
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(literal_glob(path))
        .select(rows.columns)
    )


def read_partitions(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read the given partition directories of a table. Return an empty DataFrame if none are given."""
    if not paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", base_path)
        .parquet(*map(literal_glob, paths))
        .select(*schema)
    )

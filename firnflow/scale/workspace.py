"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from firnflow.sources.filesystem import qualify_path

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_ESTIMATED_BYTES = 10**150


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="firnflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{qualify_path(spark, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage.

    A checkpoint inherits Spark's size estimate, which every join multiplies. In a loop, the estimate's digit count
    grows exponentially until planning takes longer than execution. Estimates above ``MAX_ESTIMATED_BYTES`` are
    therefore reset by staging the rows to Parquet.
    """
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    return (
        checkpointed
        if estimate_size_bytes(checkpointed) <= MAX_ESTIMATED_BYTES
        else stage_to_parquet(checkpointed, "checkpoint")
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the query planner's size estimate in bytes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows and compute global aggregates in the same pass."""
    observed, observation = _observe_metrics(rows, metrics)
    return checkpoint_rows(observed), observation.get


def checkpoint_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint and count the rows in one pass. If ``condition`` is given, count only matching rows."""
    checkpointed, metrics = checkpoint_with_metrics(
        rows, n=F.count("*") if condition is None else F.count_if(condition)
    )
    return checkpointed, metrics["n"]


def stage_to_parquet(rows: DataFrame, label: str, **options: Any) -> DataFrame:
    """Write the rows to scratch Parquet and read them back. Use for large results that benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.option("compression", "zstd").options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def staged_and_measured(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the rows to Parquet and compute global aggregates in the same pass."""
    observed, observation = _observe_metrics(rows, metrics)
    return stage_to_parquet(observed, label), observation.get


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join whose other side may have skewed keys.

    The rows are checkpointed and their size is estimated. Up to ``BROADCAST_BYTES`` they are broadcast, which
    avoids shuffling the skewed side. Larger lookups use a sort-merge join with their own shuffle, a plan shape
    that lets adaptive query execution (AQE) split skewed partitions.
    """
    return prepare_lookup_with_metrics(rows)[0]


def prepare_lookup_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``prepare_lookup`` result and its row count."""
    lookup, metrics = prepare_lookup_with_metrics(rows, n=F.count("*"))
    return lookup, metrics["n"]


def prepare_lookup_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the ``prepare_lookup`` result and global aggregates computed in the same pass."""
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    checkpointed, metric_values = checkpoint_with_metrics(
        rows, n_bytes=F.sum(row_bytes), **metrics
    )
    can_broadcast = (metric_values["n_bytes"] or 0) <= BROADCAST_BYTES
    return (
        F.broadcast(checkpointed) if can_broadcast else checkpointed.hint("merge")
    ), metric_values


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value within a Spark row."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return slot_bytes + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_bytes,
                lambda total, item: total
                + _estimate_value_bytes(item, kind.elementType),
            ),
            slot_bytes,
        )
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_bytes

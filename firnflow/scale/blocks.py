"""Block-partitioned iteration that exchanges only changed values between blocks.

A loop of joins and aggregations shuffles every row on every iteration. Here rows are shuffled once, into numbered
blocks. Block state is stored in named *parts*: RDDs of ``(block, (name, value))`` with one partition per block. Parts
are co-partitioned, so they combine without a shuffle. Spark recomputes a lost part, possibly with a different input
row order.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

BLOCK_COLUMN = "block"
MIN_BLOCK_ROWS = 50_000
MAX_BLOCK_ROWS = 750_000

_ROWS_PER_CHUNK = 50_000

Messages = dict[int, tuple[bytes, bytes]]


def choose_block_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a block count that limits block size and uses every core if there are enough rows."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_rows // MIN_BLOCK_ROWS)
    return max(math.ceil(n_rows / MAX_BLOCK_ROWS), usable_cores, 1)


def partition_into_blocks(rows: DataFrame, n_blocks: int) -> RDD:
    """Partition by the zero-based ``block`` column into a ``rows`` part, to be read with ``deserialize_block``."""

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty := list(filter(len, batches)):
            table = pa.Table.from_batches(non_empty)
            yield pa.record_batch(
                {
                    BLOCK_COLUMN: non_empty[0][BLOCK_COLUMN][:1],
                    "rows": [_serialize_table(table.drop_columns(BLOCK_COLUMN))],
                }
            )

    serialized = rows.repartitionById(n_blocks, BLOCK_COLUMN).mapInArrow(
        serialize_partition, f"{BLOCK_COLUMN} int, rows binary"
    )
    return serialized.rdd.map(lambda row: (row[0], ("rows", row[1]))).partitionBy(
        n_blocks
    )


def deserialize_block(rows: bytes) -> pa.Table:
    """Deserialize a block's rows from Arrow IPC bytes."""
    return pa.ipc.open_stream(rows).read_all()


def map_and_persist_blocks(name: str, func: Callable[..., Any], *parts: RDD) -> RDD:
    """Apply ``func`` to each block and persist the results on executor disk as a new part.

    ``func`` receives the block's parts as keyword arguments and any messages as ``inbox``.
    """
    return _map_blocks(
        lambda **block_parts: [(name, func(**block_parts))], parts
    ).persist(StorageLevel.DISK_ONLY)


def shuffle_messages(part: RDD) -> RDD:
    """Shuffle each value's ``outbox`` messages to their receivers, whose ``inbox`` is keyed by sender."""
    messages = part.flatMap(
        lambda item: (
            (receiver, (item[0], message))
            for receiver, message in item[1][1].outbox.items()
        )
    )
    return messages.partitionBy(part.getNumPartitions())


def blocks_to_dataframe(
    spark: SparkSession, schema: Any, func: Callable[..., pa.Table], *parts: RDD
) -> DataFrame:
    """Apply ``func`` to each block's parts and combine the resulting Arrow tables into a DataFrame."""

    def serialize_chunks(**block_parts: Any) -> Iterator[tuple[bytes]]:
        table = func(**block_parts)
        return (
            (_serialize_table(table.slice(start, _ROWS_PER_CHUNK)),)
            for start in range(0, len(table), _ROWS_PER_CHUNK)
        )

    def deserialize_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch["rows"]):
            yield from deserialize_block(chunk.as_py()).to_batches()

    return spark.createDataFrame(
        _map_blocks(serialize_chunks, parts).values(), "rows binary"
    ).mapInArrow(deserialize_chunks, schema)


def get_block_slices(block_ids: np.ndarray) -> dict[int, slice]:
    """Map each peer block to its slice of the shared values. ``block_ids`` has one ID per value and must be sorted."""
    runs = (
        array.tolist()
        for array in np.unique(block_ids, return_index=True, return_counts=True)
    )
    return {
        block_id: slice(start, start + length) for block_id, start, length in zip(*runs)
    }


def changes(
    old: np.ndarray, new: np.ndarray, block_slices: Mapping[int, slice]
) -> Messages:
    """Build delta messages for the blocks in ``block_slices`` from the matrix rows that differ bitwise."""
    is_changed = (old.view(f"u{old.itemsize}") != new.view(f"u{new.itemsize}")).any(
        axis=1
    )
    return {
        receiver: (
            np.packbits(is_changed[row_slice]).tobytes(),
            new[row_slice][is_changed[row_slice]].tobytes(),
        )
        for receiver, row_slice in block_slices.items()
        if is_changed[row_slice].any()
    }


def apply_inbox_changes(
    old: np.ndarray, inbox: Messages | None, block_slices: Mapping[int, slice]
) -> np.ndarray:
    """Return a copy of the matrix with the ``changes`` received from other blocks applied."""
    new = old.copy()
    for sender, (bitmask, values) in (inbox or {}).items():
        changed_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmask, np.uint8))
        )
        new[block_slices[sender]][changed_indices] = np.frombuffer(
            values, old.dtype
        ).reshape(len(changed_indices), -1)
    return new


def _map_blocks(func: Callable[..., Iterable], parts: Iterable[RDD]) -> RDD:
    def process_partition(items: Iterable[tuple]) -> Iterator[tuple]:
        block_id, block_parts = None, {}
        for block_id, (key, value) in items:
            (
                block_parts
                if isinstance(key, str)
                else block_parts.setdefault("inbox", {})
            )[key] = value
        if block_parts:
            yield from ((block_id, result) for result in func(**block_parts))

    combined = reduce(
        lambda acc, part: acc.union(part).partitionBy(part.getNumPartitions()), parts
    )
    return combined.mapPartitions(process_partition, preservesPartitioning=True)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()

"""Shuffle large numbers of small integer records as compressed blocks to avoid Spark's per-row overhead.

Records are stored in an int64 array of shape ``(n_fields, n_records)``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

FAN_OUT = 1_024
RECORDS_PER_GULP = 250_000
BLOCKS = "shard long, block binary"

_CODEC = "zstd"
_HEADER_BYTES = 16

Batches = Iterator[pa.RecordBatch]
Partitioner = Callable[[np.ndarray], np.ndarray]


def pack_records(records: np.ndarray) -> bytes:
    """Serialize records into a compressed block. Byte shuffling improves compression of small and sorted integers."""
    byte_planes = (
        np.ascontiguousarray(records, "<i8")
        .view(np.uint8)
        .reshape(*records.shape, 8)
        .transpose(0, 2, 1)
    )
    return np.array(records.shape, "<i8").tobytes() + pa.compress(
        byte_planes.copy().data, _CODEC, asbytes=True
    )


def unpack_records(block: bytes) -> np.ndarray:
    """Deserialize a block produced by ``pack_records``."""
    n_fields, n_records = np.frombuffer(block[:_HEADER_BYTES], "<i8").tolist()
    byte_planes = np.frombuffer(
        pa.decompress(block[_HEADER_BYTES:], 8 * n_fields * n_records, _CODEC), np.uint8
    )
    return np.ascontiguousarray(
        byte_planes.reshape(n_fields, 8, n_records).transpose(0, 2, 1)
    ).view("<i8")[:, :, 0]


def gulps(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack the ``block`` column and yield arrays of about ``RECORDS_PER_GULP`` records."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for block in batch["block"]:
            buffer.append(unpack_records(block.as_py()))
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= RECORDS_PER_GULP:
                yield np.hstack(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum the last field, grouping by all other fields, and return the records sorted by key."""
    order = _fast_lexsort(records[:-1])
    is_group_start = np.zeros(records.shape[1], bool)
    is_group_start[0] = True
    for field in records[:-1]:
        is_group_start[1:] |= np.diff(field[order]) != 0
    aggregated = records.take(order[is_group_start], axis=1)
    aggregated[-1] = np.add.reduceat(records[-1][order], np.flatnonzero(is_group_start))
    return aggregated


def sum_parts_by_key(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Apply ``sum_by_key`` incrementally to one or more parts, so memory scales with the number of distinct keys."""
    buffer, max_buffered = [], 8 * RECORDS_PER_GULP

    def flush_buffer() -> np.ndarray:
        records = np.hstack(buffer)
        buffer.clear()
        return sum_by_key(records)

    for part in parts:
        buffer.append(part)
        if sum(records.shape[1] for records in buffer) > max_buffered:
            buffer.append(flush_buffer())
            max_buffered = max(max_buffered, 2 * buffer[0].shape[1])
    return flush_buffer()


def partition_into_shards(
    rows: DataFrame,
    to_records: Callable[[Batches], Iterator[np.ndarray]],
    shard_of: Partitioner,
    n_shards: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Convert rows to records and pack them into per-shard ``block`` values, ready to be grouped by ``shard``.

    Splitting a task's records across too many shards at once would produce tiny blocks. With more than ``fan_out``
    shards, records are first partitioned by shard range, then blocks from many tasks are merged and repartitioned.
    """
    width = 1
    while n_shards > width * fan_out:
        width *= fan_out
    blocks = rows.mapInArrow(
        partial(
            _iter_shard_blocks, to_records=to_records, shard_of=shard_of, width=width
        ),
        BLOCKS,
    )
    while width := width // fan_out:
        rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
        blocks = rebalanced.mapInArrow(
            partial(
                _iter_shard_blocks, to_records=gulps, shard_of=shard_of, width=width
            ),
            BLOCKS,
        )
    return blocks


def _fast_lexsort(fields: np.ndarray) -> np.ndarray:
    """Return the indices that sort the records lexicographically.

    Several times faster than ``np.lexsort``: the fields and row index are packed into one int64 sort key if they fit.
    """
    order = row_indices = np.arange(fields.shape[1])
    row_bits = len(row_indices).bit_length()
    keys, n_bits = row_indices, row_bits
    for field in fields[::-1]:
        ranks = (
            field
            if 0 <= field.min() and field.max() < 1 << row_bits
            else pd.factorize(field, sort=True)[0]
        )
        field_bits = int(ranks.max()).bit_length()
        if n_bits + field_bits > 63:
            order = order[np.sort(keys) & ((1 << row_bits) - 1)]
            keys = row_indices
            n_bits = row_bits
        keys = keys | ranks[order] << n_bits
        n_bits = n_bits + field_bits
    return order[np.sort(keys) & ((1 << row_bits) - 1)]


def _iter_shard_blocks(
    batches: Batches,
    to_records: Callable[[Batches], Iterator[np.ndarray]],
    shard_of: Partitioner,
    width: int,
) -> Batches:
    for records in to_records(batches):
        shards = shard_of(records) // width
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max())), kind="stable"
        )
        records, shards = records.take(order, axis=1), shards[order]
        shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        blocks = [
            pack_records(records[:, start:stop])
            for start, stop in pairwise([*shard_starts, len(shards)])
        ]
        yield pa.record_batch({"shard": shards[shard_starts], "block": blocks})

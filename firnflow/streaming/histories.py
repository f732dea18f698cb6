"""Keep each stake's fixes in keyed streaming state, so a batch can look up stake histories without a table scan.

A late fix can reinstate previously rejected fixes, so the state holds all of a stake's fixes, not just its anchor.
This is small for a typical stake. For a hot stake (``is_crowded``), the rows are evicted to the caller and only a flag
remains in state. Bursts of rows for one stake are spread across many bypass groups (``lane``) to avoid skew.

PySpark's per-key overhead is milliseconds, comparable to processing thousands of fixes, so stakes are hashed into
groups and the state is keyed by group.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from firnflow.schemas import to_ddl

MAX_REMEMBERED_FIXES = 2_000
# A stake is marked hot immediately if it has more rows than this in one Arrow batch of a few thousand rows.
BURST_ROWS = 128
DEFAULT_GROUPS = 65_536

_FIXES_PER_GROUP = 1_500
_LANES = 256
_FIX = {"day": "int", "fix_id": "bigint", "x": "double", "y": "double", "z": "double"}
# Pandas cannot distinguish null from NaN, so ``nulls`` is a bitmask of the null fields.
_RECALLED = f"stake_id string, is_crowded boolean, {to_ddl(_FIX)}, nulls tinyint"
_STORED = np.dtype(
    {
        "names": ["stake", *_FIX, "nulls"],
        "formats": ["<i4", "<i4", "<i8", "<f8", "<f8", "<f8", "i1"],
    }
)
_STATE = "stakes array<string>, crowded array<int>, fixes binary"


def estimate_group_count(n_fixes: int) -> int:
    """Estimate the number of state groups for a stream expected to grow to about ``n_fixes`` fixes."""
    return max(_LANES, math.ceil(n_fixes / _FIXES_PER_GROUP))


def accumulate_histories(fixes: DataFrame, n_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """Return a stream in which each batch has the full history of every non-hot stake that received a new fix.

    Rows of hot stakes are marked ``is_crowded`` and emitted only once, so the caller must persist them. A stake's
    earlier rows are emitted when it first becomes hot. Duplicates are not removed. The source must replay a
    partition's rows in the same order, as files and message logs do. ``n_groups`` affects only performance, but must
    not change when a stream is resumed.
    """
    fixes = fixes.withColumn("day", F.unix_date("fix_date"))
    encoded = fixes.select(
        "stake_id",
        *(
            F.coalesce(F.col(name).cast(dtype), F.lit(0)).alias(name)
            for name, dtype in _FIX.items()
        ),
        sum(F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(_FIX))
        .cast("tinyint")
        .alias("nulls"),
        F.lit(False).alias("is_notice"),
        F.pmod(F.xxhash64("stake_id"), F.lit(n_groups)).alias("group"),
        (-1 - F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(_LANES))).alias("lane"),
    )
    routed = encoded.mapInArrow(_route_to_groups, encoded.drop("lane").schema)
    histories = routed.groupBy("group").applyInPandasWithState(
        _update_history_state, _RECALLED, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    fields = {
        name: F.when(F.getbit("nulls", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(_FIX)
    }
    rows = histories.fillna(math.nan, ["x", "y", "z"]).withColumns(fields)
    return rows.withColumn("fix_date", F.date_from_unix_date("day")).drop(
        "day", "nulls"
    )


def _route_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Route burst rows to the task's bypass group (a negative key) and send a marker row to the stake's own group."""
    for batch in batches:
        codes = batch["stake_id"].dictionary_encode().indices.to_numpy()
        is_burst = np.bincount(codes) > BURST_ROWS
        markers = np.unique(codes, return_index=True)[1][is_burst]
        fixes = batch.drop_columns(["is_notice", "group", "lane"])
        groups = batch["group"].to_numpy()
        target_groups = np.where(is_burst[codes], batch["lane"].to_numpy(), groups)
        for rows, is_marker, keys in (
            (fixes, False, target_groups),
            (fixes.take(markers), True, groups[markers]),
        ):
            if len(rows):
                yield rows.append_column(
                    "is_notice", np.full(len(rows), is_marker)
                ).append_column("group", keys)


def _update_history_state(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    is_bypass_group = key[0] < 0
    stakes, hot_stakes, serialized_fixes = state.get if state.exists else ([], [], b"")
    stake_indices = {stake: i for i, stake in enumerate(stakes)}
    hot_stakes = set(hot_stakes)
    updated_stakes = set()
    fixes = np.frombuffer(serialized_fixes, _STORED)

    def emit_rows(rows: np.ndarray, is_hot: bool) -> Iterator[pd.DataFrame]:
        if len(rows):
            labels = {
                "stake_id": np.array(list(stake_indices), object)[rows["stake"]],
                "is_crowded": is_hot,
            }
            yield pd.DataFrame(
                labels | {name: rows[name] for name in _STORED.names[1:]}
            )

    for frame in frames:
        codes, stake_ids = pd.factorize(frame["stake_id"].to_numpy())
        frame_stakes = [
            stake_indices.setdefault(stake_id, len(stake_indices))
            for stake_id in stake_ids
        ]
        incoming = np.empty(len(frame), _STORED)
        is_marker = frame["is_notice"].to_numpy()
        incoming["stake"] = np.array(frame_stakes)[codes]
        for name in _STORED.names[1:]:
            incoming[name] = frame[name].to_numpy()
        fixes = np.concatenate([fixes, incoming[~is_marker]])

        updated_stakes.update(frame_stakes)
        hot_stakes.update(
            frame_stakes if is_bypass_group else incoming["stake"][is_marker].tolist()
        )
        hot_stakes.update(
            np.flatnonzero(np.bincount(fixes["stake"]) > MAX_REMEMBERED_FIXES).tolist()
        )
        if hot_stakes:
            is_evicted = np.isin(fixes["stake"], list(hot_stakes))
            yield from emit_rows(fixes[is_evicted], True)
            fixes = fixes[~is_evicted]
    if not is_bypass_group:
        yield from emit_rows(
            fixes[np.isin(fixes["stake"], list(updated_stakes))], False
        )
        state.update((list(stake_indices), sorted(hot_stakes), fixes.tobytes()))

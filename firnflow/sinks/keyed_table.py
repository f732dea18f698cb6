"""Plain Parquet tables that are updated incrementally by rewriting only the affected buckets."""

import json
import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.scale.buckets import BUCKET_COLUMN, bucket_id, collect_bucket_ids
from firnflow.scale.workspace import checkpoint_rows, prepare_lookup_with_metrics
from firnflow.schemas import Schema, conform_to_schema
from firnflow.sinks.editions import SnapshotStore, get_current_snapshot
from firnflow.sinks.parquet_tables import read_partitions
from firnflow.sources.filesystem import find, read_text, write_text

BUCKET_MANIFEST = "_buckets.json"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table, hash-partitioned on one column into a fixed number of buckets.

    An update is an anti-join and a union over the affected buckets, published as a new snapshot. Its ``_buckets.json``
    manifest lists each bucket's current directory. Together these hold exactly the table's rows, readable by any
    Parquet reader. All other directories are stale and may be deleted once no reader is using them.

    Attributes:
        key: The bucketing column. Its values need not be unique.
        n_buckets: Number of buckets. Only applies when the table is first written.
        partition_by: Partition columns within each bucket.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: str
    n_buckets: int = 1
    partition_by: Sequence[str] = ()

    def version(self) -> int | None:
        """Return the current version, or None if the table has never been written."""
        current = SnapshotStore(self.spark, self.path).current()
        return current and current.number

    def folders(self) -> list[str]:
        """Return the bucket directories of the current version."""
        return [
            f"{self.path}/{bucket_dir}" for bucket_dir in self._buckets() if bucket_dir
        ]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, or only the buckets for the keys in ``near``. The result is isolated from later updates."""
        buckets = self._buckets()
        if near is not None:
            buckets = [
                buckets[index]
                for index in near.select(
                    collect_bucket_ids(self.key, len(buckets))
                ).first()[0]
            ]
        return self._load(buckets)

    def replace_all(self, df: DataFrame, version: int) -> None:
        """Overwrite the whole table, unless it is already at this version or later."""
        if not self._has_reached(version):
            self._publish(df, [None] * len(self._buckets()), version)

    def replace(
        self,
        scope: DataFrame,
        df: DataFrame,
        version: int,
        condition: Column | None = None,
    ) -> None:
        """Replace the rows matching ``scope`` with ``df``, unless the table is already at this version or later.

        An existing row is deleted if it matches a ``scope`` row on all shared columns and the pair satisfies
        ``condition``, if given. ``scope`` must contain the key of every new row.
        """
        if self._has_reached(version):
            return
        buckets = self._buckets()
        if any(buckets):
            join_keys = [name for name in scope.columns if name in self.schema]
            scope = scope.withColumnsRenamed(
                {name: f"scope_{name}" for name in join_keys}
            )
            scope, metrics = prepare_lookup_with_metrics(
                scope, buckets=collect_bucket_ids(f"scope_{self.key}", len(buckets))
            )
            affected_ids = set(metrics["buckets"])
            predicates = [
                F.col(name) == F.col(f"scope_{name}") for name in join_keys
            ] + ([] if condition is None else [condition])
            retained_df = self._load(buckets[index] for index in affected_ids).join(
                scope, predicates, "left_anti"
            )
            df = retained_df.union(conform_to_schema(df, self.schema))
            buckets = [
                None if index in affected_ids else bucket_dir
                for index, bucket_dir in enumerate(buckets)
            ]
        self._publish(df, buckets, version)

    def upsert(self, df: DataFrame, merge_keys: Sequence[str], version: int) -> None:
        """Insert rows, replacing existing rows that match on ``merge_keys``, which must include the table's key."""
        df = checkpoint_rows(df)
        self.replace(df.select(*merge_keys), df, version)

    def _has_reached(self, version: int) -> bool:
        return (
            current_version := self.version()
        ) is not None and current_version >= version

    def _buckets(self) -> list[str | None]:
        """Return each bucket's directory relative to the table path, with None for empty buckets."""
        snapshot = get_current_snapshot(self.spark, self.path)
        return (
            json.loads(read_text(self.spark, f"{snapshot}/{BUCKET_MANIFEST}"))
            if snapshot
            else [None] * self.n_buckets
        )

    def _load(self, buckets: Iterable[str | None]) -> DataFrame:
        return read_partitions(
            self.spark,
            self.path,
            [f"{self.path}/{name}" for name in buckets if name],
            self.schema,
        )

    def _publish(
        self, df: DataFrame, unchanged_buckets: list[str | None], version: int
    ) -> None:
        partition_cols = [BUCKET_COLUMN, *self.partition_by]
        buckets = list(unchanged_buckets)
        df = conform_to_schema(df, self.schema).withColumn(
            BUCKET_COLUMN, bucket_id(self.key, len(buckets))
        )
        # Rebalancing writes a small bucket in one task and splits a bucket with a hot key across many.
        df = df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
            *partition_cols, self.key
        )
        with SnapshotStore(self.spark, self.path).drafting(version) as snapshot:
            df.write.partitionBy(*partition_cols).parquet(snapshot, compression="zstd")
            for bucket_dir in find(self.spark, snapshot, f"{BUCKET_COLUMN}=*"):
                index = int(bucket_dir.rpartition("=")[2])
                if buckets[index]:
                    raise ValueError(
                        f"Some new rows of {self.path} have a {self.key} outside the scope of the change"
                    )
                buckets[index] = (
                    f"{posixpath.basename(snapshot)}/{BUCKET_COLUMN}={index}"
                )
            write_text(
                self.spark,
                f"{snapshot}/{BUCKET_MANIFEST}",
                json.dumps(buckets, indent=0),
            )

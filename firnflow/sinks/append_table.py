"""Append-only Parquet tables with idempotent writes, keyed by batch id."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firnflow.schemas import Schema, conform_to_schema
from firnflow.sinks.parquet_tables import read_partitions
from firnflow.sources.filesystem import exists, find, rename


@dataclass(frozen=True)
class AppendTable:
    """A single-writer table with one ``batch=N`` partition per batch, readable by any Parquet reader.

    Each batch is written to a hidden staging directory and then renamed, so directory renames must be atomic.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()

    def version(self, until: int | None = None) -> int | None:
        """Return the latest batch id (at most ``until``, if given), or None if there is no such batch."""
        return max(
            (n for n in self._batches() if until is None or n <= until), default=None
        )

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Write a batch unless it already exists, and return its id. Defaults to the next id, starting at 1."""
        batch = (self.version() or 0) + 1 if batch is None else batch
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        batch_path = f"{self.path}/batch={batch}"
        if not exists(self.spark, batch_path):
            conform_to_schema(rows, self.schema).write.partitionBy(
                *self.partition_by
            ).parquet(staging_path)
            rename(self.spark, staging_path, batch_path)
        return batch

    def read(
        self, after: int = -1, until: int | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the batches with ids in ``(after, until]``, by default all. ``numbered`` adds the ``batch`` column."""
        batch_paths = [
            path
            for n, path in self._batches().items()
            if after < n and (until is None or n <= until)
        ]
        schema = {**self.schema, "batch": "bigint"} if numbered else self.schema
        return read_partitions(self.spark, self.path, batch_paths, schema)

    def _batches(self) -> dict[int, str]:
        return {
            int(path.rpartition("=")[2]): path
            for path in find(self.spark, self.path, "batch=*")
        }

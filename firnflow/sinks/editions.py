"""Atomic publishing of a set of outputs as a snapshot.

Each run writes to a new directory and commits it by creating an empty marker file. Readers use the latest directory
that has the marker. File creation is atomic on every storage backend, and nothing is renamed, overwritten or
deleted. An interrupted run is therefore never visible, and a reader can always finish reading a snapshot it has opened.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from firnflow.sources.filesystem import exists, find, qualify_path, write_text

MARKER = "_PUBLISHED"

_NAME = re.compile(r".*/edition=(\d+)-[0-9a-f]+")


class Snapshot(NamedTuple):
    """A snapshot's version number and directory path."""

    number: int
    path: str


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned snapshots in a directory. Concurrent runs each publish a complete snapshot, and one becomes current."""

    spark: SparkSession
    folder: str

    def current(self) -> Snapshot | None:
        """Return the latest published snapshot, or None if no run has finished yet."""
        return next(self.published(), None)

    def published(self) -> Iterator[Snapshot]:
        """Iterate over all published snapshots, newest first."""
        return (snapshot for snapshot in self._begun() if self._is_published(snapshot))

    def unfinished(self) -> list[Snapshot]:
        """Return the unpublished snapshots of interrupted or in-progress runs, newest first."""
        return [
            snapshot for snapshot in self._begun() if not self._is_published(snapshot)
        ]

    @contextmanager
    def drafting(self, version: int | None = None) -> Iterator[str]:
        """Yield a new snapshot path and publish it if the block succeeds. Defaults to the next version."""
        if version is None:
            version = current.number + 1 if (current := self.current()) else 1
        path = f"{qualify_path(self.spark, self.folder)}/edition={version:08d}-{uuid.uuid4().hex[:12]}"
        yield path
        write_text(self.spark, f"{path}/{MARKER}", "")

    def _begun(self) -> list[Snapshot]:
        matches = filter(
            None, map(_NAME.fullmatch, find(self.spark, self.folder, "edition=*"))
        )
        return sorted(
            (Snapshot(int(match[1]), match[0]) for match in matches), reverse=True
        )

    def _is_published(self, snapshot: Snapshot) -> bool:
        return exists(self.spark, f"{snapshot.path}/{MARKER}")


def get_current_snapshot(spark: SparkSession, folder: str) -> str | None:
    """Return the current snapshot's path, or None. For consistency, call once and read all outputs from that path."""
    current = SnapshotStore(spark, folder).current()
    return current and current.path

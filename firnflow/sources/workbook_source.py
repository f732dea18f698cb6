"""The ``workbooks`` data source for batch and streaming reads of field workbook folders.

    spark.dataSource.register(WorkbookSource)
    spark.read.format("workbooks").options(raw="/field/raw", validation="/field/validation").load()

Options:
    raw, validation: The folders of historical data and optional hold-out data.
    settings: ``Settings`` as JSON.
    cells: If ``false``, only hash the files and return one row per file with the ``FINGERPRINTS`` schema.
    min_partitions: The minimum number of input partitions, capped at the number of files.
    offsets: Streaming only. A dedicated folder for the log of files that belong to each offset.
    files_per_batch: Streaming only. The maximum number of files added per offset.

Planning uses only file names and sizes. Tasks open and decode the files, so their bytes never enter the JVM. Like a
corrupt file, one that was deleted after listing or cannot be opened gets an error status, and the others still load.
"""

import errno
import json
import math
import os
import re
import time
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from firnflow.settings import Settings
from firnflow.sources.directory import Directory
from firnflow.sources.workbooks import (
    DECODED,
    RAW,
    VALIDATION,
    decode_files,
    compute_digest,
)

SUFFIX = ".xlsx"
FINGERPRINTS = "role string, name binary, file_path string, digest string"
FILES_PER_TASK = 1_000
BYTES_PER_TASK = 16 * 1024 * 1024
RETRY_SECONDS = (0.2, 1.0, 3.0)

# An invalid file name is replaced by its hash, and the original is stored in a sidecar file.
STAND_IN = re.compile(rb"%[0-9a-f]{64}\.xlsx")
NAME_NOTE = ".name"

_LASTING_FAULTS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)


class WorkbookEntry(NamedTuple):
    """A workbook in the raw or validation folder. ``size`` is None if it could not be determined."""

    role: str
    name: bytes
    size: int | None = None


class WorkbookSource(DataSource):
    """Reads every ``.xlsx`` file as a workbook, regardless of the rest of its name. Subfolders are not read."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> str:
        return DECODED if self._shelf().with_cells else FINGERPRINTS

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WorkbookBatchReader(self._shelf())

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        if "offsets" not in self.options:
            raise ValueError("A stream of workbooks needs the option offsets")
        files_per_batch = int(self.options.get("files_per_batch", FILES_PER_TASK))
        return _WorkbookStreamReader(
            self._shelf(), self.options["offsets"], files_per_batch
        )

    def _shelf(self) -> "Shelf":
        if RAW not in self.options:
            raise ValueError(f"Reading workbooks needs the option {RAW}")
        return Shelf(
            {
                role: self.options[role]
                for role in (RAW, VALIDATION)
                if role in self.options
            },
            Settings.from_mapping(json.loads(self.options.get("settings", "{}"))),
            self.options.get("cells", "true").lower() != "false",
            int(self.options.get("min_partitions", 1)),
        )


@dataclass(frozen=True)
class Shelf:
    """Lists, partitions and reads the workbooks in the input folders, which are keyed by role."""

    folders: Mapping[str, str]
    settings: Settings
    with_cells: bool = True
    min_partitions: int = 1

    def listing(self) -> Iterator[WorkbookEntry]:
        """List all workbooks, including empty files."""
        for role, path in self.folders.items():
            directory = Directory(path)
            if role == RAW or directory.exists():
                files = directory.files()
                yield from (
                    WorkbookEntry(role, name, size)
                    for name, size in files
                    if name.endswith(SUFFIX.encode())
                )

    def planned(self, files: Iterable[WorkbookEntry]) -> list[InputPartition]:
        """Assign files round-robin, largest first, to enough partitions for the per-task file and byte targets."""
        files = sorted(
            files, key=lambda file: (-(file.size or 0), file.role, file.name)
        )
        required_tasks = max(
            len(files) / FILES_PER_TASK,
            sum(file.size or 0 for file in files) / BYTES_PER_TASK,
        )
        n_tasks = (
            min(max(math.ceil(required_tasks), self.min_partitions), len(files)) or 1
        )
        return [
            InputPartition([file[:2] for file in files[task::n_tasks]])
            for task in range(n_tasks)
        ]

    def read(
        self, files: Iterable[tuple[str, bytes]]
    ) -> Iterator[pa.RecordBatch] | Iterator[tuple]:
        """Read a partition's files, given as ``(role, name)`` pairs, holding one file in memory at a time."""
        directories = {role: Directory(path) for role, path in self.folders.items()}
        loaded_files = (
            (role, name, *_load_workbook_file(directories[role], role, name))
            for role, name in files
        )
        if self.with_cells:
            return decode_files((file[2:] for file in loaded_files), self.settings)
        return ((*file, compute_digest(content)) for *file, content in loaded_files)


class _WorkbookBatchReader(DataSourceReader):
    def __init__(self, scanner: Shelf) -> None:
        self._shelf = scanner

    def partitions(self) -> list[InputPartition]:
        return self._shelf.planned(self._shelf.listing())

    def read(
        self, partition: InputPartition
    ) -> Iterator[pa.RecordBatch] | Iterator[tuple]:
        return self._shelf.read(partition.value)


class _WorkbookStreamReader(DataSourceStreamReader):
    """Reads each non-empty workbook once. Files are tracked by name only, so a copy with an old timestamp still loads.

    The offset counts file batches. Each batch is logged before its offset is returned, so replays read the same files.
    """

    def __init__(self, scanner: Shelf, offsets: str, files_per_batch: int) -> None:
        self._shelf = scanner
        self._offsets = offsets
        self._files_per_batch = files_per_batch
        self._n_deliveries: int | None = None
        self._known: set[tuple[str, bytes]] = set()
        self._waiting: Iterator[WorkbookEntry] = iter([])

    def initialOffset(self) -> dict:
        return {"deliveries": 0}

    def latestOffset(self) -> dict:
        offset_log = Directory(self._offsets)
        if self._n_deliveries is None:
            offset_log.create("")
            self._n_deliveries = sum(
                name.endswith(b".json") for name, _ in offset_log.files()
            )
            self._known = {file[:2] for file in self._delivered(0, self._n_deliveries)}
        if files := self._next_delivery():
            entries = [(role, os.fsdecode(name), size) for role, name, size in files]
            offset_log.write(f"{self._n_deliveries}.json", json.dumps(entries).encode())
            self._known.update(file[:2] for file in files)
            self._n_deliveries += 1
        return {"deliveries": self._n_deliveries}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._shelf.planned(
            self._delivered(start["deliveries"], end["deliveries"])
        )

    def read(
        self, partition: InputPartition
    ) -> Iterator[pa.RecordBatch] | Iterator[tuple]:
        return self._shelf.read(partition.value)

    def _next_delivery(self) -> list[WorkbookEntry]:
        """Return the next batch of new files, listing the folders again only when the cached listing is exhausted."""
        if files := list(islice(self._waiting, self._files_per_batch)):
            return files
        self._waiting = iter(
            [
                file
                for file in self._shelf.listing()
                if file.size != 0 and file[:2] not in self._known
            ]
        )
        return list(islice(self._waiting, self._files_per_batch))

    def _delivered(self, start: int, stop: int) -> Iterator[WorkbookEntry]:
        offset_log = Directory(self._offsets)
        for offset in range(start, stop):
            entries = json.loads(offset_log.read(b"%d.json" % offset))
            yield from (
                WorkbookEntry(role, os.fsencode(name), size)
                for role, name, size in entries
            )


def _load_workbook_file(
    directory: Directory, role: str, name: bytes
) -> tuple[str, bytes | OSError]:
    sidecar = (
        _read_with_retries(directory, name + NAME_NOTE.encode())
        if STAND_IN.fullmatch(name)
        else None
    )
    original_name = sidecar if isinstance(sidecar, bytes) else name
    return (
        f"{role}/{original_name.decode(errors='backslashreplace')}",
        _read_with_retries(directory, name),
    )


def _read_with_retries(directory: Directory, name: bytes) -> bytes | OSError:
    """Read a file, retrying transient errors. Return its content, or the error if it still cannot be read.

    If the whole folder is unreachable, the error is not specific to the file and is raised so Spark retries the task.
    """
    retry_delays = iter(RETRY_SECONDS)
    while True:
        try:
            return directory.read(name)
        except OSError as error:
            is_permanent = (
                isinstance(error, _LASTING_FAULTS) or error.errno == errno.ELOOP
            )
            if not is_permanent and (delay := next(retry_delays, None)) is not None:
                time.sleep(delay)
            elif directory.exists():
                return error
            else:
                raise

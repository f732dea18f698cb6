"""Batch and streaming reads of workbook directories through the ``workbooks`` data source."""

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firnflow.settings import DEFAULTS, Settings
from firnflow.sources.directory import Directory
from firnflow.sources.filesystem import exists, qualify_path
from firnflow.sources.workbook_source import NAME_NOTE, SUFFIX, Shelf, WorkbookSource
from firnflow.sources.workbooks import DECODED, RAW, VALIDATION

_MAX_NAME_BYTES = 255
_REGISTERED_SESSIONS: WeakSet[SparkSession] = WeakSet()


@dataclass(frozen=True)
class WorkbookFolders:
    """Workbook input directories: historical data in ``raw`` and an optional hold-out set in ``validation``.

    Files are labelled ``raw/NAME`` and ``validation/NAME`` regardless of the directory names. The validation directory
    need not exist, but every reader raises ``FileNotFoundError`` if the raw directory is missing.
    """

    raw: str
    validation: str | None = None

    def decode(self, spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
        """Return the ``decode_workbooks`` records for every workbook, including empty files."""
        return spark.read.load(**self._options(spark), settings=settings.to_json())

    def fingerprints(self, spark: SparkSession) -> DataFrame:
        """Return each workbook's ``role``, ``name``, ``file_path`` and ``digest`` (null if it cannot be opened)."""
        return spark.read.load(**self._options(spark), cells=False)

    def decode_some(
        self, fingerprints: DataFrame, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Decode only the workbooks listed in ``fingerprints``, without repartitioning."""
        reader = Shelf(self._paths(fingerprints.sparkSession), settings)

        def decode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reader.read(
                file for batch in batches for file in zip(*batch.to_pydict().values())
            )

        return fingerprints.select("role", "name").mapInArrow(decode_partition, DECODED)

    def watch(
        self,
        spark: SparkSession,
        offsets_dir: str,
        files_per_batch: int,
        settings: Settings = DEFAULTS,
    ) -> DataFrame:
        """Stream decoded records from non-empty workbooks as they arrive. Files must be moved in once fully written.

        ``offsets_dir`` is part of the query's checkpoint state, so keep it together with the checkpoint.
        """
        options = {
            "settings": settings.to_json(),
            "offsets": qualify_path(spark, offsets_dir),
        }
        return spark.readStream.load(
            **self._options(spark), **options, files_per_batch=files_per_batch
        )

    def _paths(self, spark: SparkSession) -> dict[str, str]:
        if not exists(spark, self.raw):
            raise FileNotFoundError(f"No folder of workbooks at {self.raw}")
        return {
            role: qualify_path(spark, path)
            for role, path in ((RAW, self.raw), (VALIDATION, self.validation))
            if path
        }

    def _options(self, spark: SparkSession) -> dict[str, str | int]:
        if spark not in _REGISTERED_SESSIONS:
            spark.dataSource.register(WorkbookSource)
            _REGISTERED_SESSIONS.add(spark)
        parallelism = spark.sparkContext.defaultParallelism
        return {
            "format": WorkbookSource.name(),
            "min_partitions": parallelism,
            **self._paths(spark),
        }


def unpack_workbooks(workbooks: DataFrame, folder: str) -> WorkbookFolders:
    """Write each (``file_path``, ``file_bytes``) row as a file under a directory shared by the executors.

    Valid file names are preserved. Paths are sanitized to prevent traversal outside the directory.
    """
    target_dir = qualify_path(workbooks.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = Directory(target_dir)
        for batch in batches:
            for path, content in zip(*batch.columns):
                for file in _iter_output_files(path.as_py(), content.as_py()):
                    directory.write(*file)
            yield batch.select(["file_path"])

    for role in (RAW, VALIDATION):
        Directory(target_dir).create(role)
    written_df = workbooks.select("file_path", "file_bytes").mapInArrow(
        write_partition, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()
    return WorkbookFolders(f"{folder}/{RAW}", f"{folder}/{VALIDATION}")


def _iter_output_files(path: str, content: bytes) -> Iterator[tuple[str, bytes]]:
    """Yield the path and content to write for a row, preceded by a sidecar file with the original name if needed."""

    def sanitize_name(name: str, is_reserved: bool) -> str:
        if (
            is_reserved
            or name in ("", os.curdir, os.pardir)
            or "\0" in name
            or len(name.encode()) > _MAX_NAME_BYTES
        ):
            return f"%{hashlib.sha256(name.encode()).hexdigest()}"
        return name

    *parents, name = path.split("/")
    parent_dir = "".join(
        f"{sanitize_name(parent, is_reserved=parent.endswith(SUFFIX))}/"
        for parent in parents
    )
    safe_name = sanitize_name(name, is_reserved=path in (RAW, VALIDATION))
    if safe_name != name and name.endswith(SUFFIX):
        safe_name += SUFFIX
        yield parent_dir + safe_name + NAME_NOTE, name.encode()
    yield parent_dir + safe_name, content

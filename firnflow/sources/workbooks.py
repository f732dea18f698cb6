"""Validate field workbooks and extract their cells into DataFrames, processing the files in parallel.

The input is a table of ``file_path`` and ``file_bytes``; ``WorkbookFolders`` produces the same records from folders.
Python only decodes the files. Cell values remain strings, which ``operators.sheets`` parses in the JVM.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.text import WHITE_SPACE
from firnflow.schemas import CELL_COLUMNS, require_columns
from firnflow.settings import DEFAULTS, Settings
from firnflow.sources.xlsx import Workbook

RAW = "raw"
VALIDATION = "validation"

# File statuses for the ``verdict`` column, in order of precedence.
IGNORED = "ignored"
VANISHED = "vanished"
INACCESSIBLE = "inaccessible"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_COLUMN = "missing_column"
OK = "ok"
NOT_OPENED = (VANISHED, INACCESSIBLE)
UNUSABLE = (UNREADABLE, MISSING_SHEET, MISSING_COLUMN)

_WORKBOOK_PATH = rf"\A(?:{RAW}|{VALIDATION})/[^/]*\.xlsx\z"
_LAST_SHEET_ROW = 2**31 - 1
_RECORDS_PER_BATCH = 10_000
_MAX_ERROR_CHARS = 200

_RECORD = {
    "file_path": ("string", pa.string()),
    "verdict": ("string", pa.string()),
    "missing": ("array<string>", pa.list_(pa.string())),
    "digest": ("string", pa.string()),
    "error": ("string", pa.string()),
    "sheet_name": ("string", pa.string()),
    "row_index": ("int", pa.int32()),
    **dict.fromkeys(CELL_COLUMNS, ("string", pa.string())),
}
DECODED = ", ".join(f"{name} {dtype}" for name, (dtype, _) in _RECORD.items())


def decode_workbooks(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Decode each file once, returning one record per file, with a null ``sheet_name``, and one per data row.

    A bad file gets an error status and never fails the job. Split the result with ``get_file_statuses`` and
    ``get_sheet_rows``.
    """
    require_columns(files, ["file_path", "file_bytes"], "workbooks")
    content = F.when(
        F.col("file_path").rlike(_WORKBOOK_PATH), F.col("file_bytes")
    ).alias("content")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        return decode_files(
            ((path.as_py(), data.as_py()) for path, data in rows), settings
        )

    return files.select("file_path", content).mapInArrow(decode_batches, DECODED)


def decode_files(
    files: Iterable[tuple[str, bytes | OSError | None]], settings: Settings
) -> Iterator[pa.RecordBatch]:
    """Decode ``(path, content)`` pairs to Arrow batches. Content is bytes, a read error, or None to ignore the file."""
    records = (
        record
        for path, content in files
        for record in _decode_file(path, content, settings)
    )
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        columns = [
            pa.array(values, dtype)
            for values, (_, dtype) in zip(zip(*chunk), _RECORD.values())
        ]
        yield pa.record_batch(columns, names=list(_RECORD))


def compute_digest(content: bytes | OSError | None) -> str | None:
    """Return the SHA-256 hex digest of the content, or None if the file was not read."""
    return hashlib.sha256(content).hexdigest() if isinstance(content, bytes) else None


def get_file_statuses(decoded: DataFrame, *details: str) -> DataFrame:
    """Return each file's status and ``missing`` sheets or headers, optionally with its ``digest`` and ``error``."""
    return decoded.filter(F.isnull("sheet_name")).select(
        "file_path", "verdict", "missing", *details
    )


def get_sheet_rows(decoded: DataFrame) -> DataFrame:
    """Return the data rows of all files that have the survey sheets, even if a column is missing."""
    return decoded.filter(F.isnotnull("sheet_name")).select(
        "file_path", "sheet_name", "row_index", *CELL_COLUMNS
    )


def _decode_file(
    path: str, content: bytes | OSError | None, settings: Settings
) -> Iterator[tuple]:
    status = IGNORED
    missing = []
    rows = []
    exception = None
    if isinstance(content, OSError):
        status = VANISHED if isinstance(content, FileNotFoundError) else INACCESSIBLE
        exception = content
    elif content is not None:
        try:
            status, missing, rows = _parse_workbook(Workbook(content), settings)
        except MemoryError:
            raise
        except Exception as parse_error:
            # The bytes are already in memory, so any decompression or parsing error means the file is corrupt.
            status, exception = UNREADABLE, parse_error
    error = None if exception is None else repr(exception)[:_MAX_ERROR_CHARS]
    yield path, status, sorted(missing), compute_digest(content), error, None, None, *(
        None for _ in CELL_COLUMNS
    )
    for row in rows:
        yield path, status, None, None, None, *row


def _parse_workbook(
    workbook: Workbook, settings: Settings
) -> tuple[str, set[str], list[tuple]]:
    if missing_sheets := set(settings.sheets) - set(workbook.sheets):
        return MISSING_SHEET, missing_sheets, []

    missing_headers, rows = set(), []
    for sheet in settings.sheets:
        columns = _locate_columns({}, settings)
        for row_number, cells in workbook.rows(sheet):
            if row_number > _LAST_SHEET_ROW:
                raise ValueError(f"Impossible row number {row_number}")
            if row_number == settings.header_row:
                columns = _locate_columns(cells, settings)
            elif row_number >= settings.first_data_row and any(
                values := [cells.get(column) for column in columns]
            ):
                rows.append((sheet, row_number, *values))
        missing_headers.update(
            header
            for header, column in zip(settings.headers, columns)
            if column is None
        )
    return MISSING_COLUMN if missing_headers else OK, missing_headers, rows


def _locate_columns(headers: dict[int, str], settings: Settings) -> list[int | None]:
    """Return the leftmost column matching each expected header, or None. Only the comment header is trimmed."""
    matches = [
        [column for column, text in headers.items() if text == expected]
        for expected in settings.headers
    ]
    matches.append(
        [
            column
            for column, text in headers.items()
            if text.strip(WHITE_SPACE) == settings.comment_header
        ]
    )
    return [min(columns, default=None) for columns in matches]

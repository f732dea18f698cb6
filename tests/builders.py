"""Builders for small input tables and workbooks. All test data is synthetic."""

import datetime as dt
import io
import zipfile
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from firnflow import DEFAULTS
from firnflow.schemas import TABLE_SCHEMAS

BASE_DATE = dt.date(2024, 12, 1)
NOON = dt.datetime(2025, 4, 1, 12, tzinfo=dt.timezone.utc)
LATEST_FILE = "stakes2425b.xlsx"
HEADERS = (*DEFAULTS.headers, DEFAULTS.comment_header)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Fix(NamedTuple):
    fix_id: int
    stake_id: str
    fix_date: dt.date
    x: float
    y: float = 0.0
    z: float | None = None
    source_file: str = LATEST_FILE
    received_at: dt.datetime = NOON


class Note(NamedTuple):
    note_id: int
    stake_id: str
    visit_date: dt.date | None = None
    gps_comment: str | None = None
    source_file: str = LATEST_FILE
    received_at: dt.datetime = NOON


class Revision(NamedTuple):
    revision_id: int
    fix_id: int
    change_kind: str | None
    stake_id: str | None = None
    fix_date: dt.date | None = None
    x: float | None = None
    y: float | None = None
    z: float | None = None
    source_file: str | None = None
    revised_at: dt.datetime = NOON


class SheetRow(NamedTuple):
    row_id: int
    source_file: str = LATEST_FILE
    sheet_name: str = "Stakes Hurd"
    row_index: int = 5
    stake_cell: str | None = "EH01"
    date_cell: str | None = "03-01-2025"
    x_cell: str | None = "10.5"
    y_cell: str | None = "20.5"
    z_cell: str | None = None
    comment_cell: str | None = None
    received_at: dt.datetime = NOON


def day(offset):
    return BASE_DATE + dt.timedelta(days=offset)


def make_fixes(points_by_stake):
    """Build fixes from ``{stake_id: [(day, x[, y[, z[, source_file]]]), ...]}``, assigning IDs in input order."""
    points = [
        (stake_id, *point)
        for stake_id, stake_points in points_by_stake.items()
        for point in stake_points
    ]
    return [
        Fix(fix_id, stake_id, day(days), *rest)
        for fix_id, (stake_id, days, *rest) in enumerate(points, 1)
    ]


def make_arrow_table(name, rows):
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, name, rows):
    """Create a DataFrame from the rows, using the schema of input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables):
    """Write all input tables to the folder as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_by_key(df, key="stake_id"):
    return {row[key]: row for row in df.collect()}


class XmlCell(str):
    """A cell given as the XML that follows its address, such as ``t="s"><v>0</v>``."""


def sheet(*rows, headers=HEADERS):
    """Build a field sheet as ``{row number: cells}``: a title, the headers, a units row, then the data."""
    return {
        1: ["Hoja de campo"],
        2: headers,
        3: [None, "dd-mm-aa", "m"],
        **dict(enumerate(rows, 5)),
    }


def make_workbook(sheets, shared_strings=()):
    """Serialize ``{sheet name: {row number: cells}}`` to .xlsx bytes. Shared strings are given as raw XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def render_relationships(targets):
        elements = "".join(
            f'<Relationship Id="r{rel_id}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{elements}</Relationships>'

    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    # Number the parts in reverse so that readers must resolve the relationships to find the right sheet.
    paths = [f"xl/worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    parts = {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rel_namespace}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            [
                *(("worksheet", f"/{path}") for path in paths),
                ("sharedStrings", "strings.xml"),
            ]
        ),
        "xl/strings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    for path, rows in zip(paths, sheets.values()):
        body = "".join(
            _row_xml(row_number, cells) for row_number, cells in rows.items()
        )
        parts[path] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for path, text in parts.items():
            package.writestr(path, text)
    return buffer.getvalue()


def make_survey_workbook(hurd=(), johnsons=()):
    return make_workbook(
        {"Stakes Johnsons": sheet(*johnsons), "Stakes Hurd": sheet(*hurd)}
    )


def _row_xml(row_number, cells):
    def render_value(value):
        if isinstance(value, XmlCell):
            return value
        if isinstance(value, str):
            return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
        return f"><v>{value}</v>"

    def to_column_letters(index):
        return (to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    elements = (
        f'<c r="{to_column_letters(n)}{row_number}" {render_value(value)}</c>'
        for n, value in enumerate(cells)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(elements)}</row>'

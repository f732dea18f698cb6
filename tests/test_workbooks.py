"""Tests for workbook parsing and ingestion. The corrupt files are synthetic."""

import datetime as dt
import hashlib
import io
import zipfile

import pytest

from firnflow import Settings
from firnflow.plans import ingest
from firnflow.queries import loading
from firnflow.schemas import MissingColumnError
from firnflow.sources.folders import WorkbookFolders, unpack_workbooks
from firnflow.sources.workbooks import (
    decode_workbooks,
    get_file_statuses,
    get_sheet_rows,
)
from tests.builders import (
    HEADERS,
    NOON,
    SheetRow,
    XmlCell,
    make_df,
    sheet,
    make_survey_workbook,
    make_workbook,
)
from tests.compare import assert_same_rows

VALID_ROW = ("EH01", "03/01/24", 10.5, 20.25, 300, None)
VALID_WORKBOOK = make_survey_workbook([VALID_ROW])
MISSING_HEIGHT_WORKBOOK = make_workbook(
    {
        "Stakes Hurd": sheet(VALID_ROW),
        "Stakes Johnsons": sheet(VALID_ROW, headers=HEADERS[:4]),
    }
)


def make_files_df(spark, files):
    return make_df(
        spark, "workbooks", [(path, NOON, content) for path, content in files.items()]
    )


def modify_workbook_part(content, name, transform):
    """Return the workbook with ``transform`` applied to the named part, omitting the part if the result is None."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for part in source.namelist():
            data = transform(source.read(part)) if part == name else source.read(part)
            if data is not None:
                target.writestr(part, data)
    return buffer.getvalue()


def test_each_file_gets_first_matching_status(spark):
    hurd_part = "xl/worksheets/sheet1.xml"
    padded_workbook = make_workbook(
        {
            "Stakes Hurd": sheet(headers=(" Id. estaca", *HEADERS[1:4])),
            "Stakes Johnsons": sheet(),
        }
    )
    cases = {
        "raw/a.xlsx": (VALID_WORKBOOK, "ok", []),
        "validation/form.xlsx": (make_survey_workbook(), "ok", []),
        **dict.fromkeys(
            ["raw/old/a.xlsx", "Raw/a.xlsx", "a.xlsx"], (VALID_WORKBOOK, "ignored", [])
        ),
        **dict.fromkeys(
            ["raw/a.XLSX", "raw/a.xlsx\n"], (VALID_WORKBOOK, "ignored", [])
        ),
        "raw/empty.xlsx": (b"", "unreadable", []),
        "raw/text.xlsx": (b"pendiente", "unreadable", []),
        "raw/cut off.xlsx": (VALID_WORKBOOK[:-30], "unreadable", []),
        "raw/flipped bits.xlsx": (
            VALID_WORKBOOK.replace(b"EH01", b"EH02"),
            "unreadable",
            [],
        ),
        "raw/cut sheet.xlsx": (
            modify_workbook_part(VALID_WORKBOOK, hurd_part, lambda xml: xml[:-20]),
            "unreadable",
            [],
        ),
        "raw/lost sheet.xlsx": (
            modify_workbook_part(VALID_WORKBOOK, hurd_part, lambda xml: None),
            "unreadable",
            [],
        ),
        "raw/lost string.xlsx": (
            make_survey_workbook([[XmlCell('t="s"><v>9</v>')]]),
            "unreadable",
            [],
        ),
        "raw/other.xlsx": (
            make_workbook({"stakes hurd": sheet()}),
            "missing_sheet",
            ["Stakes Hurd", "Stakes Johnsons"],
        ),
        "raw/no heights.xlsx": (
            MISSING_HEIGHT_WORKBOOK,
            "missing_column",
            ["Z (WGS84)"],
        ),
        "raw/padded.xlsx": (
            padded_workbook,
            "missing_column",
            ["Id. estaca", "Z (WGS84)"],
        ),
    }
    decoded_df = decode_workbooks(
        make_files_df(spark, {path: case[0] for path, case in cases.items()})
    ).checkpoint()
    assert_same_rows(
        get_file_statuses(decoded_df),
        [(path, *case[1:]) for path, case in cases.items()],
    )
    assert {row.file_path for row in get_sheet_rows(decoded_df).collect()} == {
        "raw/a.xlsx",
        "raw/no heights.xlsx",
    }


def test_decoding_preserves_raw_cell_values(spark):
    shared_strings = [
        "<r><t>EH</t></r><r><rPr><b/></rPr><t>07</t></r><rPh><t>hint</t></rPh>",
        "<t></t>",
        "<t>a_x000D_b</t>",
    ]
    comment = " x" * 6000 + "\n"
    headers = [
        "Fecha",
        "Fecha",
        *[None] * 26,
        *HEADERS[2:5],
        "Id. estaca",
        f"\xa0{HEADERS[5]} ",
    ]
    empty_cells = [None] * 26
    date_cell = XmlCell('s="1"><v>45294</v>')
    formula_cell = XmlCell("><f>1+1</f><v>2.50</v>")
    hurd_sheet = {
        2: headers,
        4: ["above the data"],
        5: [
            date_cell,
            "second",
            *empty_cells,
            formula_cell,
            "1E+3",
            None,
            XmlCell('t="s"><v>0</v>'),
        ],
        6: [XmlCell('t="s"><v>1</v>'), "only in an unused column"],
        90: [
            None,
            None,
            *empty_cells,
            None,
            XmlCell('t="str"><f>A1</f><v>s/d</v>'),
            XmlCell('t="s"><v>2</v>'),
            None,
            comment,
        ],
    }
    content = make_workbook(
        {
            "Notes": sheet(VALID_ROW),
            "Stakes Hurd": hurd_sheet,
            "Stakes Johnsons": sheet(VALID_ROW),
        },
        shared_strings,
    )
    assert_same_rows(
        get_sheet_rows(
            decode_workbooks(make_files_df(spark, {"raw/a.xlsx": content}))
        ).drop("file_path"),
        [
            ("Stakes Hurd", 5, "EH07", "45294", "2.50", "1E+3", None, None),
            ("Stakes Hurd", 90, None, None, None, "s/d", "a\rb", comment),
            ("Stakes Johnsons", 5, "EH01", "03/01/24", "10.5", "20.25", "300", None),
        ],
    )


def test_unpacking_preserves_files_with_special_names(spark, tmp_path):
    names = [
        f"{stem}.xlsx"
        for stem in (
            "_a",
            "",
            "~$a",
            "a:b",
            "a[1]{2}*?",
            "a+b %41",
            "monta\xf1a",
            "k=v",
        )
    ]
    expected_files = {f"raw/{name}": name.encode() for name in names} | {
        "validation/empty file+.xlsx": b""
    }
    ignored_paths = [
        "raw/year=1/a.xlsx",
        "raw//b.xlsx",
        "raw/a.xlsx.bak",
        "../outside.xlsx",
        "/raw/c.xlsx",
    ]
    ignored_files = dict.fromkeys(ignored_paths, b"x")
    folders = unpack_workbooks(
        make_files_df(spark, expected_files | ignored_files),
        str(tmp_path / "field [data]"),
    )
    digests = [
        (path, hashlib.sha256(content).hexdigest())
        for path, content in expected_files.items()
    ]
    assert_same_rows(folders.fingerprints(spark).select("file_path", "digest"), digests)
    assert [path.name for path in tmp_path.iterdir()] == ["field [data]"]


def test_ingest_stores_valid_rows_and_quarantines_invalid_data(spark, tmp_path, caplog):
    lost_stake_row = ("EH03", None, None, None, None, "Estaca perdida")
    rows = [VALID_ROW, ("EH02", 45294, 1, 2), lost_stake_row, (None, "1-1-2024", 1, 2)]
    files = {
        "stakes2324a.xlsx": make_survey_workbook(rows),
        "copy.xlsx": VALID_WORKBOOK,
        "half.xlsx": MISSING_HEIGHT_WORKBOOK,
        "empty.xlsx": b"",
    }
    raw_dir = tmp_path / "deliveries"
    output_dir = tmp_path / "tables"
    raw_dir.mkdir()
    for name, content in files.items():
        (raw_dir / name).write_bytes(content)

    for _ in range(2):
        tables = ingest.ingest_workbooks(
            WorkbookFolders(str(raw_dir), str(tmp_path / "absent")).decode(spark),
            str(output_dir),
        )

    common_values = (
        "Stakes Hurd",
        5,
        "EH01",
        dt.date(2024, 1, 3),
        10.5,
        20.25,
        300.0,
        "hurd",
    )
    assert_same_rows(
        tables.measurements,
        [
            ("raw", "stakes2324a.xlsx", *common_values, "2023-2024", "a", 20231),
            ("raw", "copy.xlsx", *common_values, None, None, None),
        ],
    )
    visits = [
        ("EH01", True, False),
        ("EH01", True, False),
        ("EH02", False, False),
        ("EH03", False, True),
    ]
    assert_same_rows(
        tables.monitoring_log.select("stake_id", "has_measurement", "is_lost"), visits
    )
    reasons = [(6, "bad_date"), (7, "no_position"), (8, "no_stake_id")]
    assert_same_rows(tables.quarantined_rows.select("row_index", "reason"), reasons)
    invalid_workbooks = [
        ("raw/half.xlsx", "missing_column", ["Z (WGS84)"]),
        ("raw/empty.xlsx", "unreadable", []),
    ]
    assert_same_rows(tables.quarantined_workbooks.drop("error"), invalid_workbooks)
    assert (output_dir / "measurements" / "folder=raw" / "campaign=2023-2024").is_dir()
    assert "unreadable date" in caplog.text


def test_loads_different_network_with_custom_settings(spark):
    headers = ("Pole", "Day", "E", "N", "H")
    settings = Settings(
        sheets=("North",),
        headers=headers,
        header_row=1,
        first_data_row=2,
        file_keyword="poles",
        glacier_prefixes=(("N", "north"),),
    )
    files = {
        "raw/poles1920b.xlsx": make_workbook(
            {"North": {1: headers, 2: ("N1", "1-2-2020", 1, 2, 3)}}
        )
    }
    tables = ingest.load_workbooks(make_files_df(spark, files), settings).tables
    assert_same_rows(
        tables.measurements.select("stake_id", "glacier", "source_order"),
        [("N1", "north", 20192)],
    )


def test_coordinate_columns_are_required_for_measurements_but_not_monitoring_log(
    spark, tmp_path
):
    sheet_rows_df = make_df(spark, "sheet_rows", [SheetRow(1)]).drop(
        "x_cell", "y_cell", "comment_cell"
    )
    with pytest.raises(MissingColumnError, match="x_cell, y_cell"):
        ingest.store_measurements(sheet_rows_df, str(tmp_path))
    log_df = ingest.store_monitoring_log(sheet_rows_df, str(tmp_path))
    assert_same_rows(
        log_df.select("stake_id", "gps_comment", "has_measurement", "is_lost"),
        [("EH01", "", False, False)],
    )


@pytest.mark.parametrize("data", ["sample_folder", "empty_folder"])
def test_folder_scan_matches_decoded_workbooks_table(spark, request, data):
    folder = request.getfixturevalue(data)
    decoded_df = decode_workbooks(spark.read.parquet(f"{folder}/workbooks.parquet"))
    assert_same_rows(loading.scan_workbooks(spark, folder), get_sheet_rows(decoded_df))

"""Tests that sheet-row files load into the same tables as the equivalent workbooks."""

import csv
import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firnflow.cli import main
from firnflow.plans.ingest import load_decoded
from firnflow.queries import inputs
from firnflow.sources.row_files import FORMATS, RowFolders
from firnflow.sources.workbooks import decode_workbooks, get_sheet_rows
from tests.builders import NOON, make_df, make_survey_workbook
from tests.compare import assert_same_rows

# Synthetic workbook whose file name and cells need escaping.
EDGE_CASE_WORKBOOK = (
    "raw/a+b %41 ñ stakes2324a.xlsx",
    NOON,
    make_survey_workbook([('#EH"1,\\', "3/1/2024", 1, 2, 3, "a\nb")]),
)


@pytest.fixture(scope="module")
def decoded(spark, sample_folder):
    workbooks = inputs.workbooks(spark, sample_folder).unionByName(
        make_df(spark, "workbooks", [EDGE_CASE_WORKBOOK])
    )
    return (
        decode_workbooks(workbooks)
        .where("verdict = 'ok' AND file_path NOT RLIKE '/[._]'")
        .checkpoint()
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_row_files_match_workbook_tables_without_python_udfs(
    spark, decoded, tmp_path, capsys, file_format
):
    sheet_rows = get_sheet_rows(decoded).toArrow()
    rows_by_file = defaultdict(list)
    for row in sheet_rows.to_pylist():
        rows_by_file[row.pop("file_path")].append(row)
    for file_index, (path, rows) in enumerate(rows_by_file.items()):
        file = tmp_path / f"{path}.{file_format}"
        file.parent.mkdir(exist_ok=True)
        schema = pa.schema(list(sheet_rows.schema)[1:][:: (-1) ** file_index])
        if file_format == "parquet":
            pq.write_table(pa.Table.from_pylist(rows, schema), file)
        else:
            with file.open("w", newline="", encoding="utf-8-sig") as stream:
                csv.DictWriter(stream, schema.names).writerows(
                    [dict(zip(schema.names, schema.names)), *rows]
                )

    records = RowFolders(
        str(tmp_path / "raw"), str(tmp_path / "validation"), file_format
    ).decode(spark)
    records.explain()
    assert not any(
        keyword in plan
        for plan in [capsys.readouterr().out]
        for keyword in ("Python", "Arrow", "Pandas")
    )
    actual = load_decoded(records).tables
    expected = load_decoded(decoded).tables
    for name in ("measurements", "monitoring_log", "quarantined_rows"):
        assert_same_rows(getattr(actual, name), getattr(expected, name))


def test_csv_file_with_missing_column_is_quarantined(spark, tmp_path, capsys):
    header = "sheet_name,row_index,stake_cell,date_cell,x_cell,y_cell"
    row = "Stakes Hurd,5,EH1,3-1-2024,1,2"
    (tmp_path / "stakes2324a.csv").write_text(
        f"extra,{header},z_cell\n,{row}\n,Other sheet,6,EH2,3-1-2024,1,2\n"
    )
    (tmp_path / "flat.csv").write_text(f"{header}\n{row}\n")
    main(
        [
            "ingest",
            "--raw",
            str(tmp_path),
            "--rows",
            "csv",
            "--output",
            str(tmp_path / "tables"),
        ]
    )
    assert json.loads(capsys.readouterr().out)["ledger"] == 2
    output_tables = {
        table.name: spark.read.parquet(str(table))
        for table in (tmp_path / "tables").iterdir()
    }
    assert_same_rows(
        output_tables["measurements"].select("stake_id", "campaign", "z"),
        [("EH1", "2023-2024", None)],
    )
    assert_same_rows(
        output_tables["quarantined_workbooks"],
        [("raw/flat", "missing_column", ["z_cell"], None)],
    )

"""After any incremental update, the mirrored tables must match a full load, even if earlier runs were interrupted."""

import json
import os

import pytest

from firnflow import Settings
from firnflow.cli import main
from firnflow.plans.ingest import load_decoded
from firnflow.plans.sync import WorkbookMirror
from firnflow.sinks.keyed_table import KeyedTable
from firnflow.sources.folders import WorkbookFolders
from tests.builders import make_survey_workbook
from tests.compare import assert_same_rows


def survey(n_fixes, x=1):
    return make_survey_workbook(
        [
            *((f"EH{n}", "03/01/24", x, 2, 3) for n in range(n_fixes)),
            ("EH99", "sin fecha", 1, 2),
        ]
    )


@pytest.fixture
def field(tmp_path):
    for folder_name in ("raw", "validation"):
        (tmp_path / folder_name).mkdir()
    return WorkbookFolders(str(tmp_path / "raw"), str(tmp_path / "validation"))


def assert_matches_full_load(spark, mirror, source_folders):
    for stored_df, expected_df in zip(
        mirror.tables(), load_decoded(source_folders.decode(spark)).tables
    ):
        assert_same_rows(stored_df, expected_df)


def test_update_syncs_added_replaced_and_deleted_workbooks(spark, field, tmp_path):
    names = [
        "raw/stakes2324a",
        "validation/stakes2324a",
        "raw/touched",
        "raw/spoiled",
        "raw/withdrawn",
        "raw/unlinked",
    ]
    files = {
        name: tmp_path / f"{name}.xlsx" for name in [*names, "raw/added", "raw/empty"]
    }
    original_content = survey(2)
    for name in names:
        files[name].write_bytes(original_content)
    mirror = WorkbookMirror(spark, str(tmp_path / "tables"), Settings(table_buckets=3))
    assert_same_rows(
        mirror.update(field), [(f"{name}.xlsx", "added", "ok", 0, 2) for name in names]
    )

    # Change only the content of the first file and only the timestamps of the second. The corruption is synthetic.
    original_stat = files["raw/stakes2324a"].stat()
    files["raw/stakes2324a"].write_bytes(survey(2, x=7))
    os.utime(
        files["raw/stakes2324a"],
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    os.utime(files["raw/touched"], (0, 0))
    files["raw/spoiled"].write_bytes(original_content[:99])
    files["raw/withdrawn"].rename(files["raw/added"])
    files["raw/unlinked"].unlink()
    files["raw/unlinked"].symlink_to("nowhere")
    files["raw/empty"].touch()
    assert_same_rows(
        mirror.update(field),
        [
            ("raw/stakes2324a.xlsx", "replaced", "ok", 2, 2),
            ("validation/stakes2324a.xlsx", "unchanged", "ok", 2, 2),
            ("raw/touched.xlsx", "unchanged", "ok", 2, 2),
            ("raw/spoiled.xlsx", "replaced", "unreadable", 2, 0),
            ("raw/withdrawn.xlsx", "withdrawn", None, 2, 0),
            ("raw/unlinked.xlsx", "replaced", "vanished", 2, 0),
            ("raw/added.xlsx", "added", "ok", 0, 2),
            ("raw/empty.xlsx", "added", "unreadable", 0, 0),
        ],
    )
    assert_matches_full_load(spark, mirror, field)
    assert (
        spark.read.parquet(str(tmp_path / "tables" / "begun_files" / "batch=2")).count()
        == 6
    )


def test_recovers_from_interrupted_update_even_if_files_are_reverted(
    spark, field, tmp_path, monkeypatch, capsys
):
    file = tmp_path / "raw" / "a.xlsx"
    transient_file = tmp_path / "raw" / "passing.xlsx"
    original_content = survey(2)
    output_dir = str(tmp_path / "tables")
    mirror = WorkbookMirror(spark, output_dir)
    assert mirror.update(field).isEmpty()
    file.write_bytes(original_content)
    mirror.update(field)

    def fail_on_ledger_write(table, *args, original_replace=KeyedTable.replace):
        if table.path.endswith("ledger"):
            raise InterruptedError
        original_replace(table, *args)

    for path in (file, transient_file):
        path.write_bytes(survey(5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", fail_on_ledger_write)
        mirror.update(field)
    file.write_bytes(original_content)
    transient_file.unlink()
    assert_same_rows(mirror.update(field), [("raw/a.xlsx", "unchanged", "ok", 2, 2)])
    assert_matches_full_load(spark, mirror, field)

    paths_before_sync = sorted((tmp_path / "tables").rglob("*"))
    main(["sync", "--raw", field.raw, "--output", output_dir])
    assert json.loads(capsys.readouterr().out) == {"unchanged": 1}
    assert sorted((tmp_path / "tables").rglob("*")) == paths_before_sync

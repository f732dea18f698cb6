"""Workbook ingestion must handle any file name and survive corrupt files. The corrupt files are synthetic."""

import errno
import io
import os
import time
import zipfile
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from firnflow import DEFAULTS
from firnflow.plans.ingest import load_decoded
from firnflow.queries.catalog import QUERIES
from firnflow.sources import workbook_source, workbooks
from firnflow.sources.directory import Directory
from firnflow.sources.folders import WorkbookFolders
from firnflow.sources.workbook_source import WorkbookEntry, Shelf, WorkbookSource
from firnflow.streaming.ingest import build_workbook_ingest_job
from tests.builders import NOON, make_survey_workbook, write_tables
from tests.compare import assert_same_rows

EDGE_CASE_NAMES = [
    "_a.xlsx",
    ".a.xlsx",
    "a 10:30.xlsx",
    "a%2Eb [1].xlsx",
    "\xf1" * 100 + ".xlsx",
    f"%{'0' * 64}.xlsx",
]


def make_corrupt_lzma_zip():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("a", bytes(range(256)) * 8)
    return buffer.getvalue()[:40] + b"\xff" * 20 + buffer.getvalue()[60:]


def deliveries(names):
    valid_files = {
        name: make_survey_workbook([(f"EH{i}", "03/01/24", 1, 2, 3)])
        for i, name in enumerate(names)
    }
    return valid_files | {"packed.xlsx": make_corrupt_lzma_zip()}


def expected_ledger(names):
    return [
        *((f"raw/{name}", "ok", 1, 0) for name in names),
        ("raw/packed.xlsx", "unreadable", 0, 0),
    ]


def get_file_status(folder, name):
    batches = Shelf({"raw": str(folder)}, DEFAULTS).read([("raw", name.encode())])
    return pa.Table.from_batches(batches)["verdict"][0].as_py()


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    (folder / "subfolder.xlsx").mkdir(parents=True)
    for name, content in deliveries(
        [*EDGE_CASE_NAMES, "subfolder.xlsx/a.xlsx"]
    ).items():
        (folder / name).write_bytes(content)
    return folder


def test_ledger_has_one_row_per_file(spark, raw, tmp_path, caplog):
    (raw / os.fsdecode(b"latin \xf1.xlsx")).write_bytes(
        (raw / EDGE_CASE_NAMES[0]).read_bytes()
    )
    (raw / "gone.xlsx").symlink_to("nowhere")
    (raw / "loop.xlsx").symlink_to("loop.xlsx")
    folders = WorkbookFolders(str(raw))
    expected = expected_ledger([*EDGE_CASE_NAMES, r"latin \xf1.xlsx"])
    expected += [
        ("raw/gone.xlsx", "vanished", 0, 0),
        ("raw/loop.xlsx", "inaccessible", 0, 0),
    ]
    tables = load_decoded(folders.decode(spark)).tables
    assert_same_rows(tables.ledger.drop("digest"), expected)
    assert all(
        error for (error,) in tables.quarantined_workbooks.select("error").collect()
    )
    assert (
        "folder raw as unreadable: 1" in caplog.text
        and "folder raw as vanished: 1" in caplog.text
    )

    job = build_workbook_ingest_job(
        spark, folders, str(tmp_path / "job"), files_per_batch=6
    )
    assert_same_rows(job.catch_up().drop("digest"), expected)
    assert job.table.version() == 1


def test_stream_resumes_when_file_is_removed_after_listing(spark, raw, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("made-up crash")

    job = build_workbook_ingest_job(
        spark, WorkbookFolders(str(raw)), str(tmp_path / "job")
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, handle_batch=fail_batch).catch_up()
    (raw / EDGE_CASE_NAMES[0]).rename(raw / "later.xlsx")
    expected = [
        *expected_ledger([*EDGE_CASE_NAMES[1:], "later.xlsx"]),
        (f"raw/{EDGE_CASE_NAMES[0]}", "vanished", 0, 0),
    ]
    assert_same_rows(job.catch_up().drop("digest"), expected)


def test_running_stream_discovers_new_file(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    job = build_workbook_ingest_job(
        spark, WorkbookFolders(str(tmp_path / "raw")), str(tmp_path / "job")
    )
    query = job.start(every="100 milliseconds")
    deadline = time.monotonic() + 300
    try:
        (tmp_path / "upload").write_bytes(make_survey_workbook())
        (tmp_path / "upload").rename(tmp_path / "raw" / "_late.xlsx")
        while job.table.version() is None and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_same_rows(job.table.read().drop("digest"), [("raw/_late.xlsx", "ok", 0, 0)])


def test_files_are_read_exactly_once_after_uncommitted_offset(raw, tmp_path):
    source = WorkbookSource(
        {"raw": str(raw), "offsets": str(tmp_path / "offsets"), "files_per_batch": "3"}
    )

    def list_files(reader, start, end):
        return [
            name.decode()
            for partition in reader.partitions(start, end)
            for _, name in partition.value
        ]

    (raw / "uploading.xlsx").touch()
    stopped = source.streamReader(None)
    committed = stopped.latestOffset()
    _ = stopped.latestOffset()
    resumed = source.streamReader(None)
    end = resumed.latestOffset()
    assert resumed.latestOffset() == end
    assert list_files(resumed, resumed.initialOffset(), committed) == (
        first_batch := list_files(stopped, {"deliveries": 0}, committed)
    )
    assert sorted(first_batch + list_files(resumed, committed, end)) == sorted(
        deliveries(EDGE_CASE_NAMES)
    )

    (raw / "uploading.xlsx").write_bytes(make_survey_workbook())
    assert list_files(resumed, end, resumed.latestOffset()) == ["uploading.xlsx"]


def test_partitions_are_balanced_by_file_count_and_size():
    files = [
        WorkbookEntry("raw", b"%d" % i, 4 << 20 if i < 40 else 100)
        for i in range(3_000)
    ]
    partitions = [
        partition.value
        for partition in Shelf({}, DEFAULTS, min_partitions=2).planned(files)
    ]
    assert sorted(file for part in partitions for file in part) == sorted(
        file[:2] for file in files
    )
    assert len(partitions) == 11 and {
        sum(int(name) < 40 for _, name in part) for part in partitions
    } == {3, 4}
    assert len(Shelf({}, DEFAULTS).planned(files[40:])) == 3


@pytest.mark.parametrize(
    ("faults", "verdict"),
    [
        ([errno.EIO] * 3, "ok"),
        ([errno.EIO] * 4, "inaccessible"),
        ([errno.EACCES], "inaccessible"),
    ],
)
def test_retries_transient_errors_and_reports_persistent_errors(
    raw, monkeypatch, faults, verdict
):
    pending_errors = list(faults)

    def flaky_read(directory, name, original_read=Directory.read):
        if pending_errors:
            raise OSError(pending_errors.pop(), "made-up fault")
        return original_read(directory, name)

    monkeypatch.setattr(workbook_source, "RETRY_SECONDS", (0, 0, 0))
    monkeypatch.setattr(Directory, "read", flaky_read)
    assert get_file_status(raw, EDGE_CASE_NAMES[0]) == verdict


def test_infrastructure_errors_propagate(raw, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        get_file_status(tmp_path / "not mounted", EDGE_CASE_NAMES[0])

    def raise_memory_error(content):
        raise MemoryError

    monkeypatch.setattr(workbooks, "Workbook", raise_memory_error)
    with pytest.raises(MemoryError):
        get_file_status(raw, EDGE_CASE_NAMES[0])


def test_catalog_queries_preserve_names_invalid_on_filesystem(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, "x" * 300 + ".xlsx", "a\0b.xlsx"]
    folder = write_tables(
        tmp_path,
        workbooks=[
            (f"raw/{name}", NOON, data) for name, data in deliveries(names).items()
        ],
    )

    def run_query(query):
        return QUERIES[query](spark, folder)

    assert_same_rows(
        run_query("check_workbooks"),
        [(path, status, []) for path, status, *_ in expected_ledger(names)],
    )
    assert_same_rows(
        run_query("scan_workbooks").select("file_path"),
        [(f"raw/{name}",) for name in names],
    )
    assert_same_rows(
        run_query("ingest_workbooks").select("source_file"), [(name,) for name in names]
    )
    assert_same_rows(run_query("stream_workbook_ingest"), expected_ledger(names))
    assert run_query("survey_run").first() == (
        len(names),
        [],
        0,
        len(names),
        0,
        0,
        0,
        0,
        None,
    )


def test_py4j_call_count_does_not_grow_with_file_count(spark, raw, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []

    def record_command(command, *args, send=client.send_command, **kwargs):
        calls.append(command)
        return send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_command)

    def count_jvm_calls(n_files):
        calls.clear()
        assert WorkbookFolders(str(raw)).fingerprints(spark).count() == n_files
        return sum(command.startswith("c\n") for command in calls)

    baseline_calls = count_jvm_calls(7)
    for i in range(3_000):
        (raw / f"{i}.xlsx").touch()
    assert 0 < count_jvm_calls(3_007) < baseline_calls + 100


def test_missing_history_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        WorkbookFolders(str(tmp_path / "absent")).decode(spark)

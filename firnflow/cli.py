"""Command-line interface. Spark options, such as the master, come from ``spark-submit`` or its defaults file."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from firnflow.operators import forecast
from firnflow.operators.cleaning import Cleaning, ClusteredFixes
from firnflow.plans.archive import HOLDOUT, FixArchive
from firnflow.plans.ingest import ingest_workbooks
from firnflow.plans.season import season_update
from firnflow.plans.survey import DeliveryRejectedError, archive_run, survey_run
from firnflow.plans.sync import WorkbookMirror
from firnflow.queries.catalog import QUERIES
from firnflow.scale.workspace import checkpoint_rows
from firnflow.schemas import MissingColumnError
from firnflow.settings import Settings
from firnflow.sinks.editions import SnapshotStore, get_current_snapshot
from firnflow.sinks.map_layers import read_layer_catalog
from firnflow.sinks.trajectory_table import open_trajectories, store_trajectories
from firnflow.sinks.waypoints import write_waypoints
from firnflow.sources.folders import WorkbookFolders
from firnflow.sources.row_files import FORMATS, RowFolders
from firnflow.streaming import alerts, monitors, tracks
from firnflow.streaming.ingest import build_workbook_ingest_job
from firnflow.streaming.inputs import read_table_stream
from firnflow.streaming.job import StreamJob

# Maps each streaming job name to its factory and the input tables whose landing folders it reads.
_STREAMING_JOBS = {
    "campaign_progress": (monitors.campaign_progress, ["sheet_rows"]),
    "last_positions": (monitors.last_positions, ["fixes"]),
    "arrival_lag": (monitors.arrival_lag, ["fixes"]),
    "field_sessions": (monitors.field_sessions, ["fixes"]),
    "clean_trajectories": (tracks.clean_trajectories, ["fixes"]),
    "track_revisions": (tracks.track_revisions, ["fixes"]),
    "forecast_errors": (alerts.forecast_errors, ["holdout_fixes"]),
    "refound_stakes": (alerts.refound_stakes, ["visit_notes", "fixes"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(arguments)
    except (MissingColumnError, DeliveryRejectedError) as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    job_opts = argparse.ArgumentParser(add_help=False)
    job_opts.add_argument("--output", required=True, help="folder for the results")
    job_opts.add_argument(
        "--settings", type=Path, help="JSON file with fields of firnflow.Settings"
    )

    folder_opts = argparse.ArgumentParser(add_help=False)
    folder_opts.add_argument(
        "--raw", required=True, help="folder of the workbooks with the history"
    )
    folder_opts.add_argument(
        "--validation", help="folder of the workbooks with the hold-out"
    )

    file_opts = argparse.ArgumentParser(add_help=False, parents=[folder_opts])
    file_opts.add_argument(
        "--rows",
        choices=FORMATS,
        help="the folders hold files of sheet rows in place of workbooks",
    )

    table_opts = argparse.ArgumentParser(add_help=False)
    table_opts.add_argument("--fixes", required=True, help="table of fixes")
    table_opts.add_argument("--notes", help="table of visit notes")

    forecast_opts = argparse.ArgumentParser(add_help=False)
    forecast_opts.add_argument(
        "--target-date",
        type=dt.date.fromisoformat,
        help="day to forecast, as YYYY-MM-DD",
    )
    forecast_opts.add_argument(
        "--max-speed", type=float, help="metres per day above which a fix is an outlier"
    )

    analysis_opts = argparse.ArgumentParser(add_help=False, parents=[forecast_opts])
    analysis_opts.add_argument(
        "--validate",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="score the forecasts",
    )

    stream_opts = argparse.ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )
    stream_opts.add_argument(
        "--files-per-batch",
        type=int,
        default=1_000,
        help="most files per folder in one batch",
    )

    parser = argparse.ArgumentParser(
        prog="firnflow", description="Spark jobs for glacier stake surveys."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    survey = commands.add_parser(
        "survey",
        parents=[file_opts, job_opts, analysis_opts],
        help="workbooks in, all outputs out",
    )
    survey.add_argument(
        "--allow-empty",
        action="store_true",
        help="publish even if no workbook is usable",
    )
    survey.set_defaults(run=_cmd_survey)

    archive = commands.add_parser(
        "archive",
        parents=[table_opts, job_opts, analysis_opts],
        help="Parquet tables in, all outputs out",
    )
    archive.add_argument("--holdout", help="table of hold-out fixes")
    archive.set_defaults(run=_cmd_archive)

    season = commands.add_parser(
        "season",
        parents=[table_opts, job_opts, forecast_opts],
        help="close a season and publish for the next",
    )
    season.add_argument(
        "--revisions", required=True, help="table of corrections to merge"
    )
    season.add_argument("--holdout", required=True, help="table of the season's fixes")
    season.add_argument(
        "--next-target-date",
        required=True,
        type=dt.date.fromisoformat,
        help="day to forecast next",
    )
    season.set_defaults(run=_cmd_season)

    waypoints = commands.add_parser(
        "waypoints",
        parents=[table_opts, job_opts, forecast_opts],
        help="GeoJSON points for the crews",
    )
    waypoints.set_defaults(run=_cmd_waypoints)

    ingest = commands.add_parser(
        "ingest", parents=[file_opts, job_opts], help="load workbooks into tables"
    )
    ingest.set_defaults(run=_cmd_ingest)

    sync = commands.add_parser(
        "sync",
        parents=[folder_opts, job_opts],
        help="follow added, overwritten and withdrawn workbooks",
    )
    sync.set_defaults(run=_cmd_sync)

    bucket = commands.add_parser(
        "bucket",
        parents=[job_opts],
        help="store fixes so that archive and waypoints shuffle none",
    )
    bucket.add_argument("--fixes", required=True, help="table of fixes")
    bucket.set_defaults(run=_cmd_bucket)

    editions = commands.add_parser(
        "editions", help="list the editions of an output folder and the current layers"
    )
    editions.add_argument("--output", required=True, help="folder of the results")
    editions.set_defaults(run=_cmd_editions)

    watch = commands.add_parser(
        "watch",
        parents=[folder_opts, job_opts, stream_opts],
        help="load workbooks as they land, each once",
    )
    watch.set_defaults(run=_cmd_watch)

    stream = commands.add_parser(
        "stream",
        parents=[job_opts, stream_opts],
        help="keep a table current as Parquet files land",
    )
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder per input table, such as fixes",
    )
    stream.add_argument(
        "--history", help="table of fixes to forecast from, for forecast_errors"
    )
    stream.set_defaults(run=_cmd_stream)

    update = commands.add_parser(
        "update",
        parents=[job_opts],
        help="change the archive and refresh its velocities",
    )
    update.add_argument(
        "--fixes",
        help="table of fixes from which to create the archive, if it does not exist",
    )
    update.add_argument("--revisions", help="table of corrections to merge")
    update.add_argument("--promote", help="table of hold-out fixes to add")
    update.add_argument(
        "--origin",
        default=HOLDOUT,
        help="name under which the promoted fixes are recorded",
    )
    update.set_defaults(run=_cmd_update)

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    query.set_defaults(run=_cmd_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_cmd_list
    )
    return parser


def _spark() -> SparkSession:
    """Get or create the session. In local mode, shuffle partitions default to the core count instead of 200."""
    spark = SparkSession.builder.appName("firnflow").getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _settings(arguments: argparse.Namespace) -> Settings:
    config = (
        json.loads(arguments.settings.read_text(encoding="utf-8"))
        if arguments.settings
        else {}
    )
    overrides = {
        name: getattr(arguments, name, None) for name in ("target_date", "max_speed")
    }
    return Settings.from_mapping(
        config | {name: value for name, value in overrides.items() if value is not None}
    )


def _get_input_folders(arguments: argparse.Namespace) -> WorkbookFolders | RowFolders:
    if getattr(arguments, "rows", None):
        return RowFolders(arguments.raw, arguments.validation, arguments.rows)
    return WorkbookFolders(arguments.raw, arguments.validation)


def _print_report(report: DataFrame) -> None:
    print(json.dumps(report.first().asDict(), indent=2))


def _print_row_counts(tables: dict[str, DataFrame]) -> None:
    print(json.dumps({name: df.count() for name, df in tables.items()}, indent=2))


def _tables(*paths: str | None) -> list[DataFrame | None]:
    return [_spark().read.parquet(path) if path else None for path in paths]


def _fixes(path: str) -> DataFrame | ClusteredFixes:
    """Read fixes from a Parquet table or from the output of the ``bucket`` command."""
    return (
        open_trajectories(_spark(), path)
        if get_current_snapshot(_spark(), path)
        else _spark().read.parquet(path)
    )


def _print_change_counts(changes: DataFrame) -> None:
    print(
        json.dumps(dict(sorted(changes.groupBy("change").count().collect())), indent=2)
    )


def _run_streaming_job(job: StreamJob, trigger_interval: str | None) -> None:
    if trigger_interval:
        job.start(trigger_interval).awaitTermination()
    else:
        job.catch_up()


def _cmd_survey(arguments: argparse.Namespace) -> None:
    options = {"validate": arguments.validate, "allow_empty": arguments.allow_empty}
    _print_report(
        survey_run(
            _spark(),
            _get_input_folders(arguments),
            arguments.output,
            _settings(arguments),
            **options,
        )
    )


def _cmd_archive(arguments: argparse.Namespace) -> None:
    tables = _fixes(arguments.fixes), *_tables(arguments.notes, arguments.holdout)
    _print_report(
        archive_run(*tables, arguments.output, _settings(arguments), arguments.validate)
    )


def _cmd_season(arguments: argparse.Namespace) -> None:
    tables = _tables(
        arguments.fixes, arguments.revisions, arguments.holdout, arguments.notes
    )
    _print_change_counts(
        season_update(
            *tables, arguments.output, arguments.next_target_date, _settings(arguments)
        )
    )


def _cmd_waypoints(arguments: argparse.Namespace) -> None:
    fixes, (notes,), settings = (
        _fixes(arguments.fixes),
        _tables(arguments.notes),
        _settings(arguments),
    )
    stakes = forecast.with_status(
        Cleaning(fixes, settings).histories(), notes, settings
    )
    points = checkpoint_rows(
        forecast.waypoints(forecast.position_forecast(stakes, settings), settings)
    )
    write_waypoints(points, arguments.output)
    _print_row_counts(
        {
            "waypoints": points.dropna(),
            "unconverted_waypoints": points.filter("latitude IS NULL"),
        }
    )


def _cmd_ingest(arguments: argparse.Namespace) -> None:
    settings = _settings(arguments)
    _print_row_counts(
        ingest_workbooks(
            _get_input_folders(arguments).decode(_spark(), settings),
            arguments.output,
            settings,
        )._asdict()
    )


def _cmd_sync(arguments: argparse.Namespace) -> None:
    _print_change_counts(
        WorkbookMirror(_spark(), arguments.output, _settings(arguments)).update(
            _get_input_folders(arguments)
        )
    )


def _cmd_bucket(arguments: argparse.Namespace) -> None:
    stored_tables = store_trajectories(
        _spark().read.parquet(arguments.fixes), arguments.output, _settings(arguments)
    )
    _print_row_counts(
        {name: df for name, df in stored_tables._asdict().items() if df is not None}
    )


def _cmd_editions(arguments: argparse.Namespace) -> None:
    store = SnapshotStore(_spark(), arguments.output)
    current, *earlier = [snapshot.path for snapshot in store.published()] or [None]
    layers = (
        [
            row.asDict()
            for row in sorted(read_layer_catalog(_spark(), current).collect())
        ]
        if current
        else []
    )
    unfinished = [snapshot.path for snapshot in store.unfinished()]
    print(
        json.dumps(
            {
                "current": current,
                "earlier": earlier,
                "unfinished": unfinished,
                "layers": layers,
            },
            indent=2,
        )
    )


def _cmd_watch(arguments: argparse.Namespace) -> None:
    options = {
        "settings": _settings(arguments),
        "files_per_batch": arguments.files_per_batch,
    }
    _run_streaming_job(
        build_workbook_ingest_job(
            _spark(), _get_input_folders(arguments), arguments.output, **options
        ),
        arguments.every,
    )


def _cmd_stream(arguments: argparse.Namespace) -> None:
    build_job, tables = _STREAMING_JOBS[arguments.name]
    job_params = inspect.signature(build_job).parameters
    options = {"settings": _settings(arguments)} if "settings" in job_params else {}
    if "history" in job_params:
        if not arguments.history:
            raise SystemExit(f"{arguments.name} needs --history")
        options["history"] = _spark().read.parquet(arguments.history)
    inputs = [
        read_table_stream(
            _spark(), f"{arguments.landing}/{name}", name, arguments.files_per_batch
        )
        for name in tables
    ]
    _run_streaming_job(
        build_job(*inputs, folder=arguments.output, **options), arguments.every
    )


def _cmd_update(arguments: argparse.Namespace) -> None:
    archive = FixArchive(_spark(), arguments.output, _settings(arguments))
    read_parquet = _spark().read.parquet
    if arguments.fixes:
        archive.create(read_parquet(arguments.fixes))
    if arguments.revisions:
        archive.apply_revisions(read_parquet(arguments.revisions))
    if arguments.promote:
        archive.promote(read_parquet(arguments.promote), arguments.origin)
    _print_row_counts(
        {"fixes": archive.fixes(), "velocities": archive.refresh_velocities()}
    )


def _cmd_query(arguments: argparse.Namespace) -> None:
    result = QUERIES[arguments.name](_spark(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")

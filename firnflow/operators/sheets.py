"""Parse field sheet text cells into typed measurements, the visit log and the rejected rows.

``read_cells`` does all the parsing. All three tables are derived from its result, which keeps them consistent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.dates import normalize_date, parse_date
from firnflow.functions.labels import file_labels, glacier_of
from firnflow.functions.text import contains_ignore_case, parse_number, trim_whitespace
from firnflow.schemas import CELL_COLUMNS, require_columns
from firnflow.settings import DEFAULTS, Settings

BAD_DATE = "bad_date"

# Cell columns that may be missing from an input that is only used to build the visit log.
OPTIONAL_LOG_COLUMNS = ("x_cell", "y_cell", "z_cell", "comment_cell")


def read_cells(
    sheet_rows: DataFrame,
    settings: Settings = DEFAULTS,
    optional_columns: Sequence[str] = ("comment_cell",),
) -> DataFrame:
    """Filter to the survey sheets and parse their cells. Missing ``optional_columns`` are treated as null.

    Adds ``stake_id``, ``date``, ``x``, ``y``, ``z`` and ``reason``, the first measurement validation check
    that the row fails.

    Raises:
        MissingColumnError: If a required column is missing.
    """
    required_columns = [
        "source_file",
        "sheet_name",
        *(name for name in CELL_COLUMNS if name not in optional_columns),
    ]
    require_columns(sheet_rows, required_columns, "sheet rows")
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in CELL_COLUMNS
        if name not in sheet_rows.columns
    }
    return parse_cells(
        sheet_rows.filter(F.col("sheet_name").isin(*settings.sheets)).withColumns(
            missing_columns
        ),
        settings,
    )


def parse_cells(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the parsed columns described in ``read_cells`` to any DataFrame with all six cell columns."""
    text_columns = {
        f"{name}_text": trim_whitespace(F.col(f"{name}_cell"))
        for name in ("stake", "x", "y", "z")
    }
    text_columns["date_text"] = normalize_date(F.col("date_cell"), settings)
    parsed_values = F.struct(
        F.col("stake_text").alias("stake_id"),
        parse_date(F.col("date_text")).alias("date"),
        *(parse_number(F.col(f"{axis}_text")).alias(axis) for axis in "xyz"),
        *(
            (F.coalesce(f"{name}_text", F.lit("")) == "").alias(f"lacks_{name}")
            for name in ("stake", "date", "x", "y")
        ),
    )
    reason = (
        F.when(F.col("lacks_stake"), "no_stake_id")
        .when(F.col("lacks_x") | F.col("lacks_y"), "no_position")
        .when(F.isnull("x") | F.isnull("y"), "bad_coordinate")
        .when(F.col("lacks_date"), "no_date")
        .when(F.isnull("date"), BAD_DATE)
    )
    # The generator blocks predicate pushdown. Without it, Spark would repeat the parsing in every filter.
    return (
        rows.withColumns(text_columns)
        .withColumn("values", parsed_values)
        .select(*rows.columns, F.inline(F.array("values")))
        .withColumn("reason", reason)
    )


def measurements(
    cells: DataFrame,
    settings: Settings = DEFAULTS,
    id_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return one typed row per sheet row with a stake id, a valid date and numeric x and y. Height may be null.

    The glacier is derived from the stake id and the campaign from the file name, never from the sheet or the date.
    ``id_columns`` identify the source row and are passed through.
    """
    require_columns(cells, id_columns, "sheet rows")
    return cells.filter(F.isnull("reason")).select(
        *id_columns,
        "stake_id",
        F.col("date_cell").alias("date_raw"),
        "x",
        "y",
        "z",
        "date",
        glacier_of("stake_id", settings).alias("glacier"),
        "source_file",
        *file_labels("source_file", settings),
    )


def monitoring_log(
    cells: DataFrame,
    settings: Settings = DEFAULTS,
    id_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return one row per stake visit, with or without a position, flagging reports of lost and new stakes."""
    require_columns(cells, id_columns, "sheet rows")
    comment = F.col("comment_cell")
    return cells.filter(~F.col("lacks_stake")).select(
        *id_columns,
        "stake_id",
        "date",
        "source_file",
        *file_labels("source_file", settings),
        F.coalesce(trim_whitespace(comment), F.lit("")).alias("gps_comment"),
        F.isnull("reason").alias("has_measurement"),
        contains_ignore_case(comment, settings.lost_marker).alias("is_lost"),
        contains_ignore_case(comment, settings.new_marker).alias("is_new"),
    )


def rejected_rows(
    cells: DataFrame, id_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the rows that failed validation, with their raw cell values and the rejection ``reason``."""
    source_columns = [
        *id_columns,
        "source_file",
        "sheet_name",
        "row_index",
        "stake_cell",
        "date_cell",
        "x_cell",
        "y_cell",
    ]
    require_columns(cells, source_columns, "sheet rows")
    return cells.filter(F.isnotnull("reason")).select(*source_columns, "reason")


def parse_survey_dates(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct date cell with its normalised text, parsed date and row count."""
    require_columns(sheet_rows, ["date_cell"], "sheet rows")
    return (
        sheet_rows.filter(F.isnotnull("date_cell"))
        .groupBy("date_cell")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("normalized", normalize_date(F.col("date_cell"), settings))
        .select(
            "date_cell",
            "normalized",
            parse_date(F.col("normalized")).alias("date"),
            "n_rows",
        )
    )

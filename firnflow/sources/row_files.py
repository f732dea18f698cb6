"""Read surveys stored as CSV or Parquet files of sheet rows, one file per survey, without Python workers.

Each file has the columns ``sheet_name``, ``row_index`` and the six cell columns, in any order; the comment is optional.
The file name without its format extension is used as the workbook name, so ``stakes2324a.xlsx.csv`` maps to the
2023-2024 campaign. Spark's readers skip empty files and names that start with ``_`` or ``.``.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.scale.workspace import prepare_lookup
from firnflow.schemas import CELL_COLUMNS, to_ddl
from firnflow.settings import DEFAULTS, Settings
from firnflow.sources.filesystem import exists, literal_glob
from firnflow.sources.workbooks import MISSING_COLUMN, OK, RAW, VALIDATION

FORMATS = ("csv", "parquet")

_ROW_SCHEMA = {
    "sheet_name": "string",
    "row_index": "int",
    **dict.fromkeys(CELL_COLUMNS, "string"),
}
_REQUIRED_COLUMNS = sorted(set(_ROW_SCHEMA) - {"comment_cell"})


@dataclass(frozen=True)
class RowFolders:
    """The equivalent of ``WorkbookFolders`` for CSV or Parquet row files.

    A CSV file is quarantined if a required header is missing from its first ``max_columns`` columns. A column missing
    from a Parquet file is read as null, which quarantines the rows.
    """

    raw: str
    validation: str | None = None
    file_format: str = "csv"
    max_columns: int = 32

    def decode(self, spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
        """Return one record per file and one per survey sheet row, in the same format as ``decode_workbooks``."""
        if self.file_format not in FORMATS:
            raise ValueError(f"file_format must be one of {', '.join(FORMATS)}")
        if not exists(spark, self.raw):
            raise FileNotFoundError(f"No folder of row files at {self.raw}")
        files, rows = (
            self._csv_files(spark)
            if self.file_format == "csv"
            else self._parquet_files(spark)
        )
        statuses = files.withColumn(
            "verdict", F.when(F.size("missing") > 0, MISSING_COLUMN).otherwise(OK)
        )
        rows = rows.filter(F.col("sheet_name").isin(*settings.sheets)).withColumn(
            "verdict", F.lit(OK)
        )
        null_columns = dict.fromkeys(["digest", "error"], F.lit(None).cast("string"))
        return statuses.withColumns(null_columns).unionByName(
            rows, allowMissingColumns=True
        )

    def _parquet_files(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        rows = self._scan(spark, _ROW_SCHEMA | {"row_index": "bigint"})
        rows = rows.withColumn("row_index", F.col("row_index").cast("int"))
        return (
            rows.select("file_path")
            .distinct()
            .withColumn("missing", F.array().cast("array<string>")),
            rows,
        )

    def _csv_files(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Resolve CSV columns by name by joining each line to its file's header, since Spark matches by position."""
        fields = {f"field_{index}": "string" for index in range(self.max_columns)}
        lines = self._scan(spark, fields, multiLine=True, escape='"')
        lines = lines.select("file_path", F.array(*fields).alias("line"))
        is_header = F.array_contains("line", "sheet_name") & F.array_contains(
            "line", "stake_cell"
        )
        header = F.coalesce(F.min(F.when(is_header, F.col("line"))), F.array())
        positions = (
            F.nullif(F.array_position(header, name), F.lit(0)).cast("int").alias(name)
            for name in _ROW_SCHEMA
        )
        missing = F.array_except(F.lit(_REQUIRED_COLUMNS), header).alias("missing")
        files = prepare_lookup(lines.groupBy("file_path").agg(missing, *positions))

        cells = (
            F.try_element_at("line", F.col(col)).try_cast(dtype).alias(col)
            for col, dtype in _ROW_SCHEMA.items()
        )
        rows = (
            lines.join(files, "file_path")
            .filter(F.size("missing") == 0)
            .select("file_path", *cells)
        )
        return files.select("file_path", "missing"), rows

    def _scan(
        self, spark: SparkSession, schema: dict[str, str], **options: object
    ) -> DataFrame:
        """Read both folders, adding the ``file_path`` of the workbook that each file represents."""
        options |= {
            "format": self.file_format,
            "schema": to_ddl(schema),
            "pathGlobFilter": f"*.{self.file_format}",
        }
        load = partial(spark.read.load, **options)
        folders = {RAW: self.raw, VALIDATION: self.validation}
        scans = (
            load(literal_glob(path)).withColumn(
                "file_path", F.concat(F.lit(f"{role}/"), self._workbook_name())
            )
            for role, path in folders.items()
            if path and exists(spark, path)
        )
        return reduce(DataFrame.union, scans)

    def _workbook_name(self) -> Column:
        """Decode the file name and strip its extension. Spark URI-encodes the name, so a plus sign is literal."""
        name = F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        )
        return F.left(name, F.length(name) - len(f".{self.file_format}"))

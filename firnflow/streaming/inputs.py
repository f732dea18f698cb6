"""Read, deduplicate and replay input tables as streams."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.schemas import TABLE_SCHEMAS, to_ddl, require_columns
from firnflow.sources.filesystem import find, literal_glob

REPLAY_BATCHES = 3

_FILES_PER_REPLAY_BATCH = 4


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of table ``name``."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(literal_glob(folder))


def each_once(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``.

    Spark shuffles all rows with the same id to one task, so each Arrow batch is first deduplicated to limit skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def replay_table(
    df: DataFrame, folder: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Copy a stored table's rows to a new folder and stream them in approximately ``n_batches`` micro-batches."""
    require_columns(df, TABLE_SCHEMAS[name], name)
    df = df.select(
        *(F.col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[name].items())
    )
    rows_per_file = math.ceil(df.count() / (n_batches * _FILES_PER_REPLAY_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    n_files = len(find(df.sparkSession, folder, "*.parquet"))
    return read_table_stream(
        df.sparkSession, folder, name, max(1, math.ceil(n_files / n_batches))
    )

"""GeoParquet 1.1 output, with the geometry type, bounding box and CRS in each file's footer metadata.

Spark's Parquet writer cannot add this metadata, so tasks write the files with PyArrow. Features are sorted along
a Hilbert curve and store their bounding box in the ``bbox`` column. Its statistics let readers prune nearly all
row groups outside a queried area.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.functions import wkb
from firnflow.functions.hilbert import hilbert_index
from firnflow.sources.directory import Directory
from firnflow.sources.filesystem import find, qualify_path

VERSION = "1.1.0"
FEATURES_PER_GROUP = 5_000
BATCHES_PER_FILE = 100

_GEOMETRY, _BBOX = "geometry", "bbox"
_FOOTERS = "file string, n_features long, geo string"
_DECLARATION = (
    "primary_column string, columns map<string, struct<encoding: string, geometry_types: array<string>, "
    "crs: struct<id: struct<authority: string, code: string>>, bbox: array<double>>>"
)


class BoundingBox(NamedTuple):
    """An axis-aligned rectangle in map coordinates, with inclusive bounds."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def meets_feature(self) -> Column:
        """Return a predicate for features whose ``bbox`` intersects this box. It is pushed down to the Parquet scan."""
        xmin, ymin, xmax, ymax = (F.col(_BBOX)[bound] for bound in self._fields)
        return (
            (xmin <= self.xmax)
            & (xmax >= self.xmin)
            & (ymin <= self.ymax)
            & (ymax >= self.ymin)
        )


def write_features(
    features: DataFrame,
    folder: str,
    kind: str,
    crs: dict | None,
    key: Sequence[str],
    derived: Mapping[str, Column] | None = None,
) -> None:
    """Write features to a new directory. Empty input writes nothing, and task retries are idempotent.

    Args:
        features: Any attribute columns, plus the ``vertices`` from which ``geometry`` and ``bbox`` are built.
        kind: ``wkb.POINT`` or ``wkb.LINE``.
        crs: The coordinate reference system as PROJJSON, or None if it is unknown.
        key: Columns that identify a feature. They spread a spatial hotspot across many files to avoid skew.
        derived: Large columns derived from the others. They are computed after the sort to avoid shuffling them.
    """
    centre = (
        F.array_min(f"vertices.{axis}") / 2 + F.array_max(f"vertices.{axis}") / 2
        for axis in "xy"
    )
    indexed_df = features.withColumn("curve_place", hilbert_index(*centre))
    sorted_df = indexed_df.repartitionByRange("curve_place", *key).sortWithinPartitions(
        "curve_place", *key
    )
    write_partition = partial(
        _write_files,
        folder=qualify_path(features.sparkSession, folder),
        kind=kind,
        crs=crs,
    )
    output_df = sorted_df.drop("curve_place").withColumns(dict(derived or {}))
    output_df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def read_file_metadata(
    spark: SparkSession, folder: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Read the GeoParquet metadata of each matching ``file`` in the directory. Tasks read only the footers.

    Returns ``encoding``, ``geometry_type``, ``crs`` (authority:code), ``n_features`` and the ``BoundingBox`` fields.
    """
    folder = qualify_path(spark, folder)
    names = pa.array(
        [path.removeprefix(f"{folder}/") for path in find(spark, folder, pattern)],
        pa.string(),
    )
    files_df = spark.createDataFrame(pa.table({"file": names}))
    footers_df = files_df.mapInArrow(partial(_read_footers, folder=folder), _FOOTERS)
    column_meta = F.col("geo.columns")[F.col("geo.primary_column")]
    return footers_df.withColumn("geo", F.from_json("geo", _DECLARATION)).select(
        "file",
        column_meta["encoding"].alias("encoding"),
        F.array_join(column_meta["geometry_types"], ",").alias("geometry_type"),
        F.concat(
            column_meta["crs"]["id"]["authority"],
            F.lit(":"),
            column_meta["crs"]["id"]["code"],
        ).alias("crs"),
        "n_features",
        *(
            F.get(column_meta["bbox"], index).alias(bound)
            for index, bound in enumerate(BoundingBox._fields)
        ),
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, kind: str, crs: dict | None
) -> Iterator[pa.RecordBatch]:
    directory = Directory(folder)
    batches = filter(len, batches)
    for file_index, first_batch in enumerate(batches):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.parquet"
        with directory.writing(name) as stream:
            _write_file(
                chain([first_batch], islice(batches, BATCHES_PER_FILE - 1)),
                stream,
                kind,
                crs,
            )
        yield pa.record_batch({"file": [name]})


def _write_file(
    batches: Iterable[pa.RecordBatch],
    stream: pa.NativeFile,
    kind: str,
    crs: dict | None,
) -> None:
    writer = None
    min_xy = np.full(2, np.inf)
    max_xy = np.full(2, -np.inf)
    for batch in batches:
        bboxes = wkb.compute_bounding_boxes(batch["vertices"])
        min_xy = np.minimum(min_xy, bboxes[:, :2].min(axis=0))
        max_xy = np.maximum(max_xy, bboxes[:, 2:].max(axis=0))
        features = batch.drop_columns("vertices").append_column(
            _GEOMETRY, wkb.encode(batch["vertices"], kind)
        )
        features = features.append_column(
            _BBOX, pa.StructArray.from_arrays(list(bboxes.T), BoundingBox._fields)
        )
        # A stored Arrow schema is fixed before the bbox is known, and would hide the geo metadata from some readers.
        writer = writer or pq.ParquetWriter(
            stream, features.schema, compression="zstd", store_schema=False
        )
        writer.write_batch(features, row_group_size=FEATURES_PER_GROUP)

    covering = {"bbox": {bound: [_BBOX, bound] for bound in BoundingBox._fields}}
    column_meta = {
        "encoding": "WKB",
        "geometry_types": [kind],
        "crs": crs,
        "covering": covering,
    }
    if np.isfinite([min_xy, max_xy]).all():
        column_meta["bbox"] = [*min_xy.tolist(), *max_xy.tolist()]
    geo_meta = {
        "version": VERSION,
        "primary_column": _GEOMETRY,
        "columns": {_GEOMETRY: column_meta},
    }
    writer.add_key_value_metadata({"geo": json.dumps(geo_meta)})
    writer.close()


def _read_footers(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    directory = Directory(folder)
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with directory.open(name) as file:
            footer = pq.read_metadata(file)
        geo_meta = pa.array([(footer.metadata or {}).get(b"geo")], pa.string())
        yield pa.record_batch(
            {"file": [name], "n_features": [footer.num_rows], "geo": geo_meta}
        )

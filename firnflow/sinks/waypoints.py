"""Waypoint export as newline-delimited GeoJSON, for handheld receivers and web maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.sinks.parquet_tables import replace_table

FEATURES_DATASET = "waypoints"
UNCONVERTED_DATASET = "unconverted_waypoints"


def write_waypoints(waypoints: DataFrame, folder: str) -> None:
    """Overwrite the GeoJSON features and the Parquet table of points with a null latitude. Scans the input twice."""
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("stake_id").alias("id"),
        point.alias("geometry"),
        F.struct("stake_id", "kind", F.col("position_date").alias("date")).alias(
            "properties"
        ),
    )
    geojson_df = waypoints.filter(F.isnotnull("latitude")).select(F.to_json(feature))
    geojson_df.write.mode("overwrite").text(f"{folder}/{FEATURES_DATASET}")
    replace_table(
        waypoints.filter(F.isnull("latitude")).drop("latitude", "longitude"),
        folder,
        UNCONVERTED_DATASET,
    )

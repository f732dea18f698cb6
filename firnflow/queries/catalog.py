"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firnflow.queries import (
    archive,
    campaigns,
    estimates,
    forecasts,
    ice,
    loading,
    publishing,
    quality,
    streams,
    tracks,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        loading,
        tracks,
        campaigns,
        forecasts,
        publishing,
        quality,
        ice,
        archive,
        streams,
        estimates,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

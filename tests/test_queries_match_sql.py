"""Every query with reference SQL must match DuckDB on sample, edge-case and empty tables."""

import importlib
import importlib.util
from functools import partial

import pytest

from firnflow.queries.catalog import QUERIES
from firnflow.scale.concurrent import run_concurrently
from tests.compare import assert_matches_sql


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(spark, sample_folder, awkward_folder, empty_folder, name):
    def compare(folder):
        assert_matches_sql(
            QUERIES[name](spark, folder), get_reference_sql(name), folder
        )

    run_concurrently(
        spark,
        {
            folder: partial(compare, folder)
            for folder in (sample_folder, awkward_folder, empty_folder)
        },
    )

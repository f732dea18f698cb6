"""Spark jobs for repeated position surveys of slowly moving markers, such as stakes on a glacier."""

import sys

from pyspark import cloudpickle

from firnflow.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

# Pickle by value so that functions running in Python workers are serialised with their tasks.
# Executors need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

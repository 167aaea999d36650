"""Spark jobs that turn stored shop pages and messy laptop listings into a clean price catalogue."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

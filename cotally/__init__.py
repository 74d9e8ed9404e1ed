"""Common words, co-occurrence recommendations, text clustering and link manifests on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy helpers used in tasks by value, so executors need NumPy and
# PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

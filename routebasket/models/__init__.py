"""Ranking models trained per route or model group, with all groups in the same Spark job."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors need only NumPy, pandas and
# PyArrow and do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

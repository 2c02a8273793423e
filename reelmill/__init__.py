"""Reelmill: Spark jobs that turn the raw exports of a film-rating service into tables, rankings and models."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

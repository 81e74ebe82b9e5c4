"""Spark jobs for processing object detections from in-store cameras."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy-based functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

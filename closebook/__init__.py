"""A daily-price warehouse on Spark: load bars, keep history current, derive and publish metrics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the array kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Flight operations analytics on Apache Spark: a medallion data lake, reports, models and streaming jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the small amount of code that runs in Python tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

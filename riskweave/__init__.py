"""Feature engineering, data quality, statistics and credit scoring on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy helpers that run on executors are serialised with
# their tasks and this package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

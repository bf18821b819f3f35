"""General-purpose DataFrame operators that are robust to key skew."""

import sys

from pyspark import cloudpickle

# Pickle this package's few NumPy routines by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

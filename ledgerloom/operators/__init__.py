"""Domain-agnostic DataFrame operators that are robust to data skew."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value, so executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

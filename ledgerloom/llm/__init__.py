"""Operators that turn a raw text corpus into training data for language models.

They operate on documents: DataFrames with a bigint `doc_id` and a string `text`. Unless an operator
documents otherwise:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Every input row produces its own output, even if its `doc_id` is null or the row is a duplicate.
- Other columns pass through unchanged, whatever their names, unless a name collides with an output
  column, in which case the output column overwrites it.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame, reads only the columns it specifies, and returns results keyed by
row id. Spark handles partitioning, shuffling and aggregation; numpy does the computation within
each task. `queries` applies the operators to the tables in a source directory.

All operators process text of any length without truncation, return an empty result for empty
input, and ignore or pass through extra columns regardless of their names. Each operator documents
how it handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

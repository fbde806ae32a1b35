"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, an operator preserves all input rows (including duplicates) and
columns, and appends its output columns. An output column replaces an input column of the same
name; no other name collisions are possible.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

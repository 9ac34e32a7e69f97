"""Operators that prepare a text corpus for language model training.

Each operator takes DataFrames and returns a DataFrame. It reads only its documented columns, so extra input
columns cannot collide with output columns. `queries` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

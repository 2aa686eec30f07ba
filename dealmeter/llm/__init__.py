"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames, selects only the columns it needs and defines its own output schema,
so extra input columns cannot cause name collisions. ``queries`` applies the operators to a folder
of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

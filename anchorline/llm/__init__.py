"""Operators that turn raw text into training data for language models.

Each module implements one operator, which takes DataFrames and column names. `queries` applies them
to a directory of tables. Operators that add columns overwrite input columns of the same name and
preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw text into a training corpus: filtering, deduplication, decontamination and mixing.

Each operator module works on DataFrames, and ``jobs`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

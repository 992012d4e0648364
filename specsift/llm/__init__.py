"""Operators that prepare text for training language models.

Each operator has its own module, and :mod:`specsift.llm.queries` applies them to the tables in a
data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

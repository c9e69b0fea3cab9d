"""Operators for preparing a training corpus: web archives, text extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package. Each operator reads the columns listed in its docstring and
ignores all others, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors. For this to work,
# functions and classes used in tasks must not reference any other part of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

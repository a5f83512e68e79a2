"""Operators that prepare text corpora for training language models.

Functions of this package travel to the executors by value, so they need not
have the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

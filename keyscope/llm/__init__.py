"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of an export folder. Functions that run inside tasks are shipped to the
executors by value, so only pyspark and the libraries a module imports have to
be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text, page and embedding tables for language-model training.

Every operator takes and returns DataFrames. Python functions that run on executors are shipped by
value, so workers need the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

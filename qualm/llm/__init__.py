"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters and full results. ``queries`` applies them to a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions along, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

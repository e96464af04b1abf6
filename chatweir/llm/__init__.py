"""LLM training data preparation: filtering, deduplication, search, tokenization and packing.

Operators read only the columns they reference, so other column names are unrestricted. Their
NumPy and Arrow code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

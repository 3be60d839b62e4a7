"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need
NumPy, PyArrow, ``regex`` and ``xxhash``, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

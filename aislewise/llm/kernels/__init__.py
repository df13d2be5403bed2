"""NumPy kernels that the corpus operators run on a single batch of rows or a bounded tile.

They are pickled by value, so executors need NumPy, PyArrow, ``regex`` and ``xxhash``, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

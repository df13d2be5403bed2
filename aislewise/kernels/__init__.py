"""NumPy kernels that operators run on each partition through ``mapInArrow``.

Spark partitions the data and aggregates the partial results. The kernels are pickled by value and import
nothing else from this library, so executors need only NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

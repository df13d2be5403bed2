"""Retail purchase analytics on Apache Spark.

The core dataset is *purchase lines*: one row per unit of an ``item`` that a ``member_id`` bought on a
``purchase_date``. The packages build on one another:

``functions``  column expressions
``sources``    readers and writers
``operators``  DataFrame transformations that implement the analyses
``kernels``    NumPy routines that operators run inside Spark tasks
``streaming``  restartable Structured Streaming jobs
``plans``      predefined jobs over a directory of tables
"""

__version__ = "0.1.0"

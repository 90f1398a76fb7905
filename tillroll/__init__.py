"""Retail order analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and ``models`` work on
DataFrames, ``jobs`` and ``streaming`` combine them into pipelines with input and output paths, and ``plans`` defines
named queries over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

DEFAULT_SEED = 42

# Pickle the helpers that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

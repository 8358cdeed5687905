"""Operators that prepare text for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and, at
its end, the job that applies it to a folder of tables.  Functions that run in
Spark's Python workers travel with the job by value, so executors need no
installed copy of this package."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

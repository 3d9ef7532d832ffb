"""Kernels that score one tile: a bounded set of queries against a bounded set of targets."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training.

Spark handles partitioning, shuffles and joins; within each task, NumPy processes Arrow batches
in chunks of bounded size. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

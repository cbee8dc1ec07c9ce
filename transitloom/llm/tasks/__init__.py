"""Python functions that run inside Spark tasks, each on a block or shard of bounded size.

These modules import nothing from the rest of the library and are pickled by value with each task,
so executors don't need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

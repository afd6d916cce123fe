"""Text corpus preparation for language model training: filtering, mixing and encoding."""

import sys

from pyspark import cloudpickle

# Serialize the kernels with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

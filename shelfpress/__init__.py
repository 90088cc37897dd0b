"""Turn captured shop pages and API responses into product tables and printable catalogues on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

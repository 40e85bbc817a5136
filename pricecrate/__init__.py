"""Turn captured grocery and wholesale-market pages into price tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run on executors are serialized with their tasks, and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

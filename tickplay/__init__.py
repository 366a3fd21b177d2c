"""Spark jobs for the clickstream, price ticks and market list of a mock coin-trading game."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

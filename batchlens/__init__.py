"""Sensor analytics for batch production on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so that executors don't need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

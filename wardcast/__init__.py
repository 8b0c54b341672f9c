"""Air-quality forecasting and alerting on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that fitting routines and transports are serialized with the tasks that call them.
# Executors need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Multi-horizon gradient-boosted forecasting: training, tuning, prediction and explanation."""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship it with tasks, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

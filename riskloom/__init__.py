"""Payment fraud analytics on Spark: clean, profile, derive features, train and score."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

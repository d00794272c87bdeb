"""Statistical models of questions and candidates."""

import sys

from pyspark import cloudpickle

# Pickle the model code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

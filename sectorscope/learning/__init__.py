"""Models trained on the register and tax data. Feature engineering, fitting and scoring all run on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the scoring code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

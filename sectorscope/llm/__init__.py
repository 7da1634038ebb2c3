"""Operators that prepare a text corpus for training a language model.

Each operator is a function from DataFrames to a DataFrame, defined in its own module; `queries`
applies them to a directory of tables. Nothing else in the library depends on this package.

Unless documented otherwise, an operator returns every input row once, with all its columns, and
appends its output columns, replacing any of the same name. Null text is treated as an empty
string, text is never truncated, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

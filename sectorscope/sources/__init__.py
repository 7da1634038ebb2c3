"""Readers for the input tables and for downloaded CSV, ZIP, XLSX and HTML files."""

import sys

from pyspark import cloudpickle

# Pickle the file decoders by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

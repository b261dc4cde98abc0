"""Spark jobs that turn OCR output of specimen labels into labelled words and matched collectors."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executor-side helpers are serialized with their tasks.
# Executors then need only numpy, pandas and pyarrow, not a matching install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

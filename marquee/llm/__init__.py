"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that keeps the
caller's key column. ``jobs`` has one entry point per operator over a folder of tables.

The operators' Python code is shipped with their tasks, so executors need the installed
libraries (numpy, PyArrow, tokenizers, xxhash) but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

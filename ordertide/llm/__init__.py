"""Preparing text corpora for language-model training, one module per operation."""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this package with them, so executors need NumPy and
# Arrow but no installation of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text corpora for language-model training: filters, deduplication, counts, mixing."""

import sys

from pyspark import cloudpickle

# Python functions of this package travel with the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

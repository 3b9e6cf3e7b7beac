"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, sharding."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

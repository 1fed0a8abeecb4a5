"""Prepare text corpora for training language models: extract, filter, deduplicate and pack."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare a text corpus for training language models: filtering, deduplication and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow kernels by value so that the executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

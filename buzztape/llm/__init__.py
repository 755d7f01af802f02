"""Operators that prepare text for training language models: cleaning, deduplication, scoring and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow installed but not buzztape.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

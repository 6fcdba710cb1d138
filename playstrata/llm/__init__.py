"""Prepare a text corpus for training: filtering, deduplication, scoring, anonymisation and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text corpora for language-model training: scoring, search,
filtering, de-duplication, redaction, tokenising, sharding and packing."""

import sys

from pyspark import cloudpickle

# The package's functions travel with each job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

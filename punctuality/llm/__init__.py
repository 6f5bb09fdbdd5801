"""Operators that prepare text corpora, conversations and embeddings for model training."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors as code, so that a cluster needs no installed copy of it.
register_pickle_by_value(sys.modules[__name__])

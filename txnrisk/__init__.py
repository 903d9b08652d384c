"""Transaction risk analytics on Spark.

Batch and streaming jobs for payment-fraud work: ingest and split raw payments,
compute per-account 24-hour features, build the account graph and its node
features, score with boosted-tree ensembles, evaluate and gate models, and
measure drift of the scorer's inputs and outputs.  Everything is expressed with
the DataFrame API, MLlib and Structured Streaming so that it scales out.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (grouped-map and state functions) are shipped
# by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

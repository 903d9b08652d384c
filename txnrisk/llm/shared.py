"""Objects that every task of a job reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value) -> Callable:
    """Broadcast an object of this package; the returned function gives it within tasks.

    It travels with its class, so executors need no installed copy, and a worker
    process loads it once for all its tasks.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load():
        if not hasattr(sent, "loaded"):
            sent.loaded = cloudpickle.loads(sent.value)
        return sent.loaded

    return load

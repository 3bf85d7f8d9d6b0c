"""Caching for objects that should be initialised once per Python worker, not once per task."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Held = TypeVar("Held")


class WorkerCache(Generic[Held]):
    """Broadcasts a fixed-size object. Each worker reuses its copy, including any cached state.

    The object is serialized with cloudpickle, like a task closure, because a plain broadcast would
    require its class to be installed on the executors.
    """

    def __init__(self, spark: SparkSession, value: Held):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Held:
        cache = self._broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = pickle.loads(cache["pickled"])
        return cache["loaded"]

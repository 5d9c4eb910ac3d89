"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle
from typing import NamedTuple

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper(NamedTuple):
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast via cloudpickle. Unlike tasks, plain broadcasts pickle classes by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))

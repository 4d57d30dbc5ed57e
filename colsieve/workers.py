"""Cache state that is expensive to initialize in each Python worker."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from colsieve.limits import MAX_RECIPE_BYTES


def cache_per_worker[T](
    spark: SparkSession, loader: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``loader`` once per worker process.

    ``loader`` is serialized with its closure, checked against the size limit and broadcast. Each
    worker caches the result for as long as its tasks use it.
    """
    serialized_loader = cloudpickle.dumps(loader)
    MAX_RECIPE_BYTES.enforce(spark, len(serialized_loader))
    broadcast_cache = spark.sparkContext.broadcast({"load": serialized_loader})

    def get_or_load() -> T:
        cache = broadcast_cache.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache["load"])()
        return cache["loaded"]

    return get_or_load

"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "_key_hash"


def skew_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join whose two sides are both shuffled for this join.

    Adaptive execution splits a hot partition only where both sides come
    straight from a shuffle made for the join.  A side that an aggregate has
    already partitioned by the same keys has none, and its hot key would land
    in one task.  A hash of the keys as a further join key asks for partitions
    that such a side does not have yet, so Spark shuffles it again.
    """
    hashed = F.xxhash64(*keys)
    joined = left.withColumn(_SPREAD, hashed).join(right.withColumn(_SPREAD, hashed), [*keys, _SPREAD], how)
    return joined.drop(_SPREAD)

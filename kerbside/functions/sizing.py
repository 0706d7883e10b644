"""Size-checked broadcasting.

A join side is broadcast only when it is proven small: its row count is
measured first and compared with a bound.  Above the bound the side is left
to the planner's shuffle join, so a lookup that unexpectedly grows degrades
to a slower plan instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

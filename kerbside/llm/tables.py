"""Columns of the user's own table that a job carries along."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keeping_columns(table: DataFrame, used: list[str], added: list[str], job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``table`` with the columns ``added`` that ``job`` makes from those ``used``.

    While the job runs, all other columns have names that no job uses, so they
    may be called anything.  Those called like an added one are replaced.
    """
    kept = [c for c in table.columns if c.lower() not in added]
    names = {c: c.lower() if c.lower() in used else f"column {i}" for i, c in enumerate(kept)}
    done = job(table.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return done.select(*[F.col(f"`{name}`").alias(c) for c, name in names.items()], *added)

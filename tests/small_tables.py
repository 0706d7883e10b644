"""Extracts of a few rows, each given by the columns that matter to a test."""

from __future__ import annotations

import datetime as dt

from kerbside.operators.cleaning import Clean, clean_all
from kerbside.sources.extracts import Extracts
from kerbside.sources.schemas import SCHEMAS

AT = dt.datetime(2026, 1, 1)


def small_extracts(spark, **tables: list[dict]) -> Extracts:
    """Made-up extracts; columns that a row leaves out are NULL, or one fixed time for when it was recorded."""
    made = {}
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(f, AT if f in ("exported_at", "updated_at") else None) for f in schema.names)
                for row in tables.get(name, [])]
        made[name] = spark.createDataFrame(rows, schema)
    return Extracts(**made)


def small_clean(spark, **tables: list[dict]) -> Clean:
    return clean_all(small_extracts(spark, **tables))

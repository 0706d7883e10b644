"""Quality profile of the raw extracts: missing and invalid values of every column."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import strict_date
from ..sources.extracts import Extracts

PROFILED = ["asset_register", "asset_sites", "inspections", "work_orders", "cost_ledger"]


def _date(value: Column) -> Column:
    return strict_date(value).isNotNull()


def _one_of(*labels: str) -> Callable[[Column], Column]:
    return lambda value: F.trim(value).isin(*labels)


# What a present value of a column has to satisfy.
RULES: dict[str, Callable[[Column], Column]] = {
    "install_date": _date,
    "inspection_date": _date,
    "work_date": _date,
    "cost_date": _date,
    "criticality": _one_of("Medium", "High", "Critical"),
    "flood_risk_zone": _one_of("Low", "Moderate", "High"),
    "condition_state": _one_of("Excellent", "Good", "Fair", "Poor", "Critical"),
    "risk_rating": _one_of("Low", "Moderate", "High", "Critical"),
    "planned_unplanned": _one_of("Planned", "Unplanned"),
    "contractor_used": _one_of("Yes", "No"),
    "cost_type": _one_of("Operational", "Capital", "Capital Planned"),
    "condition_score": lambda value: value.between(1, 5),
    "expected_life_years": lambda value: value > 0,
    "replacement_value_aud": lambda value: value > 0,
    "defect_count": lambda value: value >= 0,
}


def profile(table: DataFrame, name: str, rules: dict[str, Callable[[Column], Column]] = RULES) -> DataFrame:
    """``table_name, column_name, row_count, missing_count, invalid_count`` for every column, in one pass.

    NULL and blank text are missing; any other value that breaks the column's
    rule is invalid.
    """
    counts, rows = [F.count("*").alias("rows")], []
    for i, field in enumerate(table.schema.fields):
        value = F.col(f"`{field.name}`")
        missing = value.isNull()
        if isinstance(field.dataType, StringType):
            missing |= F.trim(value) == ""
        valid = rules[field.name](value) if field.name in rules else F.lit(True)
        counts += [F.count_if(missing).alias(f"missing_{i}"), F.count_if(~missing & ~valid).alias(f"invalid_{i}")]
        rows.append(F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                             F.col("rows").alias("row_count"), F.col(f"missing_{i}").alias("missing_count"),
                             F.col(f"invalid_{i}").alias("invalid_count")))
    return table.agg(*counts).select(F.inline(F.array(*rows)))


def extract_quality_report(extracts: Extracts) -> DataFrame:
    """Profile of every column of the five asset extracts, repeated rows included."""
    return reduce(DataFrame.union, [profile(getattr(extracts, name), name) for name in PROFILED])

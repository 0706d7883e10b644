"""Text and date normalisation used by every cleaning step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Dates in the extracts are typed by staff; only this exact shape is trusted.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces at both ends of every string column, keeping case and order."""
    return df.select(
        *[
            F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def strict_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` (after trimming) into a date; anything else is NULL.

    Rejects unpadded (``2004-7-3``), day-first (``03/07/2004``), impossible
    (``2019-02-30``) and placeholder (``n/a``) values instead of guessing.
    """
    t = F.trim(text if isinstance(text, Column) else F.col(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def blank_to_null(text) -> Column:
    """NULL for NULL, empty or all-space text; the trimmed text otherwise."""
    t = F.trim(text if isinstance(text, Column) else F.col(text))
    return F.when(t != "", t)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = ts if isinstance(ts, Column) else F.col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def year_month(d) -> Column:
    """``yyyy-MM`` text of a date, NULL for NULL."""
    return F.date_format(d if isinstance(d, Column) else F.col(d), "yyyy-MM")

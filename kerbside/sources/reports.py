"""Report sinks: flat CSV tables with a header row, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str) -> None:
    """Write a (small, already ordered) report as one CSV file with a header.

    Reports are bounded by types, suburbs or months, so one file is cheap;
    ``coalesce(1)`` keeps the sorted partitions in order.  Quotes are
    doubled, NULL is an empty field and no value is trimmed.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Marker the reader maps back to NULL.  An unquoted empty field (NULL as
# written) reads as this marker, while a quoted empty field stays an empty
# string; with the default marker, which is itself empty, both would be NULL.
_NULL_MARKER = "\u0000"


def read_report(spark, path: str) -> DataFrame:
    """Read a written report back as text columns, NULL and empty text kept apart."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )

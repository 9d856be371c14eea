"""Row validation helpers. The ``reason`` column is null for accepted rows and otherwise names the first failed rule."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, isnull, lit, when


class RejectedRowError(ValueError):
    """Raised when a strict load encounters an invalid row. ``row`` holds that row and its rejection reason."""

    def __init__(self, row: Row):
        self.row = row
        super().__init__(
            f"{row.asDict().get('message') or row.reason} ({row.__fields__[0]} {row[0]})"
        )


def with_reason(rows: DataFrame) -> DataFrame:
    """Add a null ``reason`` column if it is missing."""
    return (
        rows
        if "reason" in rows.columns
        else rows.withColumn("reason", lit(None).cast("string"))
    )


def reject(rows: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Mark rows matching ``condition`` as rejected, preserving any earlier rejection reason."""
    return with_reason(rows).withColumn(
        "reason", coalesce("reason", when(condition, reason))
    )


def is_accepted() -> Column:
    return isnull("reason")


def filter_accepted(rows: DataFrame) -> DataFrame:
    return with_reason(rows).where("reason IS NULL")


def filter_rejected(rows: DataFrame) -> DataFrame:
    return with_reason(rows).where("reason IS NOT NULL")


def raise_on_rejection(rows: DataFrame) -> None:
    """Raise ``RejectedRowError`` for the first rejected row, if any, ordering by the first column."""
    first_rejected = filter_rejected(rows).orderBy(rows.columns[0]).first()
    if first_rejected is not None:
        raise RejectedRowError(first_rejected)

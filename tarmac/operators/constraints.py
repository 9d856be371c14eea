"""Table constraint checks for a batch of incoming rows.

Each check returns all rows and marks violations among the still-accepted rows as rejected, so checks can be chained.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, char_length, isnotnull, isnull, lit

from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.verdicts import filter_accepted, reject


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, columns), lit(False))


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Reject rows with a null in any of ``columns``, with reason ``not_null``."""
    return reject(df, "not_null", any_null(columns))


def check_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Reject rows where a string exceeds its column's maximum length in code points, with reason ``too_long``."""
    too_long = (
        char_length(column) > max_length for column, max_length in max_lengths.items()
    )
    return reject(df, "too_long", reduce(or_, too_long, lit(False)))


def check_foreign_key(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Reject rows whose non-null ``key`` is not among the parent's unique keys, with reason ``foreign_key``."""
    joined = lookup(df, parent.selectExpr(key, "true AS _has_parent"), key)
    return _restore_column_order(
        df, reject(joined, "foreign_key", isnotnull(key) & isnull("_has_parent"))
    )


def check_unique(
    df: DataFrame,
    existing: DataFrame,
    columns: Sequence[str],
    order_by: str,
    reason: str = "unique",
) -> DataFrame:
    """Reject rows that duplicate an existing row or an earlier accepted row on ``columns``.

    ``order_by`` is a unique column that defines the row order. Keys containing a null never count as duplicates.
    """
    first_rows = get_first_per_new_key(
        filter_accepted(df), existing, columns, order_by
    ).selectExpr(order_by, "true AS _is_first")
    flagged = df.join(first_rows, order_by, "left")
    return _restore_column_order(
        df, reject(flagged, reason, ~any_null(columns) & isnull("_is_first"))
    )


def check_primary_key(
    df: DataFrame, existing: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Reject duplicate keys with reason ``primary_key``. Rows with a null key pass and are assigned one later."""
    return check_unique(df, existing, [key], order_by, "primary_key")


def get_first_per_new_key(
    df: DataFrame, existing: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the minimum ``order_by`` value for each key in ``columns`` that is not in ``existing``, one row per key.

    This uses an aggregation instead of a join, so hot keys are partially aggregated before the shuffle.
    """
    return (
        union_by_name([df.select(*columns, order_by), existing.select(*columns)])
        .where(~any_null(columns))
        .groupBy(*columns)
        .agg(
            F.min(order_by).alias(order_by),
            bool_or(isnull(order_by)).alias("_is_stored"),
        )
        .where("NOT _is_stored")
        .select(order_by)
    )


def _restore_column_order(original: DataFrame, checked: DataFrame) -> DataFrame:
    return checked.select(
        *(column for column in original.columns if column != "reason"), "reason"
    )

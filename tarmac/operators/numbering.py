"""Consecutive, deterministic row numbers and surrogate keys without a single-task bottleneck."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, lit

from tarmac.operators.joins import lookup
from tarmac.operators.verdicts import filter_accepted, is_accepted, with_reason
from tarmac.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Maximum group size to number in a single task.
MAX_WINDOW_ROWS = 100_000

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    where: Column | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Number the rows matching ``where`` from 1 in the given order. Other rows get null.

    Rows are range-partitioned, sorted and materialized with their position in the partition, so the numbers are stable
    across task retries. Only one count per partition is collected. Tied rows must be interchangeable.
    Columns in ``drop`` are used only for sorting and are not written.
    """
    condition = lit(True) if where is None else where
    partitioned, metrics = materialize_measured(
        rows.withColumn("_counted", condition)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(desc("_counted"), *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS _position",
        )
        .drop(*drop),
        last=F.max("_range"),
    )
    # No offset depends on the size of the last partition.
    last_partition = metrics["last"] or 0
    sizes = (
        dict(
            partitioned.where(f"_counted AND _range < {last_partition}")
            .groupBy("_range")
            .count()
            .collect()
        )
        if last_partition
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(last_partition)), initial=1
    )
    row_number = expr(
        f"IF(_counted, get(array({', '.join(map(str, offsets))}), _range) + _position, NULL)"
    )
    return partitioned.withColumn(name, row_number).drop(
        "_counted", "_range", "_position"
    )


def number_within(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    largest_window: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Number the rows of each group from 1, regardless of group size. The grouping columns must not be null.

    Groups of up to ``largest_window`` rows use a window function; larger ones are split across tasks. In both
    cases the result is range-partitioned by group, so partitioned writes produce few files.
    """
    group_by = list(group_by)
    rows, row_count = materialize_counted(rows)
    large_groups = (
        rows.groupBy(*group_by)
        .count()
        .where(col("count") > largest_window)
        .select(*group_by)
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .cast("bigint")
    )
    if row_count <= largest_window or large_groups.isEmpty():
        return rows.repartitionByRange(*group_by).withColumn(name, row_number)

    large_groups = materialize(large_groups)
    small_group_rows = (
        rows.join(large_groups, group_by, "left_anti")
        .repartitionByRange(*group_by)
        .withColumn(name, row_number)
    )
    numbered = number_rows(
        rows.join(large_groups, group_by, "left_semi"), [*group_by, *order_by], name
    )
    offsets = numbered.groupBy(*group_by).agg((F.min(name) - 1).alias("_before"))
    large_group_rows = (
        lookup(numbered, offsets, group_by)
        .withColumn(name, col(name) - col("_before"))
        .drop("_before")
    )
    return small_group_rows.unionByName(large_group_rows).select(*rows.columns, name)


def with_lag_columns(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **lag_columns: str,
) -> DataFrame:
    """Add values from the group's previous row, like ``lag``. ``lag_columns`` maps output names to source columns.

    Uses a self-join on a global row number, so no group has to fit in a single task.
    """
    numbered = number_rows(rows, [*group_by, *order_by], "_place")
    lag_exprs = (f"{column} AS {name}" for name, column in lag_columns.items())
    lagged = numbered.selectExpr(*group_by, "_place + 1 AS _place", *lag_exprs)
    return numbered.join(lagged, ["_place", *group_by], "left").drop("_place")


def get_max_key(key: str, *tables: DataFrame) -> Column:
    """Return the maximum ``key`` across the tables as a scalar subquery, defaulting to 0."""
    keys = tables[0].select(key)
    for table in tables[1:]:
        keys = keys.union(table.select(key))
    return keys.selectExpr(f"coalesce(max({key}), 0)").scalar()


def assign_keys(
    rows: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign auto-increment keys to accepted rows.

    Supplied keys are preserved. Rows without one get consecutive keys in the given order, starting after the maximum
    key among existing and accepted rows. Rejected rows are unchanged.
    """
    if key not in rows.columns:
        rows = rows.withColumn(key, lit(None).cast("bigint"))
    numbered = number_rows(
        with_reason(rows), order_by, "_number", is_accepted() & isnull(key)
    )
    new_key = get_max_key(key, existing, filter_accepted(numbered)) + col("_number")
    return numbered.withColumn(key, coalesce(key, new_key)).select(*rows.columns)

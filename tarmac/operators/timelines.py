"""As-of aggregations at minute granularity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, lit

from tarmac.operators.joins import union_by_name


def aggregate_as_of(
    as_of_times: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ahead: bool = False,
    **aggregations: Column
) -> DataFrame:
    """For each distinct ``keys`` and ``minute`` in ``as_of_times``, aggregate events up to and including that minute.

    With ``ahead``, aggregate events from that minute onward instead. The caller must pre-aggregate ``events``
    to a few rows per key and ``minute``. Window size is then bounded by the time range rather than the data
    volume, even for skewed keys, and no range join to the events is needed.
    """
    query_points = (
        as_of_times.select(*keys, "minute")
        .distinct()
        .withColumn("_is_moment", lit(True))
    )
    order = desc("minute") if ahead else asc("minute")
    window = (
        Window.partitionBy(*keys)
        .orderBy(order, "_is_moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_aggs = (agg.over(window).alias(name) for name, agg in aggregations.items())
    return (
        union_by_name([events, query_points])
        .select(*keys, "minute", "_is_moment", *running_aggs)
        .where("_is_moment")
        .drop("_is_moment")
    )

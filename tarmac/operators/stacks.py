"""Last-in, first-out (LIFO) matching of demands to offers across all locations, without iterating over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit

from tarmac.operators.joins import lookup
from tarmac.operators.numbering import number_within

_EVENT_COLUMNS = ("place", "minute", "item")
_MOMENT_KEY = ("place", "minute", "step")


def match_lifo(offers: DataFrame, demands: DataFrame) -> DataFrame:
    """Match each ``demand`` to the latest unmatched ``offer`` at its place, with the offer's wait time in ``waited``.

    Both inputs have three non-null columns: place, minute and id. An offer can match a demand in the same minute.

    This is equivalent to bracket matching. Stack height is a running total per place, and a demand matches the last
    offer pushed at its height. Both windows therefore have at most two rows per minute in each partition.
    """
    events = (
        offers.toDF(*_EVENT_COLUMNS)
        .withColumn("step", lit(1))
        .union(demands.withColumn("step", lit(-1)))
    )
    events = number_within(events, _MOMENT_KEY, ["item"], "number")
    event_order = "minute", desc("step")
    timeline = events.groupBy(*_MOMENT_KEY).agg(F.sum("step").alias("change"))
    previous_height = F.sum("change").over(
        Window.partitionBy("place").orderBy(*event_order)
    ) - col("change")
    with_height = lookup(
        events, timeline.withColumn("before", previous_height), _MOMENT_KEY
    )
    with_height = with_height.withColumn(
        "height", expr("before + IF(step = 1, number, 1 - number)")
    )

    window = Window.partitionBy("place", "height").orderBy(*event_order)
    match_columns = {
        "offer": lag("item").over(window),
        "waited": col("minute") - lag("minute").over(window),
    }
    matched = with_height.withColumns(match_columns).where(
        "step = -1 AND offer IS NOT NULL"
    )
    return matched.selectExpr("offer", "item AS demand", "waited")

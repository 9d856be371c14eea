"""Compute exact medians without collecting a group's values into one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, shiftright

from tarmac.operators.joins import lookup


def exact_median(
    rows: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the median of 32-bit integer ``value_col`` per ``key``, averaging the two middle values for even counts.

    A histogram of the upper 16 bits locates the one or two buckets containing the median, and only those are searched.
    Each window partition therefore has at most 65,536 rows, regardless of group size.
    """
    counts = (
        rows.groupBy(key, value_col)
        .count()
        .withColumn("band", shiftright(value_col, 16))
    )
    group_window = Window.partitionBy(key)
    median_buckets = (
        counts.groupBy(key, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .where("2 * below <= total AND 2 * (below + size) >= total")
    )
    return (
        lookup(counts, median_buckets, [key, "band"], "inner")
        .withColumn(
            "up_to",
            col("below")
            + F.sum("count").over(Window.partitionBy(key, "band").orderBy(value_col)),
        )
        .where("2 * (up_to - count) <= total AND 2 * up_to >= total")
        .groupBy(key)
        .agg(avg(value_col).alias(output_col))
    )

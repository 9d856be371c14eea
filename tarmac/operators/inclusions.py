"""Inclusion dependency discovery across all column pairs at once, without joining the input rows.

Each value is mapped to the list of columns that contain it, and identical lists are aggregated. See Kruse, Papenbrock
and Naumann, "Scaling Out the Discovery of Inclusion Dependencies" (2015).
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit, struct
from pyspark.sql.types import IntegralType, StringType

from tarmac.operators.joins import union_by_name
from tarmac.sources.scratch import materialize

TOLERANCE = 0.05


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], tolerance: float = TOLERANCE
) -> DataFrame:
    """Find child-parent pairs of integer columns or of string columns with a violation rate of at most ``tolerance``.

    ``child_rows`` counts the child's non-null rows, and ``missing_rows`` those whose value is absent from the parent.
    ``parent_coverage`` is the fraction of the parent's distinct values found in the child, and ``parent_unique``
    indicates whether the parent's values are unique.
    """
    values, column_names = _unpivot_values(tables)
    value_counts = values.groupBy("number", "text", "column").count()
    columns_by_value = value_counts.groupBy("number", "text").agg(
        collect_list(struct("column", "count")).alias("holders")
    )
    # From here on, the row count is bounded by the schema rather than the data volume.
    column_sets = (
        columns_by_value.selectExpr(
            "sort_array(holders.column) AS columns", "inline(holders)"
        )
        .groupBy("columns", col("column").alias("child"))
        .agg(F.sum("count").alias("rows"), count("*").alias("values"))
    )
    overlaps = column_sets.withColumn("parent", explode("columns")).groupBy(
        "child", "parent"
    )
    overlaps = materialize(
        overlaps.agg(F.sum("rows").alias("rows"), F.sum("values").alias("values"))
    )

    column_stats = overlaps.where("child = parent")
    children = column_stats.selectExpr("child", "rows AS child_rows")
    parents = column_stats.selectExpr(
        "parent", "values AS parent_values", "rows = values AS parent_unique"
    )
    pairs = (
        overlaps.where("child != parent")
        .join(children, "child")
        .join(parents, "parent")
    )
    missing_rows = expr("child_rows - rows")
    name_exprs = (
        lit([name[i] for name in column_names])[col(side)].alias(f"{side}_{suffix}")
        for side in ("child", "parent")
        for i, suffix in enumerate(("table", "column"))
    )
    return pairs.where(
        missing_rows <= col("child_rows") * Decimal(str(tolerance))
    ).select(
        *name_exprs,
        "child_rows",
        missing_rows.alias("missing_rows"),
        (missing_rows / col("child_rows")).alias("violation_rate"),
        expr("values / parent_values AS parent_coverage"),
        "parent_unique",
    )


def _unpivot_values(
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Unpivot non-null integer and string values into rows of ``column`` index, ``number`` and ``text``.

    Also return the table name and column name for each index.
    """
    unpivoted, column_names = [], []
    for table_name, df in tables.items():
        structs = []
        for field in df.schema:
            if isinstance(field.dataType, IntegralType | StringType):
                value_exprs = (f"`{field.name}`", "NULL")
                number, text = (
                    value_exprs
                    if isinstance(field.dataType, IntegralType)
                    else reversed(value_exprs)
                )
                structs.append(
                    f"struct({len(column_names)} AS column, bigint({number}) AS number, string({text}) AS text)"
                )
                column_names.append((table_name, field.name))
        if structs:
            unpivoted.append(df.selectExpr(f"inline(array({', '.join(structs)}))"))
    if not unpivoted:
        raise ValueError("The tables have no integer or text column")
    return (
        union_by_name(unpivoted).where("number IS NOT NULL OR text IS NOT NULL"),
        column_names,
    )

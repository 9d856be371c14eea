"""Data quality audits for all stored tables, driven by the table definitions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from tarmac.operators.joins import union_by_name
from tarmac.sources.schemas import STORED_TABLES
from tarmac.sources.tables import Tables

_PROFILE_SQL = """
    count(*) AS row_count,
    count(*) - count({column}) AS null_count,
    count(DISTINCT {column}) AS distinct_count
"""

_WIDTH_AUDIT_SQL = """
    {width} AS declared_width,
    count(*) - count({column}) AS null_count,
    count_if(char_length({column}) > {width}) AS too_long_count,
    max(char_length({column})) AS max_length
"""


def profile_columns(tables: Tables) -> DataFrame:
    """Return the row, null and distinct counts of every stored column."""
    return union_by_name(
        _aggregate_per_column(tables, name, table.columns, _PROFILE_SQL)
        for name, table in STORED_TABLES.items()
    )


def audit_column_widths(tables: Tables) -> DataFrame:
    """Return the null count, width violation count and maximum length of every column with a declared width."""
    return union_by_name(
        _aggregate_per_column(tables, name, table.widths, _WIDTH_AUDIT_SQL)
        for name, table in STORED_TABLES.items()
        if table.widths
    )


def audit_orphan_references(tables: Tables) -> DataFrame:
    """Return every non-null foreign key value that has no parent row, with its row count."""
    return union_by_name(
        tables.read(name)
        .where(isnotnull(column))
        .groupBy(column)
        .count()
        .join(_get_parent_values(tables, parent, column), column, "left")
        .where("has_parent IS NULL")
        .selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            f"CAST({column} AS STRING) AS missing_value",
            "count AS row_count",
        )
        for name, table in STORED_TABLES.items()
        for column, parent in table.parents.items()
    )


def _get_parent_values(tables: Tables, parent: str, column: str) -> DataFrame:
    values = tables.read(parent).select(column)
    return (
        values if column == STORED_TABLES[parent].key else values.distinct()
    ).withColumn("has_parent", lit(True))


def _aggregate_per_column(
    tables: Tables, table_name: str, columns: Iterable[str], metrics_sql: str
) -> DataFrame:
    """Compute one row of aggregates per column in a single table scan."""
    struct_template = f"struct('{table_name}' AS table_name, '{{column}}' AS column_name, {metrics_sql})"
    structs_sql = ", ".join(
        struct_template.format(
            column=column, width=STORED_TABLES[table_name].widths.get(column)
        )
        for column in columns
    )
    return (
        tables.read(table_name)
        .selectExpr(f"array({structs_sql}) AS measured")
        .selectExpr("inline(measured)")
    )

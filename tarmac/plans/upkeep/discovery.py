"""Infer candidate keys and foreign keys from the stored data, ignoring declared constraints."""

from functools import partial

from pyspark.sql import DataFrame

from tarmac.operators.inclusions import find_inclusion_dependencies
from tarmac.operators.unique_sets import unique_sets
from tarmac.session import concurrently
from tarmac.sources.schemas import STORED_TABLES
from tarmac.sources.tables import Tables

_COUNT_COLUMNS = ("row_count", "null_rows", "excess_rows")


def discover_keys(tables: Tables, tolerance: float) -> DataFrame:
    """Find each table's minimal ``exact`` and ``near`` unique keys. Tables are processed concurrently."""
    keys_per_table = concurrently(
        tables.spark,
        *(
            partial(unique_sets, tables.read(table), tolerance)
            for table in STORED_TABLES
        ),
    )
    key_rows = [
        (table, ",".join(key.columns), *key[1:])
        for table, table_keys in zip(STORED_TABLES, keys_per_table, strict=True)
        for key in table_keys
    ]
    schema = ", ".join(
        [
            "table_name string",
            "column_names string",
            *(f"{column} bigint" for column in _COUNT_COLUMNS),
        ]
    )
    kind_expr = "IF(excess_rows = 0, 'exact', 'near') AS kind"
    rate_expr = "excess_rows / row_count AS violation_rate"
    keys_df = tables.spark.createDataFrame(key_rows, schema).coalesce(1)
    return keys_df.selectExpr(
        "table_name", "column_names", kind_expr, *_COUNT_COLUMNS, rate_expr
    )


def discover_references(tables: Tables, tolerance: float) -> DataFrame:
    """Find foreign key candidates. True foreign keys tend to have high coverage of a unique parent column."""
    return find_inclusion_dependencies(
        {table: tables.read(table) for table in STORED_TABLES}, tolerance
    )

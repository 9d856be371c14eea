"""Test helpers for writing small input datasets and collecting results for comparison."""

import re
from collections import Counter, namedtuple
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarmac.catalog import entry_points, build_duckdb_sql, find_sql_files
from tarmac.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder, **rows) -> str:
    """Write all tables to Parquet from lists of tuples. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, table in TABLES.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in table.columns.items()
            }
        )
        records = [
            dict(zip(table.columns, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def collect_rows(df) -> list:
    """Collect a DataFrame's rows as named tuples."""
    table = df.toArrow()
    row_type = namedtuple("Row", table.column_names)
    return [row_type(**record) for record in table.to_pylist()]


def count_shuffled_rows(df) -> int:
    """Count the shuffle records written by a query. It must already have run with adaptive execution disabled."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def get_static_broadcast_plans(df) -> list[str]:
    """Return the build-side plans of broadcast hash joins chosen without runtime size statistics."""
    nodes = [df._jdf.queryExecution().sparkPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    joins = [node for node in nodes if node.nodeName() == "BroadcastHashJoin"]
    return [
        (
            join.left() if join.buildSide().toString() == "BuildLeft" else join.right()
        ).toString()
        for join in joins
    ]


def select(folder: str, sql: str) -> list:
    """Run DuckDB SQL over a folder's tables and over the library's SQL files, and return named tuples."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        for view in find_sql_files().keys() & re.findall(r"\w+", sql):
            connection.execute(f"CREATE TABLE {view} AS {build_duckdb_sql(view)}")
        relation = connection.sql(sql)
        row_type = namedtuple("Row", relation.columns, rename=True)
        return [row_type(*values) for values in relation.fetchall()]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, allowing a small tolerance for floating-point values."""

    def mask_floats(row):
        return tuple(float if isinstance(value, float) else value for value in row)

    def extract_floats(rows):
        sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    if actual_counts != expected_counts:
        pytest.fail(
            f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"
        )
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-6
    )


class EntryPointRunner(ThreadPoolExecutor):
    """Run entry points concurrently in separate Spark sessions, each at most once per dataset."""

    def __init__(self, spark, folders):
        super().__init__(max_workers=5)
        self._spark = spark
        self._folders = folders
        self._runs = {}

    def start(self, name: str, dataset: str) -> Future:
        if (name, dataset) not in self._runs:
            self._runs[name, dataset] = self.submit(self._run, name, dataset)
        return self._runs[name, dataset]

    def _run(self, name: str, dataset: str) -> list:
        return collect_rows(
            entry_points()[name](self._spark.newSession(), self._folders[dataset])
        )

    def __exit__(self, *_):
        self.shutdown(cancel_futures=True)

"""Tests for key and foreign key discovery from data alone. Both entry points are also compared with their SQL."""

from itertools import combinations
from random import Random

import pytest

from tarmac.operators import unique_sets
from tarmac.operators.inclusions import find_inclusion_dependencies
from tarmac.sources.schemas import STORED_TABLES
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows

COLUMN_NAMES = "abcdef"


def brute_force_minimal_sets(rows: list[tuple], percent: int) -> list[tuple]:
    minimal_sets = []
    for cols in (
        cols
        for size in range(len(COLUMN_NAMES))
        for cols in combinations(COLUMN_NAMES, size + 1)
    ):
        values = [tuple(row[COLUMN_NAMES.index(name)] for name in cols) for row in rows]
        non_null_values = [value for value in values if None not in value]
        duplicate_count = len(non_null_values) - len(set(non_null_values))
        is_implied = any(
            set(subset) < set(cols) and bool(subset_duplicates) == bool(duplicate_count)
            for subset, *_, subset_duplicates in minimal_sets
        )
        if 100 * duplicate_count <= percent * len(rows) and not is_implied:
            minimal_sets.append(
                (cols, len(rows), len(rows) - len(non_null_values), duplicate_count)
            )
    return minimal_sets


@pytest.mark.parametrize("repeated_rows", [0, 3, 40])
def test_pruned_search_matches_brute_force(spark, repeated_rows, monkeypatch):
    rng = Random(repeated_rows)
    cardinalities = (2, 3, 12, 40, 200, 2500)
    rows = [
        tuple(
            None if rng.random() < 0.04 else rng.randrange(size)
            for size in cardinalities
        )
        for _ in range(200)
    ]
    rows += rng.sample(rows, repeated_rows)
    counted_sets = []
    original_count = unique_sets._count
    monkeypatch.setattr(
        unique_sets,
        "_count",
        lambda sets_by_df: counted_sets.extend(sum(sets_by_df.values(), []))
        or original_count(sets_by_df),
    )

    df = spark.createDataFrame(
        rows, ", ".join(f"{name} int" for name in COLUMN_NAMES)
    ).select(*reversed(COLUMN_NAMES))
    assert_same_rows(
        unique_sets.unique_sets(df.coalesce(2)), brute_force_minimal_sets(rows, 5)
    )
    assert (
        sum(set(cols) <= set(COLUMN_NAMES) for cols in counted_sets)
        < 2 ** len(COLUMN_NAMES) * 0.6
    )


def test_counts_are_exact_for_large_skewed_table_with_nulls(spark, monkeypatch):
    monkeypatch.setattr(unique_sets, "ROWS_PER_TASK", 20_000)
    column_exprs = (
        "IF(id % 3 = 0, id DIV 6, -1) AS a",
        "string(nullif(id % 7, 0)) AS b",
        "id % 45000 AS c",
    )
    df = spark.range(0, 50_000, 1, 2).selectExpr(*column_exprs)
    rows = collect_rows(df)
    column_sets = [cols for size in (1, 2, 3) for cols in combinations("abc", size)]
    for cols, counts in unique_sets._count({df: column_sets}).items():
        non_null_values = [
            value
            for row in rows
            if None not in (value := tuple(getattr(row, name) for name in cols))
        ]
        assert counts == (
            len(set(non_null_values)),
            len(non_null_values) - len(set(non_null_values)),
        )


def test_sets_with_common_column_share_one_shuffle(spread_spark, monkeypatch):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = spread_spark.range(0, 600_000, 1, 2).selectExpr(
        *(f"id + {offset} AS {name}" for offset, name in enumerate("abcd"))
    )
    queries, original_collect = [], type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda query: queries.append(query) or original_collect(query),
    )
    assert set(unique_sets._count({df: [("a", name) for name in "bcd"]}).values()) == {
        (600_000, 0)
    }
    assert (
        sum(
            count_shuffled_rows(query)
            for query in queries
            if query.sparkSession is spread_spark
        )
        < 610_000
    )


def test_inclusion_dependencies_count_rows_require_compatible_types_and_use_inclusive_tolerance(
    spark,
):
    child_df = spark.range(0, 20, 1, 1).selectExpr(
        "tinyint(IF(id = 0, 99, id % 2)) AS link", "string(id % 2) AS text"
    )
    parent_df = spark.range(0, 4, 1, 1).selectExpr(
        "id AS key", "current_date() AS day", "string(NULL) AS blank"
    )
    dependencies = collect_rows(
        find_inclusion_dependencies({"child": child_df, "parent": parent_df})
    )
    assert dependencies == [("child", "link", "parent", "key", 20, 1, 0.05, 0.5, True)]


@pytest.mark.runs("discover_keys")
@pytest.mark.parametrize("dataset", ["sample"])
def test_discovers_declared_keys(result):
    declared_keys = {
        (name, table.key) for name, table in STORED_TABLES.items() if table.key
    }
    declared_keys |= {
        (name, ",".join(sorted(table.unique)))
        for name, table in STORED_TABLES.items()
        if table.unique
    }
    assert declared_keys <= {row[:2] for row in result if row.kind == "exact"}


@pytest.mark.runs("discover_references")
@pytest.mark.parametrize("dataset", ["sample"])
def test_discovers_declared_foreign_keys(result):
    foreign_keys = {
        (name, column, parent, column)
        for name, table in STORED_TABLES.items()
        for column, parent in table.parents.items()
    }
    assert foreign_keys <= {row[:4] for row in result}

"""Discover minimal unique column combinations, exact or approximate, with a level-wise search.

A column set's excess is its duplicate count: the number of rows with no null in the set, minus its distinct count.
Adding a column never increases the excess, which allows four pruning rules:

- supersets of an exact key are skipped;
- the excess of the full column set is a lower bound for every set, so it can rule out exact keys or all keys up front;
- a set whose columns have too low a combined cardinality is rejected without being counted;
- duplicates on a set are duplicates on its subsets, so supersets of an approximate key scan only its duplicate rows.

See Huhtala, Kärkkäinen, Porkka and Toivonen, "TANE" (1999). Only counts and hashes of frequent values are collected.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import cache, partial
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tarmac.operators.constraints import any_null
from tarmac.operators.joins import lookup, union_by_name
from tarmac.sources.scratch import materialize

TOLERANCE = 0.05

# Maximum number of column sets to count in one pass over the data.
_SETS_PER_PASS = 64

# Target row count per task. A value with more rows than this is too skewed to partition by.
ROWS_PER_TASK = 500_000

# Rows sampled per ROWS_PER_TASK to detect skewed values. Affects where rows are counted, but not the results.
_SAMPLE_SIZE = 200

# Types with the same equality semantics in Arrow and Spark.
_SIMPLE_TYPES = {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "string",
    "date",
    "timestamp",
    "timestamp_ntz",
}

Columns = tuple[str, ...]


class UniqueSet(NamedTuple):
    columns: Columns
    row_count: int
    null_rows: int
    excess_rows: int


class _Cardinality(NamedTuple):
    """A column set's distinct count and excess. If inferred, these are upper and lower bounds respectively."""

    values: int
    excess: int


def unique_sets(rows: DataFrame, tolerance: float = TOLERANCE) -> list[UniqueSet]:
    """Find minimal exact keys, and minimal approximate keys with an excess of up to ``tolerance`` times the row count."""
    total = rows.count()
    columns = tuple(sorted(rows.columns))
    if not total:
        return []
    max_excess = int(total * Fraction(str(tolerance)))
    get_duplicates = cache(lambda key: _find_duplicate_rows(rows, key) if key else rows)
    level = [(column,) for column in columns]
    # For a large table with few columns, counting all sets at once is cheaper than one shuffle per level.
    initial_levels = (
        len(columns)
        if _should_repartition(rows, total) and 2 ** len(columns) <= _SETS_PER_PASS
        else 1
    )
    initial_sets = (
        cols
        for size in range(initial_levels)
        for cols in combinations(columns, size + 1)
    )
    counts = _count({rows: sorted({*initial_sets, columns})})
    min_excess, exact_keys, approx_keys = counts[columns].excess, [], []

    def get_best_approx_key(cols: Columns) -> Columns:
        return min(
            (key for key in approx_keys if set(key) < set(cols)),
            key=lambda key: counts[key].excess,
            default=(),
        )

    while level and min_excess <= max_excess:
        exact_keys += [cols for cols in level if not counts[cols].excess]
        approx_keys += [
            cols
            for cols in level
            if 0 < counts[cols].excess <= max_excess and not get_best_approx_key(cols)
        ]
        level = _generate_supersets(
            [
                cols
                for cols in level
                if counts[cols].excess > (max_excess if min_excess else 0)
            ]
        )
        sets_to_count = defaultdict(list)
        for cols in (cols for cols in level if cols not in counts):
            counts[cols] = _infer_bounds(cols, counts, total)
            if counts[cols].excess <= max_excess:
                sets_to_count[get_duplicates(get_best_approx_key(cols))].append(cols)
        for cols, cardinality in _count(sets_to_count).items():
            # Scanning only duplicate rows gives the exact excess but undercounts distinct values.
            counts[cols] = (
                cardinality._replace(values=total)
                if get_best_approx_key(cols)
                else cardinality
            )

    keys = exact_keys + approx_keys
    null_counts = (
        rows.agg(*(count_if(any_null(key)) for key in keys)).first() if keys else ()
    )
    return [
        UniqueSet(key, total, null_rows, counts[key].excess)
        for key, null_rows in zip(keys, null_counts, strict=True)
    ]


def _generate_supersets(level: Sequence[Columns]) -> list[Columns]:
    """Generate the sets with one more column whose immediate subsets are all in ``level``."""
    level_sets = set(level)
    candidates = (
        left + right[-1:]
        for left, right in combinations(sorted(level), 2)
        if left[:-1] == right[:-1]
    )
    return [
        cols
        for cols in candidates
        if level_sets.issuperset(combinations(cols, len(cols) - 1))
    ]


def _infer_bounds(
    cols: Columns, counts: dict[Columns, _Cardinality], total: int
) -> _Cardinality:
    """Infer bounds on a column set's distinct count and excess from the counts of its subsets."""
    splits = ((cols[:i] + cols[i + 1 :], cols[i : i + 1]) for i in range(len(cols)))
    max_distinct = min(
        counts[rest].values * counts[single].values for rest, single in splits
    )
    null_count = sum(total - sum(counts[column,]) for column in cols)
    return _Cardinality(max_distinct, total - null_count - max_distinct)


def _find_duplicate_rows(rows: DataFrame, key: Columns) -> DataFrame:
    duplicate_keys = (
        rows.where(~any_null(key))
        .groupBy(*key)
        .agg((F.count("*") > 1).alias("_repeats"))
        .where("_repeats")
    )
    return materialize(lookup(rows, duplicate_keys, key, "left_semi"))


def _count(wanted: dict[DataFrame, list[Columns]]) -> dict[Columns, _Cardinality]:
    """Compute the cardinality of many column sets in one query, each over its own subset of the same table."""
    sets = [cols for target_sets in wanted.values() for cols in target_sets]
    if not sets:
        return {}
    partial_counts = union_by_name(
        part
        for rows, target_sets in wanted.items()
        for start in range(0, len(target_sets), _SETS_PER_PASS)
        for part in _compute_partial_counts(
            rows, target_sets[start : start + _SETS_PER_PASS], sets
        )
    )
    totals = (
        partial_counts.groupBy("_set").agg(F.sum("values"), F.sum("excess")).collect()
    )
    return dict.fromkeys(sets, _Cardinality(0, 0)) | {
        sets[set_id]: _Cardinality(*counts) for set_id, *counts in totals
    }


def _should_repartition(rows: DataFrame, total: int) -> bool:
    return total > ROWS_PER_TASK and _SIMPLE_TYPES.issuperset(
        dtype for _, dtype in rows.dtypes
    )


def _compute_partial_counts(
    rows: DataFrame, target_sets: list[Columns], sets: list[Columns]
) -> Iterator[DataFrame]:
    """Yield each set's partial ``values`` and ``excess`` counts over partitions with disjoint values.

    Duplicates on a set match in each of its columns, so a large table is hash-partitioned by one column and all sets
    containing it are counted within each partition. Rows with a skewed value are grouped by the full set instead.
    """
    if not _should_repartition(rows, total := rows.count()):
        yield _count_by_grouping(rows, target_sets, sets)
        return
    for column, frequent_hashes in _find_frequent_values(
        rows, sorted(set().union(*target_sets))
    ).items():
        covered_sets, target_sets = [cols for cols in target_sets if column in cols], [
            cols for cols in target_sets if column not in cols
        ]
        if not covered_sets:
            continue
        is_frequent = xxhash64(column).isin(frequent_hashes)
        infrequent_rows = rows.where(isnotnull(column) & ~is_frequent).select(
            sorted(set().union(*covered_sets))
        )
        count_partition = partial(
            _count_in_partition, {sets.index(cols): cols for cols in covered_sets}
        )
        partitioned = infrequent_rows.repartition(ceil(total / ROWS_PER_TASK), column)
        yield partitioned.mapInArrow(
            count_partition, "_set bigint, values bigint, excess bigint"
        )
        if frequent_hashes:
            yield _count_by_grouping(
                rows.where(isnotnull(column) & is_frequent), covered_sets, sets
            )


def _count_by_grouping(
    rows: DataFrame, target_sets: list[Columns], sets: list[Columns]
) -> DataFrame:
    projected = rows.select(_project_column_sets(rows, target_sets, sets)).where(
        "_set IS NOT NULL"
    )
    duplicate_counts = projected.groupBy(*projected.columns).agg(
        (F.count("*") - 1).alias("_excess")
    )
    return duplicate_counts.selectExpr(
        "bigint(_set) AS _set", "1L AS values", "_excess AS excess"
    )


def _count_in_partition(
    sets: dict[int, Columns], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's cardinality in one partition, comparing each additional column only on remaining duplicates."""
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    encoded = {
        name: rows[name].dictionary_encode().combine_chunks()
        for name in rows.column_names
    }
    codes = {
        name: array.indices.fill_null(-1).to_numpy() for name, array in encoded.items()
    }
    duplicates = {(): (np.arange(len(rows)), np.zeros(len(rows), np.int64), 0)}
    for set_id, cols in sets.items():
        for size, column in enumerate(cols, 1):
            if cols[:size] not in duplicates:
                duplicates[cols[:size]] = _refine_groups(
                    *duplicates[cols[: size - 1]][:2], codes[column]
                )
        non_null_count = np.logical_and.reduce(
            [codes[column] >= 0 for column in cols]
        ).sum()
        excess = duplicates[cols][2]
        yield pa.record_batch(
            {"_set": [set_id], "values": [non_null_count - excess], "excess": [excess]}
        )


def _refine_groups(
    places: np.ndarray, groups: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Split groups by one more column. Return the row indices, group IDs and excess of the remaining duplicates."""
    not_null = codes[places] >= 0
    places = places[not_null]
    _, groups, sizes = np.unique(
        groups[not_null] << 32 | codes[places], return_inverse=True, return_counts=True
    )
    is_duplicate = sizes[groups] > 1
    return places[is_duplicate], groups[is_duplicate], len(places) - len(sizes)


def _find_frequent_values(rows: DataFrame, columns: list[str]) -> dict[str, list[int]]:
    """Return the hashes of each column's frequent values. Columns where they cover the fewest rows come first."""
    sample = rows.sample(min(_SAMPLE_SIZE / ROWS_PER_TASK, 1.0), seed=0)
    hashes = sample.select(
        posexplode(F.array(*map(xxhash64, columns))).alias("place", "hash")
    )
    frequent_hashes = defaultdict(list)
    skewed_row_counts = defaultdict(int)
    for i, value_hash, count in (
        hashes.groupBy("place", "hash")
        .count()
        .where(col("count") > _SAMPLE_SIZE)
        .collect()
    ):
        frequent_hashes[columns[i]].append(value_hash)
        skewed_row_counts[columns[i]] += count
    return {
        column: frequent_hashes[column]
        for column in sorted(columns, key=skewed_row_counts.__getitem__)
    }


def _project_column_sets(
    rows: DataFrame, target_sets: Iterable[Columns], sets: list[Columns]
) -> Column:
    """Emit each row once per set with other columns nulled. ``_set`` is the set's index, or null if it has a null value."""

    def project(cols: Columns) -> Column:
        values = (
            name if name in cols else null_column
            for name, null_column in null_columns.items()
        )
        return struct(when(~any_null(cols), sets.index(cols)).alias("_set"), *values)

    null_columns = {
        name: lit(None).cast(dtype).alias(name) for name, dtype in rows.dtypes
    }
    return inline(F.array(*map(project, target_sets)))

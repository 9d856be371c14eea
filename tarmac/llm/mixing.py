"""Sample a corpus to target token shares, using iterative proportional fitting (raking) over multiple columns."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tarmac.llm.corpus import deterministic_uniform, unique_column_name
from tarmac.llm.raking import TOLERANCE, Cells, find_best_fit, safe_ratio, table_totals
from tarmac.operators.joins import lookup
from tarmac.sources.scratch import materialize, materialize_measured

# Up to this many non-empty cells are raked on the driver and broadcast. Above it, the same algorithm runs distributed
# and the result is joined back.
MAX_COLLECTED_CELLS = 500_000

# Maximum cardinality of each secondary margin, since their factors are sent to the executors on every iteration.
MAX_SECONDARY_MARGIN_VALUES = 1_000_000

_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Margin:
    """The target token distribution over the values of one column, which are compared as strings.

    ``weights`` maps values to relative weights. If omitted, each value's weight is its token count raised to
    ``exponent``: 1 preserves the corpus distribution and 0 makes it uniform. A value whose resulting target exceeds its
    available tokens is included in full, and the shortfall is redistributed to the others. Nulls and values missing
    from ``weights`` form a catch-all category, which keeps its original share.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def category(self) -> Column:
        """Return the category key: the value prefixed with ``=``, or an empty key for the catch-all category."""
        value = col(self.column).cast("string")
        is_weighted = (
            value.isNotNull()
            if self.weights is None
            else value.isin(list(self.weights))
        )
        return when(is_weighted, concat(lit("="), value)).otherwise("").cast("binary")

    def weight(self, category: Column, tokens: Column) -> Column:
        """Return a category's relative weight, or null for the catch-all category and categories without tokens."""
        if self.weights is None:
            weight = F.pow(tokens, self.exponent)
        else:
            names = lit([f"={name}" for name in self.weights]).cast("array<string>")
            weights = lit([float(value) for value in self.weights.values()]).cast(
                "array<double>"
            )
            weight = try_element_at(
                map_from_arrays(names, weights), category.cast("string")
            )
        return when((length(category) > 0) & (tokens > 0), weight)


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin],
    share: float = 1.0,
    tokens: str = "n_tokens",
    seed: int = 0,
    collected_cells: int = MAX_COLLECTED_CELLS,
) -> DataFrame:
    """Add each document's sampling ``probability``, a ``selected`` flag, and the relative error for each margin.

    In expectation, the selected tokens satisfy all margins and make up ``share`` of the corpus. Sampling is without
    replacement, so a value whose exponent-based target exceeds its tokens is capped at probability 1. The sample
    shrinks if explicit weights require it, or if no value is capped and only a smaller sample satisfies all margins.
    If margins conflict, the first is met and the others are approximated; see ``raking.find_best_fit``. A column such
    as ``lang_miss`` holds the signed relative deviation of the row's language from its target.

    The first margin may have any number of values, and the others up to ``MAX_SECONDARY_MARGIN_VALUES``. Documents are
    shuffled only if there are more than ``collected_cells`` distinct combinations of values.

    Selection is based on a hash of the seed, id and full text, so retries are deterministic and duplicate rows get the
    same result. Null or negative token counts are treated as zero. Empty input gives an empty result. Other columns
    pass through, unless an added column of the same name overwrites them.
    """
    if not 0 < share <= 1 or any(
        weight < 0 for margin in margins for weight in (margin.weights or {}).values()
    ):
        raise ValueError(
            "The share must be above 0 and at most 1, and no weight may be negative"
        )
    keys = [unique_column_name(docs, f"category_{i}") for i in range(len(margins))]
    keyed = docs.select(
        "*",
        *(
            margin.category().alias(key)
            for margin, key in zip(margins, keys, strict=True)
        ),
    )
    cells = keyed.groupBy(*keys).agg(
        F.sum(greatest(tokens, lit(0))).cast("double").alias("tokens")
    )
    cells, stats = materialize_measured(cells, cells=count("*"), tokens=F.sum("tokens"))
    in_memory = stats["cells"] <= collected_cells
    result_col = unique_column_name(docs, "outcome")

    if stats["tokens"] and margins:
        targets, budget, capped = _compute_targets(
            cells, dict(zip(keys, margins, strict=True)), stats["tokens"], share
        )
        cell_results = _calibrate_cells(
            cells, targets, budget, not capped, in_memory
        ).toDF(*keys, result_col)
        mixed = keyed.join(
            broadcast(cell_results) if in_memory else cell_results, keys, "left"
        )
    else:
        mixed = keyed.withColumn(result_col, lit([float(share)] + [0.0] * len(margins)))

    prob = col(result_col)[0]
    sample_cols = {
        "probability": prob,
        "selected": deterministic_uniform(lit(f"mix {seed}"), "doc_id", "text") < prob,
    }
    error_cols = {
        f"{margin.column}_miss": col(result_col)[i]
        for i, margin in enumerate(margins, 1)
    }
    return mixed.withColumns(sample_cols | error_cols).drop(*keys, result_col)


def _compute_targets(
    cells: DataFrame, margins: Mapping[str, Margin], tokens: float, share: float
) -> tuple[dict[str, DataFrame], float, bool]:
    """Return each margin's ``tokens`` and target ``share`` per value, the budget, and whether any value is capped."""
    budget = share * tokens
    capped = False
    tables = {}
    targets = {}
    for key, margin in margins.items():
        values = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
        _, stats = tables[key] = materialize_measured(
            values.withColumn("weight", margin.weight(col(key), col("tokens"))),
            tokens=expr("sum(IF(weight IS NULL, 0, tokens))"),
            weight=F.sum("weight"),
            scarcest=F.min(try_divide("tokens", "weight")),
        )
        if margin.weights is not None and stats["weight"]:
            budget = min(
                budget, stats["scarcest"] * stats["weight"] * tokens / stats["tokens"]
            )

    for key, (values, stats) in tables.items():
        if stats["weight"]:
            target_tokens = budget * stats["tokens"] / tokens
            level = target_tokens / stats["weight"]
            if level > stats["scarcest"] * (1 + TOLERANCE):
                level = _solve_water_filling(values, target_tokens, level)
                capped = True
            weighted_share = least(col("weight") * level, "tokens") / budget
            target = when(isnull("weight"), col("tokens") / tokens).otherwise(
                weighted_share
            )
        else:
            target = expr("double(weight IS NULL AND tokens > 0)")
        targets[key] = values.select(key, "tokens", target.alias("share"))
    return targets, budget, capped


def _solve_water_filling(
    values: DataFrame, target_tokens: float, level: float
) -> float:
    """Raise ``level`` (tokens per unit weight) to reach ``target_tokens``, capping each value at its token count."""
    while True:
        capped = col("weight") * level >= col("tokens")
        used, weight = values.agg(
            F.sum(when(capped, col("tokens"))), F.sum(when(~capped, col("weight")))
        ).head()
        next_level = (target_tokens - (used or 0)) / weight if weight else level
        if next_level <= level * (1 + _CONVERGENCE_TOLERANCE):
            return level
        level = next_level


def _calibrate_cells(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    budget: float,
    allow_shrink: bool,
    in_memory: bool,
) -> DataFrame:
    """Return each cell's category keys with an array of its sampling probability and per-margin relative errors."""
    spark, (first_key, *secondary_keys), shares, capacities = (
        cells.sparkSession,
        targets,
        [],
        [],
    )
    cells = lookup(cells, targets[first_key].drop("tokens"), first_key)
    for key in secondary_keys:
        values = (
            targets[key].limit(MAX_SECONDARY_MARGIN_VALUES + 1).toArrow().sort_by(key)
        )
        if len(values) > MAX_SECONDARY_MARGIN_VALUES:
            raise ValueError(
                f"Only the first margin may have more than {MAX_SECONDARY_MARGIN_VALUES} values"
            )
        shares.append(values["share"].to_numpy())
        capacities.append(values["tokens"].to_numpy())
        index_table = pa.table(
            {key: values[key], f"{key}_place": np.arange(len(values))}
        )
        cells = cells.join(spark.createDataFrame(index_table), key)
    indices = (
        array(*(f"{key}_place" for key in secondary_keys))
        .cast("array<bigint>")
        .alias("places")
    )
    sorted_cells = sort_array(
        collect_list(struct(*targets, "tokens", "share", indices))
    ).alias("cells")
    groups = cells.groupBy(first_key).agg(sorted_cells).select("cells")

    if in_memory:
        collected = groups.toArrow().combine_chunks()
        get_totals = Cells.from_groups(collected["cells"].chunk(0)).totals
    else:
        groups = materialize(groups)
        get_totals = partial(table_totals, groups)
    fit = find_best_fit(get_totals, shares, capacities, budget, allow_shrink)
    ratios = [
        safe_ratio(total, fit.size * share)
        for total, share in zip(get_totals(fit).reached, shares, strict=True)
    ]
    keys = [first_key, *secondary_keys]
    result_cols = [f"result_{i}" for i in range(len(targets) + 1)]

    def apply_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk = Cells.from_groups(batch["cells"])
            probs = chunk.weights(fit)
            all_ratios = safe_ratio(
                chunk.per_value(probs), fit.size * chunk.share
            ), *map(np.take, ratios, chunk.places)
            errors = (np.round(ratio, 8) - 1 for ratio in all_ratios)
            yield pa.record_batch(
                [*map(batch["cells"].flatten().field, keys), probs, *errors],
                keys + result_cols,
            )

    if in_memory:
        calibrated = spark.createDataFrame(
            pa.Table.from_batches(list(apply_fit(collected.to_batches())))
        )
    else:
        schema = ", ".join(
            [
                *(f"{key} binary" for key in keys),
                *(f"{name} double" for name in result_cols),
            ]
        )
        calibrated = groups.mapInArrow(apply_fit, schema)
    return calibrated.select(*keys, array(*result_cols))


def calibrate(
    cell_tokens: np.ndarray,
    categories: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    share: float,
    allow_shrink: bool = True,
) -> np.ndarray:
    """Compute each cell's sampling probability from its token count, its category per margin and the target shares."""
    budget = share * cell_tokens.sum()
    if not budget:
        return np.full(len(cell_tokens), share)
    cells = Cells(cell_tokens, categories[0], targets[0][categories[0]], categories[1:])
    capacities = [
        np.bincount(ids, cell_tokens, len(target))
        for ids, target in zip(categories, targets, strict=True)
    ]
    return cells.weights(
        find_best_fit(cells.totals, targets[1:], capacities[1:], budget, allow_shrink)
    )

"""Detect and collapse consecutively repeated word sequences, as produced by looping generators and broken pages."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
    when,
)

from tarmac.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    segment_sums,
    split_words,
    to_struct_array,
)
from tarmac.llm.corpus import sanitize_text, with_struct_fields
from tarmac.llm.lyndon import find_runs, add_sentinels

MIN_WORDS = 6
MIN_REPEATS = 4

_RESULT_SCHEMA = (
    "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: float = MIN_REPEATS
) -> DataFrame:
    """Add a ``runs`` column, sorted by start and then period, and a ``collapsed`` text column with repeats removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic sequence of
    at least ``min_words`` words that contains its smallest period at least ``min_repeats`` times.
    Periods may have any length, and runs may overlap or nest. A word is dropped if it falls in any run after that
    run's first period. The remaining words are joined with single spaces.

    Null, empty or blank texts have no runs and collapse to an empty string. Texts are never truncated. Rows are
    processed independently, so there is no shuffle, duplicates are preserved and empty input gives an empty result.
    Other columns pass through, unless overwritten by an output column of the same name.
    """
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice")
    return with_struct_fields(
        docs,
        apply_text_udf(
            partial(_collapse_runs, min_words, min_repeats),
            _RESULT_SCHEMA,
            sanitize_text(),
        ),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats (compared without rounding), or null if there are none. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and SHA-256 digests of its runs and collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.select(
        "doc_id", "runs", "collapsed", most_repeated_run(col("runs")).alias("strongest")
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _collapse_runs(min_words: int, min_repeats: float, texts: pa.Array) -> pa.Array:
    words, word_counts = split_words(texts)
    token_ids, doc_offsets = add_sentinels(
        words.dictionary_encode().indices.to_numpy(), word_counts
    )
    runs = find_runs(token_ids, min_repeats)
    positions, periods, lengths = runs[runs[:, 2] >= min_words].T
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    starts = positions - doc_offsets[doc_indices]

    word_offsets = sizes_to_offsets(word_counts)[doc_indices] + starts
    drop_starts, drop_ends = (
        np.bincount(word_offsets + shift, minlength=len(words) + 1)
        for shift in (periods, lengths)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    run_counts = np.bincount(doc_indices, minlength=len(texts))
    return to_struct_array(
        runs=to_list_array(
            to_struct_array(start=starts, length=lengths, period=periods), run_counts
        ),
        collapsed=pc.binary_join(
            to_list_array(
                words.filter(keep_mask), segment_sums(keep_mask, word_counts)
            ),
            pa.scalar(" ", words.type),
        ),
    )

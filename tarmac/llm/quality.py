"""Document quality filtering: two fixed checks, followed by a decision list learned from labelled documents.

Statistics and rules are row-level built-in expressions, so evaluating a corpus is a scan with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tarmac.llm.corpus import (
    WORD_PATTERN,
    bounded_sample,
    let,
    sanitize_text,
    with_struct_fields,
)
from tarmac.llm.decision_lists import Rule, first_match, learn_rules

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

# Maximum number of labelled documents used to learn rules.
MAX_EXAMPLES = 20_000

_CHARACTER_CLASS_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each document's full ``text``. All are zero for null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars``: words split on ASCII whitespace, and their code points.
    - ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_punctuation``: characters in each class.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    """

    def compute_counts(text: Column, words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHARACTER_CLASS_PATTERNS.items()
            },
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, let(_windows(words), _count_covered_words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        return let(
            regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lambda words: compute_counts(text, words),
        )

    return with_struct_fields(docs, let(sanitize_text(), split_and_count))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _windows(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(get(words, start + i) for i in range(WINDOW_WORDS))
        ),
    )


def _count_covered_words(windows: Column) -> Column:
    """Count the words covered by repeated n-gram windows. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def sum_coverage(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    return when(
        _count_duplicates(windows) > 0,
        let(let(sort_array(indexed_windows), find_duplicate_starts), sum_coverage),
    ).otherwise(0)


def rule_features() -> dict[str, Column]:
    """Return the feature expressions available to rules, derived from the ``text_statistics`` columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "n_words": col("n_words"),
        "n_dup_lines": col("n_dup_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_share": ratio("n_repeat_words", "n_words"),
        "distinct_share": ratio("n_distinct_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
    }


def _base_rejection_reason() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return when(col("n_words") < MIN_WORDS, "too short").when(
        is_repetitive, "repetitive"
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules to reject low-quality documents that pass the fixed checks.

    ``labels`` has ``doc_id`` and ``quality``, where 0 means poor. At most ``max_examples`` are sampled by hash.
    Null labels and labels with no matching document are ignored, and duplicate rows count once. Returns an empty
    list if there are no examples.
    """
    sample = bounded_sample(
        labels.select("doc_id", (col("quality") == 0).alias("poor")).dropna(),
        max_examples,
    )
    labelled = text_statistics(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )
    features = rule_features()
    examples = labelled.where(_base_rejection_reason().isNull()).select(
        "doc_id", "poor", *(value.alias(name) for name, value in features.items())
    )
    rows = (
        examples.distinct()
        .orderBy(xxhash64(*examples.columns))
        .limit(max_examples)
        .collect()
    )
    values = {name: np.array([row[name] for row in rows], float) for name in features}
    return learn_rules(values, np.array([row["poor"] for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``text_statistics``, ``base_failed``, ``rejected_by`` (the first matching check or rule) and ``kept``.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and empty input gives
    empty output. Null or empty text is rejected as too short. Other columns pass through, unless overwritten by an
    added column of the same name.
    """
    reason = coalesce(_base_rejection_reason(), first_match(rules, rule_features()))
    return text_statistics(docs).withColumns(
        {
            "base_failed": _base_rejection_reason().isNotNull(),
            "rejected_by": reason,
            "kept": reason.isNull(),
        }
    )

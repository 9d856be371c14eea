"""Assign the tokens of a malformed record to fields, using a hidden Markov model trained on valid rows.

The states are the fields, in order. A field can be skipped (learned from nulls) or span several tokens (learned from
values containing the separator). The observations are token shapes: the text with words and digits normalized.
Training is an aggregation, emission probabilities stay in a DataFrame, and Viterbi decoding is a column expression,
so no records are processed in Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    posexplode,
    regexp_count,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tarmac.operators.joins import lookup
from tarmac.session import concurrently
from tarmac.sources.scratch import materialize_measured

# Emission smoothing: the probability that corruption gives a token any particular shape, seen or unseen.
CORRUPTION_PROBABILITY = 1e-4

# Transition pseudocounts: for moving to the next field, and for any other transition.
_PRIOR_NEXT, _PRIOR_OTHER = 10.0, 0.01


def to_token_shape(token: Column) -> Column:
    """Replace each word with ``a`` and each digit with ``9``, in any Unicode script."""
    return regexp_replace(regexp_replace(token, r"[\p{L}\p{M}]+", "a"), r"\p{Nd}", "9")


@dataclass(frozen=True)
class FieldModel:
    """Hidden Markov model over ``fields``, with tokens delimited by the ``separator`` regex.

    ``shapes`` holds the per-field emission probabilities (``chances``) of each observed token shape.
    ``steps[i, j]`` is the log transition probability from state ``i`` to ``j``. States are start, the fields, then end.
    """

    fields: Sequence[str]
    separator: str
    shapes: DataFrame
    steps: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, fields: Sequence[str], separator: str
    ) -> "FieldModel":
        """Fit the model by counting shapes and transitions. With no rows, it expects one token per field."""
        field_indices = range(len(fields))
        field_tokens = array(
            *(split(col(field).cast("string"), separator) for field in fields)
        )
        observations = rows.select(posexplode(field_tokens)).select(
            "pos", explode("col").alias("piece")
        )
        shape_counts = observations.groupBy(to_token_shape(col("piece")).alias("shape"))
        shape_counts = shape_counts.agg(
            *(count_if(col("pos") == i).alias(f"count{i}") for i in field_indices)
        )
        (shapes, totals), transitions = concurrently(
            rows.sparkSession,
            partial(
                materialize_measured,
                shape_counts,
                **{f"count{i}": F.sum(f"count{i}") for i in field_indices},
            ),
            partial(_count_transitions, rows, fields, separator),
        )
        emissions = array(
            *(col(f"count{i}") / (totals[f"count{i}"] or 1) for i in field_indices)
        ).alias("chances")
        return cls(
            fields,
            separator,
            shapes.select("shape", emissions),
            np.log(transitions / np.triu(transitions).sum(1)[:, None]),
        )

    def label(self, records: DataFrame, text_col: str) -> DataFrame:
        """Return one row per distinct ``text_col`` value, with each field's original substring, or null if absent."""
        tokens = split(text_col, self.separator)
        texts = (
            records.select(text_col, sha2(text_col, 256).alias("digest"))
            .dropna()
            .distinct()
        )
        observations = (
            texts.select("digest", posexplode(tokens))
            .withColumn("shape", to_token_shape(col("col")))
            .drop("col")
        )
        emissions = sort_array(collect_list(struct("pos", "chances")))["chances"]
        evidence = (
            lookup(observations, self.shapes, "shape")
            .groupBy("digest")
            .agg(emissions.alias("evidence"))
        )
        labelled = texts.join(
            evidence.select("digest", self._viterbi(col("evidence")).alias("sizes")),
            "digest",
        )

        def get_span_length(start: Column | int, size: Column) -> Column:
            return length(array_join(F.slice(tokens, start, size), "")) + size

        field_values, offset = {}, lit(0)
        for i, field in enumerate(self.fields):
            size = col("sizes")[i]
            field_values[field] = when(
                size > 0,
                substr(
                    text_col,
                    get_span_length(1, offset) + 1,
                    get_span_length(offset + 1, size) - 1,
                ),
            )
            offset += size
        return labelled.withColumns(field_values).select(text_col, *self.fields)

    def _viterbi(self, evidence: Column) -> Column:
        """Return the token count per field on the most likely path. Fields are ordered, so this determines the path."""
        states = range(1, len(self.fields) + 1)

        def make_path(score: Column | float, sizes: Column) -> Column:
            return struct(lit(score).alias("score"), sizes.alias("sizes"))

        def get_best_path(
            paths: Column, state: int, log_emission: Column | float = 0.0
        ) -> Column:
            predecessors = range(min(state, states[-1]) + 1)
            scores = (
                paths[i]["score"] + float(self.steps[i, state]) + log_emission
                for i in predecessors
            )
            return greatest(
                *(make_path(score, paths[i]["sizes"]) for i, score in enumerate(scores))
            )

        def add_token(path: Column, state: Column) -> Column:
            sizes = transform(
                path["sizes"], lambda size, i: size + (i + 1 == state).cast("int")
            )
            return make_path(path["score"], sizes)

        def extend_paths(paths: Column, emissions: Column) -> Column:
            log_emissions = (
                log(coalesce(emissions[state - 1], lit(0.0)) + CORRUPTION_PROBABILITY)
                for state in states
            )
            return transform(
                array(
                    unreachable,
                    *map(partial(get_best_path, paths), states, log_emissions),
                ),
                add_token,
            )

        start, unreachable = (
            make_path(score, lit([0] * len(states))) for score in (0.0, -np.inf)
        )
        initial_paths = array(start, *[unreachable] * len(states))
        return aggregate(
            evidence,
            initial_paths,
            extend_paths,
            lambda paths: get_best_path(paths, len(states) + 1)["sizes"],
        )


def _count_transitions(
    rows: DataFrame, fields: Sequence[str], separator: str
) -> np.ndarray:
    """Return the matrix of state transition counts, including pseudocounts."""
    present = [lit(True), *map(isnotnull, fields), lit(True)]
    count_exprs = {
        (src, dst): count_if(
            reduce(
                and_,
                (~flag for flag in present[src + 1 : dst]),
                present[src] & present[dst],
            )
        )
        for src, dst in combinations(range(len(present)), 2)
    }
    for state, field in enumerate(fields, 1):
        count_exprs[state, state] = F.sum(
            regexp_count(col(field).cast("string"), lit(separator))
        )
    transitions = _PRIOR_OTHER + _PRIOR_NEXT * np.eye(len(present), k=1)
    # Assign extra tokens to the first field unless the training data favours another.
    transitions[1, 1] += 1
    for transition, count in zip(
        count_exprs, rows.agg(*count_exprs.values()).first(), strict=True
    ):
        transitions[transition] += count or 0
    return transitions

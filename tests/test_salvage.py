"""Test manifest record repair. All records here are synthetic or deliberately corrupted."""

import re
from itertools import combinations_with_replacement, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit

from tarmac.functions.manifests import RECORD_FIELDS
from tarmac.operators.labelling import CORRUPTION_PROBABILITY, FieldModel
from tarmac.plans.bookings.salvage import learn_record_fields, repair_records
from tarmac.sources.tables import Tables
from tests.support import assert_same_rows, collect_rows, select

ARABIC_DIGITS = str.maketrans("0123456789", "٠١٢٣٤٥٦٧٨٩")


def parse_unambiguous_record(text: str) -> tuple | None:
    """Parse a record with at least four tokens that ends in two 64-bit integers, or return None."""
    match = re.fullmatch(
        r"(.*)[,;]([^,;]*)[,;]\s*([+-]?\d+)\s*[,;]\s*([+-]?\d+)\s*",
        text.rstrip(",;"),
        re.DOTALL,
    )
    fields = match and (match[1], match[2], int(match[3]), int(match[4]))
    return (
        fields
        if fields and all(-(2**63) <= number < 2**63 for number in fields[2:])
        else None
    )


def make_corrupted_record(
    rng: Random, name: str, document: str, seat: int, price: int
) -> tuple[str, tuple]:
    """Return a randomly corrupted record and its recoverable fields."""
    comma_name = name.replace(" ", ", ")
    return rng.choice(
        [
            (
                f"{comma_name},{document},{seat},{price}",
                (comma_name, document, seat, price),
            ),
            (
                f"{comma_name}, Jr.;{document};{seat};{price};,",
                (f"{comma_name}, Jr.", document, seat, price),
            ),
            (
                f"{name},{document}, +{seat} ,{str(price).translate(ARABIC_DIGITS)}",
                (name, document, seat, price),
            ),
            (f"{name},{document},14C,{price}", (name, document, None, price)),
            (f"{name},{document},{seat},{2**63}", (name, document, seat, None)),
            (f"{name},{seat},{price}", (name, None, seat, price)),
            (f"{document},{seat},{price}", (None, document, seat, price)),
        ]
    )


def test_held_out_passengers_are_recovered_from_corrupted_records(spark, folders):
    passengers = Tables(spark, folders["sample"]).passengers
    is_holdout = coalesce(col("booking_number") % 20 == 0, lit(False))
    rng = Random(0)
    expected = dict(
        make_corrupted_record(rng, *row[:4])
        for row in sorted(collect_rows(passengers.where(is_holdout).dropna()))
    )
    records = spark.createDataFrame(
        [(text,) for text in expected], "record_text string"
    ).coalesce(2)
    rows = collect_rows(
        repair_records(records, learn_record_fields(passengers.where(~is_holdout)))
    )

    correct_rows = [row for row in rows if row[1:5] == expected[row.record_text]]
    recovered_count = sum(row.repaired for row in correct_rows)
    assert len(rows) == len(expected) > 1000 and len(correct_rows) > 0.97 * len(rows)
    assert recovered_count > 0.99 * sum(row.repaired for row in rows)
    assert recovered_count > 0.99 * sum(
        None not in fields for fields in expected.values()
    )


def test_viterbi_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    model = FieldModel(RECORD_FIELDS, ",", None, np.log(rng.random((6, 6))))
    emissions = [rng.random((rng.integers(1, 8), 4)) for _ in range(60)]

    def decode_brute_force(probs: np.ndarray) -> list[int]:
        def score(path: tuple) -> float:
            emission_score = np.log(
                probs[np.arange(len(path)), np.array(path) - 1] + CORRUPTION_PROBABILITY
            ).sum()
            return emission_score + sum(
                model.steps[transition] for transition in pairwise([0, *path, 5])
            )

        return list(
            map(
                max(
                    combinations_with_replacement(range(1, 5), len(probs)), key=score
                ).count,
                range(1, 5),
            )
        )

    df = spark.createDataFrame(
        [(probs.tolist(),) for probs in emissions], "evidence array<array<double>>"
    ).coalesce(1)
    actual = collect_rows(df.select(model._viterbi(col("evidence")).alias("sizes")))
    assert [row.sizes for row in actual] == list(map(decode_brute_force, emissions))


@pytest.mark.runs("repair_manifests")
def test_reports_all_malformed_records_and_repairs_unambiguous_ones(result, folder):
    malformed_sql = "SELECT request_id, record_index, record_text FROM parse_manifests WHERE reason IS NOT NULL"
    assert_same_rows([row[:3] for row in result], select(folder, malformed_sql))
    for row in result:
        assert row.repaired == (None not in row[3:7])
        assert re.search(
            ".+".join(re.escape(text) for text in row[3:5] if text), row.record_text
        )
    correct_count = sum(
        row[3:7] == parse_unambiguous_record(row.record_text) for row in result
    )
    assert correct_count >= 0.95 * sum(
        parse_unambiguous_record(row.record_text) is not None for row in result
    )
    assert correct_count >= 0.95 * sum(row.repaired for row in result)

"""Apply crew insert statements atomically, one at a time in ``statement_id`` order.

A statement claims the primary keys and the unique (flight, employee) pairs of its rows. An aborted statement claims
nothing, so its keys remain available to later statements.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, element_at, lit

from tarmac.operators.first_come import find_rejected_claimants
from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.numbering import assign_keys
from tarmac.operators.verdicts import filter_rejected
from tarmac.plans.crews.loading import CREWS, check_crew_rows, make_crew_job
from tarmac.sources.scratch import materialize

# ``fault`` is a 1-based index into this list. A statement's lowest index determines its rejection reason.
_REASONS = ["not_null", "foreign_key", "primary_key", "unique"]

# A primary key or a (flight, employee) pair, prefixed with the ``fault`` code reported if it is duplicated.
_CLAIM_KEY = ["fault", "first_value", "second_value"]


def assign_crew_statements(
    offered: DataFrame, crews: DataFrame, flights: DataFrame, employees: DataFrame
) -> DataFrame:
    """Propagate each statement's rejection reason to its rows, and assign ids to the rows of committed statements."""
    validated = materialize(check_crew_rows(offered, flights, employees))
    claims = materialize(_aggregate_statement_claims(validated, crews))
    row_violations = filter_rejected(validated).withColumn(
        "fault", array_position(lit(_REASONS), col("reason")).cast("int")
    )
    statement_violations = (
        union_by_name([row_violations, claims.where("is_stored OR uses > 1")])
        .select("statement_id", "fault")
        .distinct()
    )
    statement_reasons = (
        union_by_name(
            [
                statement_violations,
                _find_conflicting_claims(claims, statement_violations),
            ]
        )
        .groupBy("statement_id")
        .agg(element_at(lit(_REASONS), F.min("fault")).alias("reason"))
    )
    results = lookup(
        validated.drop("reason"), statement_reasons, "statement_id"
    ).select(*validated.columns)
    return assign_keys(results, crews, CREWS.key, ["statement_id", "row_id"])


ASSIGN_CREW_STATEMENTS = make_crew_job("assign_crew_statements", assign_crew_statements)


def _explode_claims(df: DataFrame) -> DataFrame:
    primary_key_code, unique_code = (
        _REASONS.index(reason) + 1 for reason in ("primary_key", "unique")
    )
    stack_expr = f"stack(2, {primary_key_code}, flight_crew_id, 0L, {unique_code}, flight_code, employee_id) AS ({', '.join(_CLAIM_KEY)})"
    return df.selectExpr("*", stack_expr).dropna(subset=_CLAIM_KEY)


def _aggregate_statement_claims(offered: DataFrame, crews: DataFrame) -> DataFrame:
    """Return each statement's distinct claims, with their count in the statement (``uses``) and an ``is_stored`` flag."""
    claim_counts = (
        _explode_claims(offered)
        .groupBy("statement_id", *_CLAIM_KEY)
        .agg(count("*").alias("uses"))
    )
    stored_claims = lookup(
        _explode_claims(crews),
        _explode_claims(offered).select(*_CLAIM_KEY).distinct(),
        _CLAIM_KEY,
        "left_semi",
    )
    return lookup(
        claim_counts,
        stored_claims.selectExpr(*_CLAIM_KEY, "true AS is_stored").distinct(),
        _CLAIM_KEY,
    )


def _find_conflicting_claims(
    claims: DataFrame, statement_violations: DataFrame
) -> DataFrame:
    """Return claims already held by an earlier committed statement. Statements in ``statement_violations`` hold none."""
    candidates = materialize(
        lookup(claims, statement_violations, "statement_id", "left_anti").select(
            "statement_id", *_CLAIM_KEY
        )
    )
    committed = lookup(
        candidates,
        find_rejected_claimants(candidates, "statement_id", _CLAIM_KEY),
        "statement_id",
        "left_anti",
    )
    with_holders = lookup(
        claims,
        committed.withColumnRenamed("statement_id", "holder"),
        _CLAIM_KEY,
        "inner",
    )
    return with_holders.where("holder < statement_id")

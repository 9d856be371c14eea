"""Find available employees for understaffed flights and assign them to the vacancies.

Both jobs operate on free intervals, the gaps between an employee's duties. An employee is available for a flight if
and only if one of their free intervals covers it, which avoids a cross join of employees and flights.
"""

from itertools import count
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    expr,
    isnull,
    lag,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tarmac.functions.times import MINUTES_PER_DAY
from tarmac.operators.intervals import (
    INTERVAL_COLUMNS,
    aggregate_covering_intervals,
    find_free_intervals,
)
from tarmac.operators.joins import broadcast_if_small, lookup, union_by_name
from tarmac.operators.numbering import assign_keys, number_rows
from tarmac.operators.timelines import aggregate_as_of
from tarmac.operators.verdicts import reject
from tarmac.plans.crews.duties import duties
from tarmac.plans.crews.roles import (
    REQUIRED_CREW_BY_ROLE,
    filter_flying_staff,
    with_crew_requirements,
)
from tarmac.session import overridden
from tarmac.sources.loads import LoadJob, as_offered
from tarmac.sources.scratch import materialize_counted, materialize_measured

# Number of flights each free interval samples per day and round, in addition to the earliest-arriving one.
_DRAWS_PER_BIDDER = 6

# Average number of free intervals whose bids one task generates and sorts, and maximum employees per task for one day.
BIDDERS_PER_TASK = 100_000
TEAM_SIZE = 500_000

# Lets a join reuse the existing partitioning when both sides are co-partitioned on a subset of the join keys.
_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_FREE_INTERVAL_COLUMNS = ["employee_id", "crew_role", "since", "until"]
_ROLE_SLOT_KEY = ["crew_role", *INTERVAL_COLUMNS]


def crew_shortages(
    timed_flights: DataFrame, crews: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per timed flight and understaffed role, with the number of ``vacancies``."""
    assigned_counts = (
        crews.join(filter_flying_staff(employees), "employee_id")
        .groupBy("flight_code", "crew_role")
        .count()
    )
    return (
        with_crew_requirements(timed_flights)
        .join(assigned_counts, ["flight_code", "crew_role"], "left")
        .selectExpr(
            "flight_code", *_ROLE_SLOT_KEY, "needed - coalesce(count, 0) AS vacancies"
        )
        .where("vacancies > 0")
    )


def count_free_crew_per_flight(
    timed_flights: DataFrame, crews: DataFrame, employees: DataFrame
) -> DataFrame:
    """For each shortage, count the available employees in that role and identify the lowest-paid one."""
    shortages, _, start, end = _materialize_with_stats(
        crew_shortages(timed_flights, crews, employees)
    )
    free_intervals = find_free_intervals(
        filter_flying_staff(employees),
        duties(crews, timed_flights),
        "employee_id",
        start,
        end,
    ).selectExpr(
        "crew_role",
        "since",
        "until",
        "1L AS free_count",
        "struct(salary, employee_id) AS cheapest",
    )
    availability = aggregate_covering_intervals(
        shortages,
        free_intervals,
        ["crew_role"],
        start,
        end,
        {"free_count": F.sum, "cheapest": F.min},
    )
    return lookup(shortages, availability, _ROLE_SLOT_KEY).selectExpr(
        "flight_code",
        "crew_role",
        "vacancies",
        "coalesce(free_count, 0) AS free_count",
        "cheapest.employee_id AS cheapest_employee",
    )


def fill_crew_vacancies(
    timed_flights: DataFrame, crews: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per vacancy with the assigned ``employee_id``, or null if no employee in that role is available.

    In each round, every free interval bids for a few of the flights it covers, each flight accepts bids up to its
    vacancy count, and the winning intervals are split around their new flights. Intervals that cover no understaffed
    flight are dropped permanently, and bidding ends when none remain. Sampling and selection are hash-based, so the
    result is independent of partitioning.
    """
    shortages, _, start, end = _materialize_with_stats(
        crew_shortages(timed_flights, crews, employees)
    )
    free_intervals = find_free_intervals(
        filter_flying_staff(employees),
        duties(crews, timed_flights),
        "employee_id",
        start,
        end,
    ).select(*_FREE_INTERVAL_COLUMNS)
    shortage_key = ["flight_code", "crew_role"]
    unfilled = shortages
    assignments = []
    for round_index in count():
        unfilled = number_rows(unfilled, [*_ROLE_SLOT_KEY, "flight_code"], "number")
        bidders, bidder_stats = materialize_measured(
            _build_bidders(free_intervals, unfilled),
            size=F.count("*"),
            people=approx_count_distinct("employee_id"),
        )
        with overridden(timed_flights.sparkSession, _CO_PARTITION_CONF):
            winning_bids, winner_count = materialize_counted(
                _select_winning_bids(
                    _generate_bids(bidders, unfilled, round_index, **bidder_stats)
                )
            )
        assignments.append(winning_bids)
        if not winner_count:
            break
        with_fill_counts = unfilled.join(
            winning_bids.groupBy(*shortage_key).count(), shortage_key, "left"
        )
        unfilled = with_fill_counts.withColumn(
            "vacancies", expr("vacancies - coalesce(count, 0)")
        ).where("vacancies > 0")
        unfilled = unfilled.select(*shortages.columns)
        free_intervals = _subtract_assigned_intervals(
            bidders.select(*_FREE_INTERVAL_COLUMNS).distinct(), winning_bids
        )

    vacancy_number = (
        row_number()
        .over(Window.partitionBy(*shortage_key).orderBy("employee_id"))
        .alias("vacancy_number")
    )
    vacancies = shortages.selectExpr(
        *shortage_key, "explode(sequence(1, CAST(vacancies AS INT))) AS vacancy_number"
    )
    return vacancies.join(
        union_by_name(assignments).select(*shortage_key, vacancy_number, "employee_id"),
        vacancies.columns,
        "left",
    )


def fill_vacancies(
    timed_flights: DataFrame, crews: DataFrame, employees: DataFrame
) -> DataFrame:
    """Fill vacancies and generate an id for each new assignment. Unfilled vacancies are rejected as ``nobody_free``."""
    results = reject(
        fill_crew_vacancies(timed_flights, crews.dropna(), employees),
        "nobody_free",
        isnull("employee_id"),
    )
    return assign_keys(
        results, crews, "flight_crew_id", ["flight_code", "crew_role", "vacancy_number"]
    )


FILL_CREW_VACANCIES = LoadJob(
    "fill_crew_vacancies",
    None,
    lambda timed_flights, store: fill_vacancies(
        timed_flights, store.with_retired("flight_crews"), store.employees
    ),
    {"flight_crews": as_offered},
)


def _materialize_with_stats(intervals: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Materialize ``intervals`` and return them with their row count, earliest departure and latest arrival."""
    intervals, stats = materialize_measured(
        intervals, count=F.count("*"), start=F.min("departs"), end=F.max("arrives")
    )
    return intervals, stats["count"], stats["start"] or 0, stats["end"] or 0


def _build_bidders(free_intervals: DataFrame, unfilled: DataFrame) -> DataFrame:
    """Return one row per free interval and day on which it covers an understaffed flight.

    ``first`` to ``last`` is the row number range of the flights departing during the remainder of that day, and
    ``soonest`` is the earliest-arriving flight in that range.
    """
    role_day_key = ["crew_role", "day"]
    days_expr = f"explode(sequence(floor(since / {MINUTES_PER_DAY}), floor(until / {MINUTES_PER_DAY}))) AS day"
    daily_starts = free_intervals.selectExpr("*", days_expr).withColumn(
        "minute", expr(f"greatest(since, day * {MINUTES_PER_DAY})")
    )
    aggregations = {
        "first": F.min("first"),
        "last": F.max("last"),
        "soonest": F.min("soonest"),
    }
    departures = unfilled.selectExpr(
        "crew_role",
        f"floor(departs / {MINUTES_PER_DAY}) AS day",
        "departs AS minute",
        "number AS first",
        "number AS last",
        "struct(arrives, number) AS soonest",
    )
    departures = departures.groupBy(*role_day_key, "minute").agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    upcoming = aggregate_as_of(
        daily_starts, departures, role_day_key, ahead=True, **aggregations
    ).where("soonest IS NOT NULL")
    # The date range bounds this table's size, so it can usually be broadcast to avoid shuffling the free intervals.
    upcoming = broadcast_if_small(*materialize_counted(upcoming))
    return lookup(daily_starts, upcoming, [*role_day_key, "minute"], "inner").where(
        "soonest.arrives <= until"
    )


def _generate_bids(
    bidders: DataFrame, unfilled: DataFrame, round_index: int, size: int, people: int
) -> DataFrame:
    """Sample candidate flights for each of the ``size`` bidders.

    Bidders are co-partitioned with flights by role and day before sampling, so the exploded bids are joined without a
    shuffle. If the employee count (``people``) is too large for one task, bidders are salted by ``team`` and the
    flights are replicated for each salt value.
    """
    num_partitions = size // BIDDERS_PER_TASK + 2
    num_salts = people // TEAM_SIZE + 1
    if num_salts > 1:
        num_salts = min(num_salts, ceil(size / unfilled.count()))
    partition_key = ["crew_role", "day", "team"]
    replicated_flights = unfilled.selectExpr(
        "*",
        f"floor(departs / {MINUTES_PER_DAY}) AS day",
        f"explode(sequence(0L, {num_salts - 1})) AS team",
    )
    salted_bidders = bidders.withColumns(
        {
            "team": pmod(xxhash64("employee_id"), num_salts),
            "soonest": col("soonest.number"),
        }
    )
    sample_exprs = (
        f"first + pmod(xxhash64(employee_id, minute, {round_index}, {sample_index}), last - first + 1)"
        for sample_index in range(_DRAWS_PER_BIDDER)
    )
    bids = salted_bidders.repartition(num_partitions, *partition_key).selectExpr(
        *_FREE_INTERVAL_COLUMNS,
        "day",
        "team",
        f"explode(array_distinct(array(soonest, {', '.join(sample_exprs)}))) AS number",
    )
    return bids.join(
        replicated_flights.repartition(num_partitions, *partition_key).hint(
            "shuffle_hash"
        ),
        [*partition_key, "number"],
    )


def _select_winning_bids(bids: DataFrame) -> DataFrame:
    """Return each flight's accepted bids, excluding any that overlap the same bidder's earlier-arriving accepted bid."""
    flight_window = Window.partitionBy("number").orderBy(
        xxhash64("employee_id", "flight_code"), "employee_id"
    )
    bidder_window = Window.partitionBy(*_FREE_INTERVAL_COLUMNS).orderBy(
        "arrives", "flight_code"
    )
    return (
        bids.where("arrives <= until")
        .withColumn("lot", row_number().over(flight_window))
        # The constant rank limit lets Spark discard most bids for a popular flight before the shuffle.
        .where(f"lot <= {max(REQUIRED_CREW_BY_ROLE.values())} AND lot <= vacancies")
        .withColumn("landed", lag("arrives").over(bidder_window))
        .where("landed IS NULL OR landed <= departs")
        .select(*_FREE_INTERVAL_COLUMNS, "flight_code", *INTERVAL_COLUMNS)
    )


def _subtract_assigned_intervals(
    free_intervals: DataFrame, winning_bids: DataFrame
) -> DataFrame:
    """Return the free intervals that remain before, between and after the newly assigned flights."""
    assigned_flights = winning_bids.groupBy(*_FREE_INTERVAL_COLUMNS).agg(
        sort_array(collect_list(struct(*INTERVAL_COLUMNS))).alias("flights")
    )
    starts_expr = "array_prepend(coalesce(flights.arrives, array()), since)"
    ends_expr = "array_append(coalesce(flights.departs, array()), until)"
    gaps_expr = f"inline(arrays_zip({starts_expr}, {ends_expr})) AS (since, until)"
    return (
        free_intervals.join(assigned_flights, _FREE_INTERVAL_COLUMNS, "left")
        .selectExpr("employee_id", "crew_role", gaps_expr)
        .where("since < until")
    )

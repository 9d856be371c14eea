"""Plan a season's crew rosters from scratch.

Flights are chained into duty periods, and duty periods into lines of work. Positioning (deadhead) flights connect a
line that ends early to one that starts later at another airport. Crew workloads are then balanced and employees assigned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, max_by, min_by, struct

from tarmac.functions.times import MINUTES_PER_DAY, epoch_minute_to_timestamp
from tarmac.operators.intervals import INTERVAL_COLUMNS
from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.numbering import number_rows, number_within
from tarmac.plans.crews.lines import (
    chain_legs,
    match_crew_connections,
    find_positioning_flights,
)
from tarmac.plans.crews.roles import (
    REQUIRED_CREW_BY_ROLE,
    filter_flying_staff,
    with_crew_requirements,
)
from tarmac.plans.flights.routes import (
    MIN_CONNECTION_MINUTES,
    ROUTE_KEY,
    filter_complete_routes,
)
from tarmac.sources.scratch import materialize, materialize_measured

DAILY_REST_MINUTES = 10 * 60

# The season is split into periods. Crews swap the remainder of their lines at the start of these periods, in this order.
_NUM_PERIODS = 8
_SWAP_PERIODS = (4, 2, 6, 1, 3, 5, 7)


def plan_crew_rosters(
    timed_flights: DataFrame,
    employees: DataFrame,
    rest_minutes: int = MIN_CONNECTION_MINUTES,
    daily_rest_minutes: int = DAILY_REST_MINUTES,
) -> DataFrame:
    """Return one row per crew position on each flight with a complete route, plus one per deadheading employee.

    ``duty`` is ``operating`` or ``positioning``. Each employee stays with one crew, which departs from its last arrival
    airport at least ``rest_minutes`` after landing. A duty period is a single flight, or several that span at most
    24 hours minus ``daily_rest_minutes``. The daily rest follows every duty period and every positioning flight.

    To limit cost, a crew is added only if none is waiting and no spare crew can be positioned through a hub, and the
    lowest-paid employees in each role are assigned first. For fairness, crews take turns at every airport and swap
    work to balance their ``season_minutes``. Positions stay unfilled only when every employee in a role already has
    a line. They fall on the shortest lines and have an ``open_reason``.
    """
    if not 0 <= rest_minutes <= daily_rest_minutes < MINUTES_PER_DAY:
        raise ValueError(
            "The daily rest must be at least the rest between flights, and shorter than a day"
        )
    flights, season_bounds = materialize_measured(
        filter_complete_routes(timed_flights).selectExpr(
            "string(flight_code) AS leg", "flight_code", *ROUTE_KEY, *INTERVAL_COLUMNS
        ),
        first=F.min("departs"),
        last=F.max("departs"),
    )
    operating = materialize(
        build_duty_periods(flights, rest_minutes, MINUTES_PER_DAY - daily_rest_minutes)
    )
    positioning = find_positioning_flights(
        _aggregate_legs(operating), flights, daily_rest_minutes
    )
    positioning = positioning.join(
        flights.withColumnRenamed("leg", "ride"), "ride"
    ).selectExpr(
        "concat(ride, ' for ', onward) AS leg",
        "flight_code",
        *ROUTE_KEY,
        *INTERVAL_COLUMNS,
        "'positioning' AS duty",
    )
    duty_flights = materialize(union_by_name([operating, positioning]))

    season_start = season_bounds["first"] or 0
    period_minutes = ((season_bounds["last"] or 0) - season_start) // _NUM_PERIODS + 1
    period_index = expr(f"(departs - ({season_start})) DIV {period_minutes}")
    lines = assign_lines_of_work(
        _aggregate_legs(duty_flights), daily_rest_minutes
    ).withColumn("period", period_index)
    crew_count_exprs = (
        expr(f"count_if(crew_role = '{role}') DIV {headcount}")
        for role, headcount in REQUIRED_CREW_BY_ROLE.items()
    )
    crews_by_role = filter_flying_staff(employees).agg(*crew_count_exprs).first()
    segments = _aggregate_line_periods(lines, daily_rest_minutes)
    for period in _SWAP_PERIODS:
        segments = swap_lines(
            segments, period, season_start + period * period_minutes, crews_by_role
        )

    crews = lines.join(_renumber_by_workload(segments), ["line", "period"])
    return _assign_employees(
        duty_flights.join(crews.select("leg", "crew_number", "season_minutes"), "leg"),
        employees,
    )


def build_duty_periods(
    flights: DataFrame, rest_minutes: int, max_duty_minutes: int
) -> DataFrame:
    """Assign the same ``leg`` to all flights that one crew operates between two daily rests.

    A crew that lands at a lower-traffic airport continues the same day if possible, since the next departure may be a
    week away. It rests when it lands at a busier airport, or when the next flight would exceed ``max_duty_minutes``.
    """
    departure_counts = materialize(flights.groupBy("origin").count())
    endpoints = flights
    for airport_column in ROUTE_KEY:
        endpoints = lookup(
            endpoints,
            departure_counts.toDF(airport_column, f"{airport_column}_flights"),
            airport_column,
        )
    arrival_key = f"concat(floor(arrives / {MINUTES_PER_DAY}), ' ', destination)"
    endpoints = endpoints.selectExpr(
        "leg",
        f"concat(floor(departs / {MINUTES_PER_DAY}), ' ', origin) AS origin",
        f"IF(destination_flights <= origin_flights, {arrival_key}, NULL) AS destination",
        *INTERVAL_COLUMNS,
    )
    cumulative_legs = collect_list(struct("leg", *INTERVAL_COLUMNS)).over(
        Window.partitionBy("chain").orderBy("departs")
    )
    merge_expr = f"(opener, flight) -> IF(flight.arrives - opener.departs > {max_duty_minutes}, flight, opener)"
    chained = chain_legs(
        flights, match_crew_connections(endpoints, rest_minutes)
    ).withColumn("so_far", cumulative_legs)
    first_leg_expr = f"aggregate(so_far, so_far[0], {merge_expr}).leg AS leg"
    return chained.selectExpr(
        first_leg_expr,
        "flight_code",
        *ROUTE_KEY,
        *INTERVAL_COLUMNS,
        "'operating' AS duty",
    )


def assign_lines_of_work(legs: DataFrame, rest_minutes: int) -> DataFrame:
    """Assign each leg to a ``line``, numbering lines by descending total flight time."""
    chained = materialize(chain_legs(legs, match_crew_connections(legs, rest_minutes)))
    lines = chained.groupBy("chain").agg(
        F.sum("minutes").alias("flown"), F.min("leg").alias("first")
    )
    lines = number_rows(lines, [desc("flown"), "first"], "line")
    return lookup(chained, lines, "chain").select(*legs.columns, "line")


def swap_lines(
    segments: DataFrame, period: int, minute: int, crews_by_role: Sequence[int]
) -> DataFrame:
    """Swap the remainder of lines between crews from ``period`` onward, which starts at ``minute``.

    Crews that are rested at the same airport at that time are ranked by fewest unfilled roles, then by least time
    flown, and higher-ranked crews take more of the remaining work. A segment is the part of a line within one period.
    A swap changes its crew but not its legs.
    """
    is_past = f"period < {period}"
    available_crews = (
        segments.groupBy("crew_number")
        .agg(
            expr(f"sum(IF({is_past}, minutes, 0)) AS flown"),
            expr(f"sum(IF({is_past}, 0, minutes)) AS to_fly"),
            expr(
                f"coalesce(max_by(destination, IF({is_past}, period, NULL)), min_by(origin, period)) AS airport"
            ),
            expr(f"bool_or({is_past} AND rested > {minute}) AS is_busy"),
        )
        .where("NOT is_busy")
    )
    unfilled_roles_expr = " + ".join(
        f"int(crew_number > {crew_count})" for crew_count in crews_by_role
    )
    stack_expr = f"stack(2, true, {unfilled_roles_expr}, flown, false, 0, -to_fly) AS (takes, gaps, load)"
    swap_candidates = available_crews.selectExpr("airport", "crew_number", stack_expr)
    swaps = (
        number_within(
            swap_candidates,
            ["airport", "takes"],
            ["gaps", "load", "crew_number"],
            "turn",
        )
        .groupBy("airport", "turn")
        .agg(
            max_by("crew_number", "takes").alias("taker"),
            min_by("crew_number", "takes").alias("crew_number"),
        )
    )
    new_crew = expr(f"IF({is_past}, crew_number, coalesce(taker, crew_number))")
    swapped = segments.join(swaps, "crew_number", "left").withColumn(
        "crew_number", new_crew
    )
    return materialize(swapped.select(*segments.columns))


def _aggregate_legs(duty_flights: DataFrame) -> DataFrame:
    return duty_flights.groupBy("leg").agg(
        min_by("origin", "departs").alias("origin"),
        max_by("destination", "departs").alias("destination"),
        F.min("departs").alias("departs"),
        F.max("arrives").alias("arrives"),
        expr("sum(IF(duty = 'operating', arrives - departs, 0)) AS minutes"),
    )


def _aggregate_line_periods(lines: DataFrame, rest_minutes: int) -> DataFrame:
    return lines.groupBy("line", "period").agg(
        col("line").alias("crew_number"),
        F.sum("minutes").alias("minutes"),
        min_by("origin", "departs").alias("origin"),
        max_by("destination", "departs").alias("destination"),
        (F.max("arrives") + rest_minutes).alias("rested"),
    )


def _renumber_by_workload(segments: DataFrame) -> DataFrame:
    """Renumber crews by descending ``season_minutes``, so the busiest crews are staffed first."""
    segments = segments.withColumnRenamed("crew_number", "crew")
    crews = segments.groupBy("crew").agg(F.sum("minutes").alias("season_minutes"))
    crews = number_rows(crews, [desc("season_minutes"), "crew"], "crew_number")
    return segments.join(crews, "crew").select(
        "line", "period", "crew_number", "season_minutes"
    )


def _assign_employees(duty_flights: DataFrame, employees: DataFrame) -> DataFrame:
    """Staff crews in ``crew_number`` order, taking each role's employees by ascending salary."""
    ranked_staff = number_within(
        filter_flying_staff(employees),
        ["crew_role"],
        ["salary", "employee_id"],
        "pay_rank",
    )
    crew_positions = (
        with_crew_requirements(duty_flights)
        .selectExpr("*", "explode(sequence(1, needed)) AS place_number")
        .withColumn("pay_rank", expr("(crew_number - 1) * needed + place_number"))
    )
    assignments = lookup(crew_positions, ranked_staff, ["crew_role", "pay_rank"]).where(
        "duty = 'operating' OR employee_id IS NOT NULL"
    )
    return assignments.select(
        "flight_code",
        "duty",
        "crew_role",
        "place_number",
        "employee_id",
        expr("IF(employee_id IS NULL, 'role_used_up', NULL) AS open_reason"),
        "crew_number",
        *ROUTE_KEY,
        epoch_minute_to_timestamp("departs").alias("departure_time"),
        epoch_minute_to_timestamp("arrives").alias("arrival_time"),
        "season_minutes",
        "salary",
    )

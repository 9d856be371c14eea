"""Test query plan structure and code paths that only run on large or skewed data."""

from collections import Counter
from itertools import takewhile
from math import ceil
from time import perf_counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tarmac.catalog import entry_points
from tarmac.operators.joins import lookup
from tarmac.operators.numbering import number_rows
from tarmac.plans.bookings import rebooking
from tarmac.plans.crews import vacancies
from tarmac.plans.crews.duties import crew_rosters
from tarmac.plans.crews.vacancies import fill_crew_vacancies
from tarmac.plans.flights.network import airport_reachability
from tarmac.plans.flights.routes import ROUTE_KEY, get_stored_timed_flights
from tarmac.plans.traffic.reports import roll_up_route_traffic
from tarmac.session import apply_defaults
from tarmac.sources.schemas import TABLES
from tarmac.sources.tables import Tables
from tarmac.streaming.demand import match_searches_to_requests
from tests.faults import losing_map_outputs
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_uses_skew_join_against_aggregated_table(spread_spark, capsys):
    spark = apply_defaults(spread_spark)
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 100_000, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.max(col("count") + col("id"))
    )
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.alone
def test_row_numbers_stay_consecutive_when_shuffle_outputs_are_lost(spread_spark):
    values = (
        spread_spark.range(0, 30_000, numPartitions=4)
        .selectExpr("id * 7 % 10000 AS value")
        .distinct()
    )
    with losing_map_outputs(spread_spark) as recomputed:
        # Retry because a fast stage can read a shuffle output before it is removed.
        for _ in takewhile(lambda _: not recomputed, range(20)):
            assert_same_rows(
                collect_rows(number_rows(values, ["value"], "number")),
                [(n, n + 1) for n in range(10_000)],
            )
    assert recomputed


@pytest.mark.parametrize(
    "name",
    [
        "find_seat_pairs",
        "vacant_seat_blocks",
        "return_flight_options",
        "traveller_flight_clashes",
        "crew_rosters",
    ],
)
def test_plans_use_only_distributed_jvm_operators(spread_spark, folders, capsys, name):
    plan = get_query_plan(entry_points()[name](spread_spark, folders["sample"]), capsys)
    for forbidden in (
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
        "Python",
        "BroadcastExchange",
    ):
        assert forbidden not in plan


def test_seat_search_prunes_unused_columns(spark, folders, capsys):
    plan = get_query_plan(
        entry_points()["find_seat_pairs"](spark, folders["sample"]), capsys
    )
    assert "struct<seat_id:bigint,booking_number:bigint>" in plan
    assert "struct<booking_number:bigint,flight_code:bigint>" in plan


@pytest.mark.parametrize(
    "name", ["find_seat_pairs", "unmet_pair_demand", "seat_pairs_at_request_time"]
)
def test_bookings_are_filtered_to_searched_flights_before_passenger_join(
    spark, folders, capsys, name
):
    entry_points()[name](spark, folders["messy"]).explain("extended")
    plan = (
        capsys.readouterr()
        .out.partition("== Optimized")[2]
        .partition("== Physical")[0]
        .splitlines()
    )
    (join_index,) = (
        index
        for index, line in enumerate(plan)
        if "Join Inner, (booking_number" in line
    )
    depth = plan[join_index].index("Join")
    subtree = takewhile(
        lambda line: len(line) - len(line.lstrip(" :+-")) > depth,
        plan[join_index + 1 :],
    )
    assert any("Join LeftSemi, (flight_code" in line for line in subtree)


@pytest.mark.parametrize("dataset", ["messy"])
@pytest.mark.runs("fill_crew_vacancies")
def test_vacancy_filling_is_independent_of_partitioning_when_understaffed(
    spread_spark, result, folder
):
    tables = Tables(spread_spark, folder)
    crews = tables.flight_crews.repartition(2)
    employees = tables.employees.orderBy(desc("employee_id"))
    assert {row.employee_id is None for row in result} == {True, False}
    assert_same_rows(
        collect_rows(
            fill_crew_vacancies(get_stored_timed_flights(tables), crews, employees)
        ),
        result,
    )


def test_crew_roster_runtime_is_robust_to_employee_skew(spark):
    flights = spark.range(60_000).selectExpr(
        "id AS flight_code", "id AS departs", "id + 30 AS arrives"
    )

    def measure_runtime(num_employees):
        crews = flights.selectExpr(
            "flight_code", f"flight_code % {num_employees} AS employee_id"
        )
        start = perf_counter()
        (max_minutes,) = (
            crew_rosters(crews, flights).agg(F.max("minutes_7_days")).first()
        )
        assert max_minutes == 30 * ceil(7 * 24 * 60 / num_employees)
        return perf_counter() - start

    assert any(measure_runtime(1) < 3 * measure_runtime(3000) for _ in range(3))


def test_traffic_rollup_counts_skewed_person_id_without_window(spark, capsys):
    routes = spark.range(3000).selectExpr(
        "id AS flight_code",
        "string(id % 50) AS origin",
        "string(id) AS destination",
        "DATE '2024-03' AS flight_date",
    )
    bookings = routes.selectExpr("flight_code", "flight_code AS booking_number")
    passengers = bookings.selectExpr(
        "booking_number",
        "explode(array('GRP', NULL, string(flight_code))) AS person_id",
    )
    totals = roll_up_route_traffic(routes, bookings, passengers)
    assert "Window" not in get_query_plan(totals, capsys)
    counts = {
        (row.grain, row.passenger_rows, row.traveller_count)
        for row in collect_rows(totals)
    }
    assert counts == {
        ("route_month", 3, 2),
        ("route", 3, 2),
        ("origin", 180, 61),
        ("total", 9000, 3001),
    }


def test_search_burst_for_one_flight_is_distributed_across_partitions(spread_spark):
    spread_spark.conf.set("spark.sql.shuffle.partitions", "16")
    key_exprs = "id AS request_id", "id DIV 1000 AS flight_code"
    timestamp_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-01 12:00:00')"
    searches = spread_spark.range(400).selectExpr(
        *key_exprs, f"{timestamp_expr} AS requested_at"
    )
    requests = spread_spark.range(500, 502).selectExpr(
        *key_exprs, f"{timestamp_expr} AS time_of_booking"
    )
    matches = match_searches_to_requests(searches, requests).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = Counter(row.task for row in collect_rows(matches))
    assert partition_sizes.total() == 800 and max(partition_sizes.values()) < 500


@pytest.mark.parametrize(("airports", "doubling_budget"), [(20, 10**6), (5, 0)])
def test_reachability_on_directed_airport_chain(spark, airports, doubling_budget):
    chain = [(f"N{stop}", str(stop), str(stop + 1), 0) for stop in range(airports - 1)]
    legs = airport_reachability(
        spark.createDataFrame(chain, TABLES["flight_schedules"].ddl), doubling_budget
    )
    assert_same_rows(
        collect_rows(legs),
        [(str(a), str(b), b - a, None) for b in range(airports) for a in range(b)],
    )


def test_first_fit_prunes_parties_exceeding_route_capacity(spark, monkeypatch):
    route = [
        f"'{airport}' AS {column}"
        for airport, column in zip("AB", ROUTE_KEY, strict=True)
    ]
    parties = spark.range(3000).selectExpr(
        *route,
        "IF(id < 2990, 1, 9) AS day",
        "id % 3 AS party_size",
        "id AS booking_number",
        "id AS time_of_booking",
    )
    capacities = spark.sql("VALUES (6L, 0, 50L), (7L, 1, 0L), (8L, 2, 4L), (9L, 3, 3L)")
    capacities = capacities.selectExpr("col1", *route, "col2", "col3")
    party_count = spark.sparkContext.accumulator(0)
    original_serve = rebooking._serve

    def serve_spy(batches):
        batches = list(batches)
        party_count.add(sum(batch["flight_code"].null_count for batch in batches))
        return original_serve(batches)

    monkeypatch.setattr(rebooking, "_serve", serve_spy)
    assignments = collect_rows(rebooking.assign_first_fit(parties, capacities))
    assert party_count.value == 7 // 1 + 7 // 2
    expected_seated = [(1, 8, 0), (2, 8, 1), (4, 8, 3), (5, 9, 0), (7, 9, 2)]
    assert_same_rows(
        assignments,
        expected_seated + [(booking, 7, 0) for booking in range(0, 2990, 3)],
    )


def test_vacancy_filling_avoids_shuffling_bids_and_is_independent_of_team_size(
    spread_spark, monkeypatch
):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    flights = spread_spark.range(0, 20, 1, 1).selectExpr(
        "id AS flight_code", "60 * id AS departs", "departs + 9 arrives"
    )
    staff = spread_spark.range(0, 5000, 1, 1).selectExpr(
        "id AS employee_id", "'captain' AS position", "1L AS salary"
    )
    crews = spread_spark.range(0).selectExpr("id AS flight_code", "id AS employee_id")
    shuffled_row_counts = []
    original_materialize = vacancies.materialize_counted

    def materialize_spy(df):
        if {"employee_id", "flight_code"} <= set(
            df.columns
        ) and df.sparkSession is spread_spark:
            df.collect()
            shuffled_row_counts.append(count_shuffled_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(vacancies, "materialize_counted", materialize_spy)
    assignments = collect_rows(fill_crew_vacancies(flights, crews, staff))
    assert (
        sum(row.employee_id is not None for row in assignments) == 20
        and max(shuffled_row_counts) < 6000
    )
    monkeypatch.setattr(vacancies, "TEAM_SIZE", 2000)
    assert_same_rows(
        collect_rows(fill_crew_vacancies(flights, crews, staff)), assignments
    )

"""Test that aircraft assignments, return flows, matchings and crew releases are valid and match reference solvers."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tarmac.operators.auction import assign_by_auction, run_auction
from tarmac.operators.flows import SINK, SOURCE, ResidualGraph, compute_maximum_flow
from tarmac.operators.stacks import match_lifo
from tarmac.plans.crews.releases import find_longest_schedule
from tarmac.plans.travellers.queries import bring_travellers_home
from tests.solvers import (
    min_assignment_cost,
    max_flow,
    max_matching_size,
    find_reachable_nodes,
)
from tests.support import assert_same_rows, collect_rows, select

TIME_COLUMNS_SQL = "epoch(departure_time)::BIGINT // 60 AS departs, epoch(arrival_time)::BIGINT // 60 AS arrives"
UNLIMITED_CAPACITY = 10**9


def read_timed_flights(folder) -> dict:
    """Return timed flights with a non-null origin and destination, keyed by flight code in departure order."""
    from_sql = "FROM timed_flights WHERE origin IS NOT NULL AND destination IS NOT NULL ORDER BY departs"
    flights = select(
        folder,
        f"SELECT flight_code, origin, destination, {TIME_COLUMNS_SQL} {from_sql}",
    )
    return {row.flight_code: row for row in flights}


def group_by_key(rows, key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, key)].append(row)
    return groups


def is_valid_connection(inbound, outbound) -> bool:
    return (
        inbound.destination == outbound.origin
        and outbound.departs >= inbound.arrives + 45
    )


def may_follow(inbound, outbound) -> bool:
    return (
        is_valid_connection(inbound, outbound)
        or outbound.departs >= inbound.arrives + 720
    )


def test_lifo_matching_matches_sequential_simulation(spread_spark):
    rng = Random(0)
    events = [
        (rng.choice("ab"), rng.randrange(25), rng.random() < 0.5, item)
        for item in range(300)
    ]
    stacks, expected = defaultdict(list), []
    for place, minute, is_demand, item in sorted(events):
        if not is_demand:
            stacks[place].append((item, minute))
        elif stacks[place]:
            offer, offered_at = stacks[place].pop()
            expected.append((offer, item, minute - offered_at))
    df = spread_spark.createDataFrame(
        events, "place string, minute bigint, is_demand boolean, item bigint"
    )
    offers, demands = (
        df.coalesce(2).where(side).drop("is_demand")
        for side in ("NOT is_demand", "is_demand")
    )
    assert_same_rows(collect_rows(match_lifo(offers, demands)), expected)


@pytest.mark.parametrize("spread", [1, 3, 1000, 10**7])
def test_single_auction_finds_optimal_assignment(spread):
    rng = np.random.default_rng(spread)
    for _ in range(25):
        capacities = rng.integers(1, 6, rng.integers(1, 9))
        costs = rng.integers(spread, size=(capacities.sum(), len(capacities)))
        kinds, _ = run_auction(costs.astype(float), capacities)
        assert np.bincount(kinds).tolist() == capacities.tolist()
        assert costs[np.arange(len(costs)), kinds].sum() == min_assignment_cost(
            costs.repeat(capacities, axis=1)
        )


def test_partitioned_auction_converges_within_optimality_gap(spread_spark, caplog):
    rng = np.random.default_rng(0)
    sizes = np.arange(20, 200, 20)
    capacities = [90, 70, 0, 150, 40, 3, 120, 80, 97]
    surplus = sizes - rng.poisson(rng.uniform(10, 170, (600, 1, 1)), (600, 12, 1))
    costs = np.maximum(surplus, -10 * surplus).sum(axis=1)
    bidders = spread_spark.createDataFrame(
        list(enumerate(costs.tolist())), "bidder bigint, costs array<bigint>"
    )
    assigned = dict(
        collect_rows(
            assign_by_auction(bidders.coalesce(2), capacities, bidders_per_task=220)
        )
    )
    assert len(assigned) == 600 and all(
        count <= capacities[kind] for kind, count in Counter(assigned.values()).items()
    )
    min_cost = min_assignment_cost(costs.repeat(capacities, axis=1))
    assert (
        sum(costs[pair] for pair in assigned.items()) <= 1.01 * min_cost
        and "stopped improving" not in caplog.text
    )


@pytest.mark.runs("assign_aircraft")
def test_aircraft_assignment_minimizes_fleet_size_and_misfit_cost(result, folder):
    flights = read_timed_flights(folder)
    seats = Counter(
        row.aircraft_id
        for row in select(folder, "FROM aircraft_seats WHERE aircraft_id IS NOT NULL")
    )
    passenger_sql = "SELECT flight_code FROM (SELECT DISTINCT * FROM passengers) JOIN bookings USING (booking_number)"
    loads = Counter(row.flight_code for row in select(folder, passenger_sql))

    def misfit_cost(size: int, code: int) -> int:
        return max(size - loads[code], 10 * (loads[code] - size))

    assert sorted(row.flight_code for row in result) == sorted(flights)
    assert all(
        row[3:]
        == (
            loads[row.flight_code],
            misfit_cost(seats[row.aircraft_id], row.flight_code),
        )
        for row in result
    )
    rotations = group_by_key(
        sorted(result, key=lambda row: flights[row.flight_code].departs), "rotation_id"
    )
    for rotation_id, rows in rotations.items():
        assert (
            rows[0].flight_code == rotation_id
            and len({row.aircraft_id for row in rows}) == 1
        )
        assert all(
            may_follow(*pair)
            for pair in pairwise(flights[row.flight_code] for row in rows)
        )
    used_aircraft = [
        rows[0].aircraft_id
        for rows in rotations.values()
        if rows[0].aircraft_id is not None
    ]
    assert (
        len(used_aircraft) == len(set(used_aircraft)) == min(len(seats), len(rotations))
    )
    if flights:
        adjacency = np.array(
            [
                [may_follow(first, second) for second in flights.values()]
                for first in flights.values()
            ]
        )
        assert len(rotations) == len(flights) - max_matching_size(adjacency)
        sizes = [*seats.values(), *[0] * (len(rotations) - len(seats))]
        costs = [
            [sum(misfit_cost(size, row.flight_code) for row in rows) for size in sizes]
            for rows in rotations.values()
        ]
        assert sum(row.misfit_cost for row in result) == min_assignment_cost(
            np.array(costs)
        )


@pytest.mark.parametrize("arcs_per_task", [1000, 30])
def test_max_flow_matches_min_cut_and_reference_solver(spark, arcs_per_task):
    rng = Random(3)
    arcs = [
        (tail, tail + rng.randint(-1, 4), rng.randrange(7))
        for tail in rng.choices(range(1, 17), k=70)
    ]
    arcs += [(SOURCE, node, 9) for node in (1, 2, 3, 8)] + [
        (node, SINK, 11) for node in (15, 17, 18)
    ]
    df = spark.createDataFrame(
        arcs, "tail bigint, head bigint, capacity bigint"
    ).coalesce(2)
    rows = collect_rows(
        compute_maximum_flow(
            df.selectExpr("*", "greatest(tail, head) AS place"),
            ["place"],
            arcs_per_task,
        )
    )
    assert_same_rows([row[:3] for row in rows], arcs)

    expected_flow = max_flow(arcs, SOURCE, SINK)[0]
    balance = Counter()
    for row in rows:
        assert 0 <= row.flow <= row.capacity
        assert row.bottleneck == (
            max_flow([*arcs, (row.tail, row.head, 1)], SOURCE, SINK)[0] > expected_flow
        )
        balance[row.tail] -= row.flow
        balance[row.head] += row.flow
    assert {node: excess for node, excess in balance.items() if excess} == {
        SOURCE: -expected_flow,
        SINK: expected_flow,
    }
    assert 0 < expected_flow == sum(row.capacity for row in rows if row.in_cut) < 33


def test_residual_graph_uses_compact_arrays_and_matches_reference_solver():
    rng = np.random.default_rng(0)
    tails = rng.integers(300, size=2000)
    heads = rng.integers(300, size=2000)
    capacities = rng.integers(9, size=2000)
    graph = ResidualGraph(
        pa.table(
            {
                "tail": tails,
                "head": heads,
                "capacity": capacities,
                "flow": 0 * capacities,
            }
        )
    )
    assert all(isinstance(array, np.ndarray) for array in vars(graph).values())
    assert sum(array.nbytes for array in vars(graph).values()) < 50 * len(tails)

    excess = np.where(graph.nodes >= 200, 20, 0)
    graph.push(excess, np.flatnonzero(graph.nodes < 50), graph.nodes >= 50)
    arcs = np.column_stack([tails, heads, capacities]).tolist()
    arcs += [(SOURCE, node, 20) for node in range(200, 300)] + [
        (node, SINK, UNLIMITED_CAPACITY) for node in range(50)
    ]
    assert excess[graph.nodes < 50].sum() == max_flow(arcs, SOURCE, SINK)[0]
    assert ((graph.flows() >= 0) & (graph.flows() <= capacities)).all()


@pytest.mark.runs("bring_travellers_home")
def test_return_flow_maximizes_returned_travellers(result, folder):
    assert_optimal_return_flow(result, folder, "QQV")


def test_return_flow_supports_custom_home_airport(spark, folders):
    result = collect_rows(bring_travellers_home(spark, folders["messy"], "AAA"))
    assert any(row.carried_count for row in result)
    assert_optimal_return_flow(result, folders["messy"], "AAA")


def assert_optimal_return_flow(result, folder, home: str) -> None:
    flights = read_timed_flights(folder)
    vacant_counts = Counter(
        row.flight_code
        for row in select(folder, "SELECT flight_code FROM vacant_seats")
    )
    one_way_sql = f"""SELECT flight_code FROM (SELECT DISTINCT * FROM passengers)
        JOIN bookings USING (booking_number) JOIN routed_flights USING (flight_code)
        WHERE origin = '{home}' AND destination <> '{home}' AND booking_number NOT IN (
            SELECT unnest([outbound_booking, return_booking]) FROM stored_round_trips WHERE return_rows > 0)"""
    away_counts = Counter(row.flight_code for row in select(folder, one_way_sql))
    assert_same_rows(
        [row[:3] for row in result],
        [(code, vacant_counts[code], away_counts[code]) for code in flights],
    )

    def make_node(airport: str, minute: int):
        return "home" if airport == home else (airport, minute)

    endpoints = {
        code: (
            make_node(leg.origin, leg.departs),
            make_node(leg.destination, leg.arrives + 45),
        )
        for code, leg in flights.items()
    }
    time_nodes = sorted(
        {node for pair in endpoints.values() for node in pair} - {"home"}
    )
    arcs = [
        (earlier, later, UNLIMITED_CAPACITY)
        for earlier, later in pairwise(time_nodes)
        if earlier[0] == later[0]
    ]
    arcs += [(*endpoints[code], vacant_counts[code]) for code in flights]
    arcs += [("away", endpoints[code][1], away_counts[code]) for code in flights]
    expected_flow, residual = max_flow(arcs, "away", "home")
    source_side = find_reachable_nodes(residual, "away")

    net_inflow, waiting = Counter(), Counter()
    for row in result:
        tail, head = endpoints[row.flight_code]
        assert 0 <= row.carried_count <= (0 if tail == "home" else row.vacant_count)
        assert row.bottleneck == (
            tail in source_side
            and "home" in find_reachable_nodes(residual, head, "home")
        )
        net_inflow[tail] -= row.carried_count
        net_inflow[head] += row.carried_count + row.away_count
    for time_node in time_nodes:
        waiting[time_node[0]] += net_inflow[time_node]
        assert waiting[time_node[0]] >= 0
    assert net_inflow["home"] == expected_flow
    # Every carried traveller must reach home, so airport balances also stay non-negative in reverse time order.
    flows = [(*endpoints[row.flight_code], row.carried_count) for row in result]
    for airport in waiting:
        changes = [
            (tail[1], 1, count)
            for tail, _, count in flows
            if tail != "home" and tail[0] == airport
        ]
        changes += [
            (head[1], 0, -count)
            for _, head, count in flows
            if head != "home" and head[0] == airport
        ]
        assert (
            np.cumsum([change for *_, change in sorted(changes, reverse=True)]).min()
            >= 0
        )


def test_longest_schedule_matches_brute_force():
    rng = Random(0)
    for _ in range(200):
        starts = rng.choices(range(10), k=rng.randrange(8))
        duties = sorted(
            (start + rng.randint(1, 5), start, duty)
            for duty, start in enumerate(starts)
        )
        subsets = (
            subset
            for size in range(len(duties) + 1)
            for subset in combinations(duties, size)
        )
        valid = [
            subset
            for subset in subsets
            if all(earlier[0] <= later[1] for earlier, later in pairwise(subset))
        ]
        totals = {
            frozenset(duty[2] for duty in subset): sum(
                end - start for end, start, _ in subset
            )
            for subset in valid
        }
        minutes, selected_ids = find_longest_schedule(duties)
        assert minutes == totals[frozenset(selected_ids)] == max(totals.values())


@pytest.mark.runs("release_crew_overlaps")
def test_releases_remove_overlaps_and_maximize_duty_minutes(result, folder):
    times = {
        code: slot
        for code, *slot in select(
            folder, f"SELECT flight_code, {TIME_COLUMNS_SQL} FROM timed_flights"
        )
    }
    assert_same_rows([row[:3] for row in result], select(folder, "FROM flight_crews"))
    assert not any(row.released for row in result if row.flight_code not in times)
    for rows in group_by_key(result, "employee_id").values():
        duties = sorted(
            (*times[row.flight_code], row.released)
            for row in rows
            if row.flight_code in times
        )
        retained, best_totals = [
            (start, end) for start, end, released in duties if not released
        ], [(-np.inf, 0)]
        for start, end, _ in duties:
            best_totals.append(
                (
                    end,
                    end
                    - start
                    + max(
                        minutes
                        for prev_end, minutes in best_totals
                        if prev_end <= start
                    ),
                )
            )
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(retained))
        max_minutes = max(minutes for _, minutes in best_totals)
        assert (
            {row.kept_minutes for row in rows}
            == {max_minutes}
            == {sum(end - start for start, end in retained)}
        )

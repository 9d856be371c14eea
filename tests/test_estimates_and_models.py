"""Tests that estimates stay within their error bounds and models beat their baselines on held-out flights."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.plans.forecasts.queries import (
    forecast_flight_passengers,
    predict_pair_sellout,
)
from tarmac.plans.travellers.queries import segment_payers
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, collect_rows, select, write_tables

ROWS_PER_FLIGHT_SQL = """
    SELECT flight_code, flight_date < DATE '2024-03-18' AS is_past,
           coalesce(sum(party) FILTER (time_of_booking < flight_date - INTERVAL 14 DAY), 0) AS early_rows,
           coalesce(sum(party), 0) AS final_rows
    FROM flights LEFT JOIN booking_parties USING (flight_code)
    WHERE flight_date IS NOT NULL
    GROUP BY ALL
"""


@pytest.mark.runs("approx_route_travellers")
def test_approx_traveller_counts_are_within_tolerance(result, folder):
    weekly_travellers_sql = """
        SELECT origin, destination, CAST(date_trunc('week', flight_date) AS DATE) AS week, list(person_id)
        FROM flights_taken JOIN routed_flights USING (flight_code)
        WHERE flight_date IS NOT NULL GROUP BY ALL ORDER BY week
    """
    cumulative_travellers = defaultdict(set)
    exact_counts = {}
    for origin, destination, week, person_ids in select(folder, weekly_travellers_sql):
        cumulative_travellers[origin, destination].update(person_ids)
        exact_counts[origin, destination, week] = (
            len(set(person_ids)),
            len(cumulative_travellers[origin, destination]),
        )
    assert_same_rows([row[:3] for row in result], exact_counts)
    for row in result:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=1)


@pytest.mark.runs("approx_lead_time_quantiles")
def test_approx_quantiles_are_observed_lead_times_within_rank_error(result, folder):
    lead_times_sql = """
        SELECT origin, destination,
               list_sort(list(floor(date_diff('microsecond', time_of_booking, CAST(flight_date AS TIMESTAMP)) / 1e6)))
        FROM bookings JOIN routed_flights USING (flight_code)
        WHERE flight_date IS NOT NULL AND time_of_booking IS NOT NULL GROUP BY ALL
    """
    lead_times = {row[:2]: row[2] for row in select(folder, lead_times_sql)}
    assert_same_rows(
        [row[:3] for row in result],
        [(*route, len(values)) for route, values in lead_times.items()],
    )
    for row in result:
        values = lead_times[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )


@pytest.mark.runs("forecast_flight_passengers")
def test_forecast_beats_mean_late_demand_baseline(result, folder, dataset):
    flights = select(folder, ROWS_PER_FLIGHT_SQL)
    upcoming = [
        (flight.flight_code, flight.early_rows, flight.final_rows)
        for flight in flights
        if not flight.is_past
    ]
    assert_same_rows([row[:3] for row in result], upcoming)
    assert all(row.early_rows <= row.predicted_rows < float("inf") for row in result)
    if dataset == "sample":
        mean_late_demand = np.mean(
            [
                flight.final_rows - flight.early_rows
                for flight in flights
                if flight.is_past
            ]
        )
        baseline_error = sum(
            abs(row.early_rows + mean_late_demand - row.final_rows) for row in result
        )
        assert (
            sum(abs(row.predicted_rows - row.final_rows) for row in result)
            < 0.75 * baseline_error
        )


@pytest.mark.runs("predict_pair_sellout")
def test_sellouts_rank_above_other_flights(result, folder, dataset):
    labels_sql = """
        SELECT flight_code, pair_count = 0 FROM first_seat_pair_per_flight JOIN flights USING (flight_code)
        WHERE query_mode = 1 AND flight_date >= DATE '2024-03-18'
          AND aircraft_id IN (SELECT aircraft_id FROM aircraft_seats)
    """
    assert_same_rows([row[:2] for row in result], select(folder, labels_sql))
    assert all(0 <= row.probability <= 1 for row in result)
    if dataset == "sample":
        positive_scores, negative_scores = (
            np.array([r.probability for r in result if r.sold_out == label])
            for label in (True, False)
        )
        assert (positive_scores[:, None] > negative_scores).mean() > 0.85


@pytest.mark.parametrize("dataset", ["messy"])
@pytest.mark.parametrize(
    "query",
    [
        pytest.param(
            forecast_flight_passengers,
            marks=pytest.mark.runs("forecast_flight_passengers"),
        ),
        pytest.param(
            predict_pair_sellout, marks=pytest.mark.runs("predict_pair_sellout")
        ),
    ],
)
def test_late_bookings_of_upcoming_flights_do_not_leak_into_predictions(
    spark, tmp_path, folder, result, query
):
    late_bookings_sql = """
        SELECT bookings.* FROM bookings JOIN flights USING (flight_code)
        WHERE flight_date >= DATE '2024-03-18' AND (time_of_booking < flight_date - INTERVAL 14 DAY) IS NOT TRUE
    """
    tables = generate_messy_tables(seed=1)
    late_bookings = set(select(folder, late_bookings_sql))
    assert late_bookings
    tables["bookings"] = [
        booking for booking in tables["bookings"] if booking not in late_bookings
    ]
    predictions_without_late = collect_rows(
        query(spark, write_tables(tmp_path, **tables))
    )
    assert {row[0]: row[-1] for row in predictions_without_late} == {
        row[0]: row[-1] for row in result
    }


@pytest.mark.runs("segment_payers")
def test_segments_have_low_within_cluster_variance(result, folder):
    assert_same_rows([row[:5] for row in result], select(folder, "FROM payer_habits"))
    if result:
        features = np.array(
            [
                (np.log(row.booking_count), row.mean_party, row.mean_lead_days)
                for row in result
            ]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = np.array([row.segment_id for row in result])
        assert set(segments) == set(range(5))
        inertia = sum(
            features[segments == s].var(axis=0).sum() * (segments == s).sum()
            for s in range(5)
        )
        assert inertia < 0.45 * (features**2).sum()


@pytest.mark.parametrize("dataset", ["messy"])
@pytest.mark.runs("segment_payers")
def test_segments_do_not_depend_on_row_order_or_partitioning(
    spread_spark, tmp_path, result
):
    reversed_tables = {
        name: rows[::-1] for name, rows in generate_messy_tables(seed=1).items()
    }
    assert_same_rows(
        collect_rows(
            segment_payers(spread_spark, write_tables(tmp_path, **reversed_tables))
        ),
        result,
    )


@pytest.mark.runs("recommend_destinations")
def test_recommendations_exclude_visited_airports_and_beat_popularity_baseline(
    result, folder, dataset
):
    visits_sql = """
        SELECT person_id, destination_airport, flight_date < DATE '2024-03-18'
        FROM flights_taken JOIN flight_routes USING (flight_code)
        WHERE destination_airport IS NOT NULL AND flight_date IS NOT NULL
    """
    past_visits = defaultdict(set)
    future_visits = defaultdict(set)
    recommendations = defaultdict(dict)
    for person_id, airport, is_past in select(folder, visits_sql):
        (past_visits if is_past else future_visits)[person_id].add(airport)
    for row in result:
        recommendations[row.person_id][row.destination] = row.suggestion_rank
    visitor_counts = Counter(
        airport for airports in past_visits.values() for airport in airports
    )
    ranked_airports = sorted(
        visitor_counts, key=lambda airport: (-visitor_counts[airport], airport)
    )

    assert recommendations.keys() <= past_visits.keys()
    hits = baseline_hits = 0
    for person_id, visited in past_visits.items():
        candidates = [airport for airport in ranked_airports if airport not in visited]
        assert recommendations[person_id].keys() <= set(candidates)
        assert (
            sorted(recommendations[person_id].values()) == [1, 2, 3][: len(candidates)]
        )
        hits += not future_visits[person_id].isdisjoint(recommendations[person_id])
        baseline_hits += not future_visits[person_id].isdisjoint(candidates[:3])
    assert (
        dataset != "sample"
        or hits >= (1.3 if len(ranked_airports) >= 100 else 1) * baseline_hits
    )

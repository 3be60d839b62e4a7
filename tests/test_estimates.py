"""Test that sketch and bootstrap estimates stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from ontime.plans.delays.comparisons import delay_rate_intervals
from ontime.plans.delays.lengths import PERCENTILES
from ontime.plans.quality.volumes import (
    estimate_distinct_flights_by_period,
    store_daily_sketches,
)
from tests.support.datasets import assert_same_rows


def test_approx_route_percentiles_are_within_tolerance(dataset):
    delays_by_route = defaultdict(list)
    for flight in dataset.by_sql("routed_flights"):
        delays_by_route[
            flight["departure_airport_code"], flight["arrival_airport_code"]
        ].append(flight["delay"])
    routes = dataset.answer("approx_delay_percentiles")
    assert len(routes) == len(delays_by_route)
    for route in routes:
        delays = np.array(
            delays_by_route[
                route["departure_airport_code"], route["arrival_airport_code"]
            ]
        )
        assert route["flights"] == len(delays)
        for name, quantile in PERCENTILES.items():
            assert route[name] in delays
            assert (
                np.mean(delays < route[name]) <= quantile + 0.01
                and np.mean(delays <= route[name]) >= quantile - 0.01
            )


def test_approx_distinct_flights_are_within_tolerance(dataset):
    links_by_group = defaultdict(list)
    for row in dataset.rows("flight_list"):
        day = row["query_date"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", None),
        ]:
            if row["link"] is not None:
                links_by_group[row["corp"], *period].append(row["link"])
    estimates = dataset.answer("approx_distinct_flights")
    assert len(estimates) == len(links_by_group)
    for estimate in estimates:
        links = links_by_group[
            estimate["corp"], estimate["level"], estimate["period_start"]
        ]
        assert estimate["row_count"] == len(links)
        assert abs(estimate["flights"] - len(set(links))) <= max(
            2, 0.05 * len(set(links))
        )


def test_reprocessing_a_day_overwrites_its_sketch(awkward, warehouse):
    flight_list_df = awkward.table("flight_list")
    store_daily_sketches(flight_list_df.filter("day(query_date) <= 5"), warehouse)
    sketches_df = store_daily_sketches(
        flight_list_df.filter("day(query_date) >= 5"), warehouse
    )
    assert_same_rows(
        estimate_distinct_flights_by_period(sketches_df),
        awkward.answer("approx_distinct_flights"),
    )


def test_busiest_routes_match_exact_counts(dataset):
    route_columns = ["departure_airport_code_1", "arrival_airport_code_1"]
    pairs = (
        tuple(row[name] for name in route_columns)
        for row in dataset.rows("flight_list")
    )
    route_counts = Counter(pair for pair in pairs if None not in pair)
    expected = [
        {
            **dict(zip(route_columns, route)),
            "sightings": count,
            "total_sightings": route_counts.total(),
        }
        for route, count in route_counts.items()
        if 500 * count >= route_counts.total()
    ]
    assert_same_rows(dataset.answer("approx_busiest_routes"), expected)


def test_intervals_match_bootstrap_with_more_resamples(dataset):
    daily_counts = defaultdict(list)
    for row in dataset.by_sql("stream_delay_rates"):
        daily_counts[row["corp"]].append((row["late_flights"], row["flights"]))
    carriers = dataset.answer("delay_rate_intervals")
    assert len(carriers) == len(daily_counts)
    for carrier in carriers:
        late_flights, flights = np.array(sorted(daily_counts[carrier["corp"]])).T
        sample_indices = np.random.default_rng(0).integers(
            len(late_flights), size=(50_000, len(late_flights))
        )
        bounds = np.quantile(
            late_flights[sample_indices].sum(axis=1)
            / flights[sample_indices].sum(axis=1),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert (carrier["days"], carrier["late_rate"]) == (
            len(late_flights),
            late_flights.sum() / flights.sum(),
        )
        assert (
            bounds[0] <= carrier["rate_low"] <= bounds[1]
            and bounds[2] <= carrier["rate_high"] <= bounds[3]
        )


def test_intervals_do_not_depend_on_partitioning(awkward, cluster_like):
    assert_same_rows(
        delay_rate_intervals(cluster_like, awkward.path),
        awkward.answer("delay_rate_intervals"),
    )

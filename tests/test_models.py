"""Test models on held-out days, against exact solutions, and on synthetic flights with a known cause of delay."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from ontime.plans.delays.flights import ROUTE, timed_flights
from ontime.plans.models import training
from ontime.plans.models.clusters import PROFILE_FEATURES, cluster_routes
from ontime.plans.models.factors import explain_lateness
from ontime.plans.models.forecast import forecast_last_week
from ontime.plans.models.lateness import predict_lateness
from ontime.plans.models.minutes import predict_buffers, predict_landing_delays
from tests.support.datasets import collect_dicts


def train_test_split(dataset):
    """Split flights by date into train and test sets, holding out the last seven days."""
    flights = pd.DataFrame(dataset.by_sql("timed_flights")).set_index("link")
    (max_date_row,) = dataset.select("SELECT max(dt) AS dt FROM flight_info")
    is_test = flights.dt > max_date_row["dt"] - timedelta(days=7)
    return flights[~is_test], flights[is_test]


@pytest.fixture(scope="module")
def split(large_sample):
    large_sample.begin(
        [
            "late_flight_model",
            "landing_delay_model",
            "delay_buffer_model",
            "daily_delay_forecast",
        ]
    )
    return train_test_split(large_sample)


def area_under_roc(scored):
    n_late = scored.is_late.sum()
    return (
        (
            scored.late_probability.rank()[scored.is_late].sum()
            - n_late * (n_late + 1) / 2
        )
        / n_late
        / (len(scored) - n_late)
    )


def test_lateness_model_beats_historical_rate_baseline(large_sample, split):
    train, test = split
    scored = pd.DataFrame(large_sample.answer("late_flight_model")).set_index("link")
    assert scored.is_late.sort_index().equals(test.is_late.sort_index())
    assert area_under_roc(scored) >= 0.6
    assert ((scored.late_probability - test.late) ** 2).mean() < (
        (train.late.mean() - test.late) ** 2
    ).mean()


def test_landing_delay_model_beats_takeoff_delay_baseline(large_sample, split):
    scored = pd.DataFrame(large_sample.answer("landing_delay_model")).set_index("link")
    assert scored.delay.sort_index().equals(
        split[1].dropna(subset="takeoff_delay").delay.sort_index()
    )
    assert np.isfinite(scored.predicted_delay).all()
    assert (scored.delay - scored.predicted_delay).abs().mean() < (
        scored.delay - scored.takeoff_delay
    ).abs().mean()


@pytest.mark.parametrize("weeks_earlier", [0, 1, 2])
def test_buffer_model_has_90_percent_coverage_and_beats_constant_baseline(
    large_sample, split, warehouse, weeks_earlier
):
    flights = pd.concat(split)
    test_end = flights.dt.max() - timedelta(weeks=weeks_earlier)
    train_end = test_end - timedelta(days=7)
    train = flights[flights.dt <= train_end]
    test = flights[(flights.dt > train_end) & (flights.dt <= test_end)]
    predictions_df = predict_buffers(
        large_sample.table("flight_info").where(col("dt") <= test_end), warehouse
    )
    buffers = (
        pd.DataFrame(collect_dicts(predictions_df))
        .set_index("link")
        .buffer_minutes[test.index]
    )

    def pinball_loss(buffer_minutes):
        return np.maximum(
            0.9 * (test.delay - buffer_minutes), 0.1 * (buffer_minutes - test.delay)
        ).mean()

    assert 0.85 <= (test.delay <= buffers).mean() <= 0.95
    assert pinball_loss(buffers) < pinball_loss(train.delay.quantile(0.9))


def test_forecast_beats_historical_rate_baseline(large_sample, split):
    train, test = split
    forecast = (
        pd.DataFrame(large_sample.answer("daily_delay_forecast"))
        .set_index(["corp", "dt"])
        .sort_index()
    )
    actuals = test.groupby(["corp", "dt"]).late.agg(["size", "mean"])
    assert np.allclose(forecast[["flights", "late_rate"]], actuals)

    def weighted_mse(predicted_rate):
        return np.average(
            (predicted_rate - forecast.late_rate) ** 2, weights=forecast.flights
        )

    assert weighted_mse(forecast.forecast_rate) < weighted_mse(train.late.mean())


@pytest.mark.parametrize(
    "predict, query, key, prediction",
    [
        (predict_lateness, "late_flight_model", ["link"], "late_probability"),
        (predict_landing_delays, "landing_delay_model", ["link"], "predicted_delay"),
        (predict_buffers, "delay_buffer_model", ["link"], "buffer_minutes"),
        (forecast_last_week, "daily_delay_forecast", ["corp", "dt"], "forecast_rate"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    awkward, warehouse, predict, query, key, prediction
):
    awkward.begin([query])
    perturbed_time = expr(
        "if(dt > '2025-10-20', regexp_replace(landing_time_actual, '^0', '1'), landing_time_actual)"
    )
    rescored_df = predict(
        awkward.table("flight_info").withColumn("landing_time_actual", perturbed_time),
        warehouse,
    )
    before, after = (
        pd.DataFrame(rows).set_index(key)[prediction]
        for rows in [awkward.answer(query), collect_dicts(rescored_df)]
    )
    assert after.to_dict() == pytest.approx(before.to_dict(), abs=1e-3)


def test_predict_lateness_saves_model_and_reports_metrics(awkward, warehouse):
    scored = pd.DataFrame(
        collect_dicts(predict_lateness(awkward.table("flight_info"), warehouse))
    )
    reported_auc = {
        row.predictor: row.area_under_roc
        for row in warehouse.read("reports/lateness_model").collect()
    }
    assert reported_auc == pytest.approx(
        {"model": area_under_roc(scored), "past_late_share": 0.5}
    )
    assert any(Path(warehouse.path("models/lateness")).iterdir())


@pytest.mark.parametrize("history", ["true", "dt > '2025-10-20'"])
def test_predictions_are_finite_without_late_flights_or_history(
    awkward, warehouse, history
):
    records_df = awkward.table("flight_info").where(history)
    records_df = records_df.withColumn(
        "landing_time_actual", col("landing_time_estimate")
    )
    for predict in (
        predict_lateness,
        predict_landing_delays,
        predict_buffers,
        forecast_last_week,
    ):
        predictions = [row[-1] for row in predict(records_df, warehouse).collect()]
        assert predictions and np.isfinite(predictions).all()


def test_effects_match_closed_form_ridge_solution(dataset):
    flights = pd.DataFrame(dataset.by_sql("routed_flights"))
    features = pd.DataFrame(
        {"carrier": flights.corp, "route": flights[ROUTE].agg(">".join, axis=1)}
    )
    design = pd.get_dummies(features).astype(float)
    centered_delay = flights.delay - flights.delay.mean()
    coefficients = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]), design.T @ centered_delay
    )
    effects = {
        (
            f"carrier_{row['corp']}"
            if row["kind"] == "carrier"
            else f"route_{row[ROUTE[0]]}>{row[ROUTE[1]]}"
        ): row
        for row in dataset.answer("carrier_route_effects")
    }
    assert {name: row["effect"] for name, row in effects.items()} == pytest.approx(
        dict(zip(design, coefficients)), abs=0.001
    )
    assert {
        name: row["flights"] for name, row in effects.items()
    } == design.sum().to_dict()


def test_clusters_explain_at_least_half_of_variance(large_sample):
    routes = (
        pd.DataFrame(large_sample.answer("route_delay_clusters"))
        .set_index(ROUTE)
        .sort_index()
    )
    flights = pd.DataFrame(large_sample.by_sql("routed_flights"))
    counts = pd.crosstab(
        [flights[name] for name in ROUTE], pd.cut(flights.delay, [-720, 0, 15, 60, 720])
    )
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = routes[list(PROFILE_FEATURES)]
    residuals = profiles - profiles.groupby(routes.cluster).transform("mean")
    assert np.allclose(profiles, counts.div(counts.sum(axis=1), axis=0))
    assert set(routes.cluster) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


def test_identical_profiles_form_single_cluster(awkward, warehouse):
    routes_df = cluster_routes(
        timed_flights(awkward.table("flight_info")).withColumn("delay", lit(0)),
        warehouse,
    )
    (summary,) = warehouse.read("reports/route_clusters").collect()
    assert (summary.routes, summary.early_share) == (routes_df.count(), 1.0)


def test_delay_drivers_identify_known_cause(awkward):
    """In this dataset, lateness depends only on the aircraft type."""
    factors = pd.DataFrame(awkward.answer("delay_drivers"))
    for _, carrier_factors in factors.groupby("corp"):
        assert carrier_factors.factor[carrier_factors.share.idxmax()] == "aircraft"
        assert carrier_factors.share.sum() == pytest.approx(1)
        modelled_rate = (
            carrier_factors.base_risk.iloc[0] + carrier_factors.added_risk.sum()
        )
        assert modelled_rate == pytest.approx(
            carrier_factors.late_rate.iloc[0], abs=0.03
        )


def test_factor_contributions_are_zero_without_late_flights(awkward):
    factors_df = explain_lateness(
        timed_flights(awkward.table("flight_info"), late_after=720)
    )
    assert {
        (row.base_risk, row.added_risk, row.share) for row in factors_df.collect()
    } == {(0, 0, None)}


def test_num_features_is_configurable_and_non_convergence_is_logged(
    awkward, monkeypatch, caplog
):
    monkeypatch.setitem(training._OPTIMISER_PARAMS, "maxIter", 1)
    _, model = training.fit_late_classifier(
        timed_flights(awkward.table("flight_info")), ["corp", *ROUTE], num_features=64
    )
    assert model.numFeatures == 64 and "without converging" in caplog.text


def test_fit_converges_with_all_factors(large_sample, caplog):
    explain_lateness(timed_flights(large_sample.table("flight_info")))
    assert "without converging" not in caplog.text

"""Tests for forecast accuracy on holdout months and on synthetic series with known future values."""

from __future__ import annotations

import datetime
import json

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from offblock.forecasting import queries, search
from offblock.forecasting.forecasts import Forecasts, reconcile_forecasts
from offblock.forecasting.models import arima, ets, fitting, theta
from offblock.forecasting.models.fitting import SeriesBlock
from tests.support import assert_same, make_df, sorted_rows

MODELS = ("ets", "arima", "theta")
SEASONAL_SERIES = (
    200
    + np.arange(60)
    + 40 * np.sin(np.arange(60) * np.pi / 6)
    + np.random.default_rng(0).normal(0, 2, 60)
)


def make_history_df(spark, **series):
    rows = [
        {
            "unique_id": name,
            "ds": datetime.date(2010 + t // 12, t % 12 + 1, 1),
            "y": None if y is None else float(y),
        }
        for name, values in series.items()
        for t, y in enumerate(values)
    ]
    return make_df(spark, rows, "traffic_history")


def make_block(series: np.ndarray, horizon: int = 3) -> SeriesBlock:
    return SeriesBlock(
        series, np.full(len(series), series.shape[1]), np.ones(len(series)), 12, horizon
    )


def monthly_counts(data_dir: str) -> pd.DataFrame:
    flights = pd.read_parquet(f"{data_dir}/flights.parquet")
    return pd.crosstab(flights.origin_airport, flights.month).reindex(
        columns=range(1, 13), fill_value=0
    )


def within_widened_range(forecast, train_pdf: pd.DataFrame):
    low = train_pdf.min(axis=1)
    high = train_pdf.max(axis=1)
    return (2 * low - high <= forecast) & (forecast <= 2 * high - low)


@pytest.fixture(scope="module")
def known(spark):
    series = {
        "constant": [0.1] * 40,
        "zeros": [0] * 12,
        "line": 10 + 3 * np.arange(60),
        "brief_line": 500 - 7.5 * np.arange(12),
        "line_through_zero": 30 - np.arange(27),
        "wave": SEASONAL_SERIES,
        "two_seasons": SEASONAL_SERIES[:27],
        "sparse": [0, 0, 0, 5, 0, 0, 0, 0, 1] * 4,
        "huge": SEASONAL_SERIES * 1e150,
        "spike": [1] * 30 + [1e9] + [1] * 8,
        "short": SEASONAL_SERIES[:11],
        "gap": [*SEASONAL_SERIES[:20], None, *SEASONAL_SERIES[21:]],
        "unknown": [None] * 15,
    }
    return Forecasts.fit(make_history_df(spark, **series))


@pytest.fixture(scope="module")
def side_by_side(known) -> pd.DataFrame:
    return (
        known.with_unfitted(known.side_by_side(), step=0)
        .toPandas()
        .set_index(["unique_id", "step"])
        .sort_index()
    )


def test_invalid_series_return_a_single_status_row(side_by_side):
    unfitted = side_by_side[side_by_side.status != "ok"]
    assert unfitted.status.to_dict() == {
        ("gap", 0): "gap",
        ("short", 0): "short",
        ("unknown", 0): "short",
    }
    assert unfitted.drop(columns="status").isna().all(axis=None)


def test_forecast_dates_start_after_training_period(side_by_side):
    seasonal_pdf = side_by_side.loc["wave"]
    assert list(seasonal_pdf.ds) == [
        day.date() for day in pd.date_range("2014-10-01", periods=9, freq="MS")
    ]
    assert_allclose(seasonal_pdf.actual, [*SEASONAL_SERIES[-3:], *[np.nan] * 6])


@pytest.mark.parametrize("model", MODELS)
def test_forecasts_match_known_future_values(side_by_side, model):
    fitted = side_by_side[side_by_side.status == "ok"]
    low = fitted[f"{model}_lo_90"]
    forecast = fitted[model]
    high = fitted[f"{model}_hi_90"]
    assert (
        len(fitted) == 10 * 9
        and np.isfinite([low, high]).all()
        and ((low <= forecast) & (forecast <= high)).all()
    )
    assert set(forecast["constant"]) == {0.1} and set(forecast["zeros"]) == {0}
    time_index = np.arange(57, 66)
    assert_allclose(
        forecast["wave"],
        200 + time_index + 40 * np.sin(time_index * np.pi / 6),
        rtol=0.05,
    )
    assert_allclose(forecast["huge"] / 1e150, forecast["wave"], rtol=0.01)
    if model != "theta":
        assert_allclose(forecast["line"], 10 + 3 * time_index, rtol=1e-6)
        assert_allclose(forecast["brief_line"], 500 - 7.5 * np.arange(9, 18), rtol=1e-6)
        assert_allclose(
            forecast["line_through_zero"], 30 - np.arange(24, 33), atol=1e-6
        )


def test_details_report_selected_model_specs(known):
    details = known.details().toPandas().set_index(["unique_id", "model"])
    assert details.seasonal["wave"].all() and not details.seasonal["line"].any()
    assert details.form["line", "AutoARIMA"] == "ARIMA(0,1,0) with drift"
    assert details.form["line", "AutoETS"] == "ETS(A,A,N)"
    assert json.loads(details.parameters["line", "AutoARIMA"]) == pytest.approx(
        {"drift": 3}
    )
    assert (details.is_best.groupby("unique_id").sum() == 1).all()


def test_timeline_covers_train_test_and_future_phases(known):
    seasonal_pdf = (
        known.timeline().where("unique_id = 'wave'").toPandas().sort_values("ds")
    )
    assert list(seasonal_pdf.ds) == [
        day.date() for day in pd.date_range("2010-01-01", periods=66, freq="MS")
    ]
    assert list(seasonal_pdf.phase) == ["train"] * 57 + ["test"] * 3 + ["future"] * 6
    assert_allclose(seasonal_pdf.actual, [*SEASONAL_SERIES, *[np.nan] * 6])
    assert list(seasonal_pdf.ets.notna()) == list(seasonal_pdf.phase != "train")


def test_forecast_is_independent_of_holdout_values_and_other_series(spark, known):
    single_fit = Forecasts.fit(
        make_history_df(spark, wave=[*SEASONAL_SERIES[:-3], 0, 1e6, -5])
    )
    columns = ("model", "step", "yhat", "lo_90", "hi_90")
    assert sorted_rows(single_fit.steps(), *columns) == sorted_rows(
        known.steps().where("unique_id = 'wave'"), *columns
    )


def test_rare_spec_is_assigned_one_block_regardless_of_total_series_count(spark):
    num_series = 3 * search._SERIES_PER_BLOCK
    series_df = spark.range(num_series).selectExpr(
        "id", "string(id) AS unique_id", "array_repeat(1D, 20) AS train"
    )
    spec_expr = (
        "explode(IF(id % 100 = 0, array('common', 'rare'), array('common'))) AS spec"
    )
    blocks = search._assign_blocks(
        series_df.selectExpr("unique_id", "train", "'AutoARIMA' AS model", spec_expr)
    ).toPandas()
    assert blocks.groupby("spec").shard.nunique().to_dict() == {"common": 3, "rare": 1}
    assert len(blocks) == num_series + len(range(0, num_series, 100))


def test_candidate_spec_objects_are_reused_across_series():
    batch = pd.DataFrame(
        {"unique_id": ["a", "b"], "train": [SEASONAL_SERIES, 2 * SEASONAL_SERIES]}
    )
    candidates_a, candidates_b = next(
        search._generate_candidates(iter([batch]), search.MODELS, 12)
    ).candidates
    expected = [
        (model, list(spec))
        for model, family in search.MODELS.items()
        for spec in family.forms(SEASONAL_SERIES, 12)
    ]
    assert [
        (candidate["model"], json.loads(candidate["spec"]))
        for candidate in candidates_a
    ] == expected
    assert all(a is b for a, b in zip(candidates_a, candidates_b, strict=True))


def test_unknown_model_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown models"):
        Forecasts.fit(make_history_df(spark, wave=SEASONAL_SERIES), ["Crystal"])


def test_holdout_accuracy_on_traffic_history(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    history = pd.read_parquet(f"{data_dir}/traffic_history.parquet")
    monthly_means = (
        history.groupby(["unique_id", pd.to_datetime(history.ds).dt.to_period("M")])
        .y.mean()
        .dropna()
    )
    comparison = queries.forecast_best_model(spark, data_dir).toArrow()
    holdout = comparison.to_pandas().dropna(subset="actual")
    naive_error = (
        (
            holdout.actual
            - [monthly_means[series_id].iloc[-4] for series_id in holdout.unique_id]
        )
        .abs()
        .sum()
    )

    for model, query in zip(
        MODELS, (queries.forecast_ets, queries.forecast_arima, queries.forecast_theta)
    ):
        assert (holdout[model] - holdout.actual).abs().sum() < 0.5 * naive_error
        assert (
            holdout.actual.between(
                holdout[f"{model}_lo_90"], holdout[f"{model}_hi_90"]
            ).mean()
            > 0.75
        )
        rename_map = {
            model: "yhat",
            f"{model}_lo_90": "lo_90",
            f"{model}_hi_90": "hi_90",
        }
        assert_same(
            query(spark, data_dir),
            comparison.select(
                [*comparison.column_names[:5], *rename_map]
            ).rename_columns(rename_map),
        )

    mae = (
        holdout[["arima", "ets", "theta"]]
        .sub(holdout.actual, axis=0)
        .abs()
        .groupby(holdout.unique_id)
        .mean()
    )
    best_models = holdout.groupby("unique_id").first()
    assert_allclose(best_models.best_mae, mae.min(axis=1), atol=1e-9)
    assert (
        best_models.best_model.str.removeprefix("Auto").str.lower()
        == mae.idxmin(axis=1)
    ).all()
    assert queries.forecast_model_details(spark, data_dir).where(
        "status = 'ok'"
    ).count() == 3 * len(best_models)

    for row in queries.forecast_accuracy_summary(spark, data_dir).collect():
        model = row.model.removeprefix("Auto").lower()
        abs_error = (holdout[model] - holdout.actual).abs()
        in_interval = holdout.actual.between(
            holdout[f"{model}_lo_90"], holdout[f"{model}_hi_90"]
        )
        win_count = (best_models.best_model == row.model).sum()
        expected = (
            len(best_models),
            win_count,
            abs_error.mean(),
            abs_error.sum() / naive_error,
            100 * in_interval.mean(),
        )
        assert row[1:] == pytest.approx(expected)


def test_national_forecast(spark, any_dir):
    totals = monthly_counts(any_dir).sum().to_frame().T
    forecasts = (
        queries.national_traffic_forecast(spark, any_dir)
        .toPandas()
        .sort_values(["mae", "model", "ds"])
    )
    assert list(forecasts.is_best) == [True] * 9 + [False] * 18
    for _, steps in forecasts.groupby("model"):
        assert list(steps.ds) == [
            day.date() for day in pd.date_range("2015-10-01", "2016-06-01", freq="MS")
        ]
        assert list(steps.phase) == ["test"] * 3 + ["future"] * 6
        assert_allclose(steps.actual, [*totals.loc[0, 10:], *[np.nan] * 6])
        assert_allclose(steps.mae, (steps.actual - steps.yhat).abs().mean())
        assert within_widened_range(steps.yhat.iloc[0], totals.loc[:, :9]).all()

    timeline = (
        queries.national_traffic_timeline(spark, any_dir).toPandas().sort_values("ds")
    )
    assert_allclose(timeline.actual, [*totals.loc[0], *[np.nan] * 6])
    assert_allclose(timeline.theta[9:], forecasts.yhat[forecasts.model == "AutoTheta"])


def test_airport_forecasts(spark, any_dir):
    counts = monthly_counts(any_dir)
    forecasts = queries.airport_traffic_forecast(spark, any_dir).toPandas()
    assert forecasts.groupby("origin_airport").size().to_dict() == dict.fromkeys(
        counts.index, 9
    )
    assert forecasts.yhat.between(forecasts.lo_90, forecasts.hi_90).all()
    october = (
        forecasts[forecasts.ds == datetime.date(2015, 10, 1)]
        .set_index("origin_airport")
        .loc[counts.index]
    )
    assert_allclose(october.actual, counts[10])
    assert within_widened_range(october.yhat, counts.loc[:, :9]).mean() >= 0.98


def test_reconciled_airport_forecasts_sum_to_national_forecast(spark, awkward_dir):
    result = queries.reconciled_traffic_forecast(spark, awkward_dir).toArrow()
    airport_df = queries.airport_traffic_forecast(spark, awkward_dir)
    national_df = queries.national_traffic_forecast(spark, awkward_dir).where("is_best")
    common_cols = ("origin_airport", "ds", "actual", "model")
    assert sorted_rows(result, *common_cols, "base_yhat") == sorted_rows(
        airport_df, *common_cols, "yhat"
    )
    assert {*sorted_rows(result, "ds", "national_model", "national_yhat")} == {
        *sorted_rows(national_df, "ds", "model", "yhat")
    }
    result = result.to_pandas()
    base_yhat = result.base_yhat.clip(0)
    assert_allclose(
        result.yhat,
        result.national_yhat.clip(0)
        * base_yhat
        / base_yhat.groupby(result.ds).transform("sum"),
    )


def test_reconciliation_splits_total_equally_when_no_base_forecast_is_positive(spark):
    base_forecasts = Forecasts.fit(
        make_history_df(spark, a=[0] * 12, b=[-1] * 12), ["AutoETS"]
    )
    total_forecast = Forecasts.fit(make_history_df(spark, both=[6] * 12), ["AutoETS"])
    assert (
        sorted_rows(reconcile_forecasts(base_forecasts, total_forecast), "yhat")
        == [(3,)] * 18
    )


def test_arima_search_selects_higher_orders_and_reports_failures(spark):
    def simulate_arma(ar: list[float], ma: list[float]) -> np.ndarray:
        y = np.convolve(np.random.default_rng(4).normal(size=300), [1, *ma], "valid")
        for t in range(len(ar), len(y)):
            y[t] += np.dot(ar, y[t - len(ar) : t][::-1])
        return 50 + y[-240:]

    series = {
        "mixed": simulate_arma([0.9, -0.6], [0.6, 0.7]),
        "deep": simulate_arma([0.5, -0.5, 0.6, -0.7], []),
    }
    forecasts = Forecasts.fit(
        make_history_df(spark, **series, overflowing=[1, np.inf] * 6),
        ["AutoARIMA"],
        period=1,
    )
    details = {
        row.unique_id: row
        for row in forecasts.with_unfitted(forecasts.details()).collect()
    }
    assert details["mixed"].form.startswith("ARIMA(2,0,2)") and details[
        "deep"
    ].form.startswith("ARIMA(4,0,")
    assert details["mixed"].converged and details["overflowing"].status == "failed"


def test_ets_allows_damped_trend_with_nine_observations_and_reports_non_convergence(
    monkeypatch,
):
    assert ets.Form(trend="Ad") in ets.forms(SEASONAL_SERIES[:9], 12)
    monkeypatch.setattr(fitting, "_MOST_STEPS", 2)
    assert not ets.fit(
        make_block(SEASONAL_SERIES[None] / 256), ets.Form(trend="Ad")
    ).converged.any()


def test_arima_likelihood_and_forecast_match_ar1_closed_form():
    y = np.cumsum(
        np.random.default_rng(1).normal(size=48)
    ) * 0.3 + np.random.default_rng(2).normal(size=48)
    fitted = arima.fit(make_block(y[None]), arima.ModelSpec(ar=1, constant=True))
    phi = fitted.parameters["ar1"][0]
    mean = fitted.parameters["mean"][0]
    sse = (1 - phi**2) * (y[0] - mean) ** 2 + (
        (y[1:] - mean - phi * (y[:-1] - mean)) ** 2
    ).sum()
    deviance = 48 * (np.log(2 * np.pi * sse / 48) + 1) - np.log(1 - phi**2)
    assert fitted.score[0] == pytest.approx(deviance + 6 + 24 / 44)
    assert_allclose(
        fitted.mean[0], mean + phi ** np.arange(1, 4) * (y[-1] - mean), rtol=1e-6
    )
    assert_allclose(
        fitted.deviation[0] ** 2,
        sse / 46 * np.cumsum(phi ** np.array([0, 2, 4])),
        rtol=1e-6,
    )


def test_skips_derivatives_for_converged_series(monkeypatch):
    eval_counts = []
    original_residuals = ets._residuals

    def residuals_spy(block, params, spec):
        eval_counts.append(params["alpha"].size)
        return original_residuals(block, params, spec)

    monkeypatch.setattr(ets, "_residuals", residuals_spy)
    assert ets.fit(
        make_block(np.ones((1000, 36))), ets.Form(season="A")
    ).converged.all()
    assert sum(eval_counts) == 1000


@pytest.mark.parametrize(
    ("family", "form"),
    [
        (arima, arima.ModelSpec(2, 0, 1, 1, 1, 1, True)),
        (ets, ets.Form("M", "Ad", "M")),
        (theta, theta.Form(True, True, "additive")),
    ],
)
def test_single_series_fit_matches_batched_fit(family, form):
    noisy_series = SEASONAL_SERIES + np.random.default_rng(5).normal(0, 5, (700, 60))
    series = [y[: 49 + row % 12] for row, y in enumerate(noisy_series)]
    batched_fit = family.fit(SeriesBlock.of(series, 60, 12, 9), form)
    for row in (0, 347, 699):
        single_fit = family.fit(SeriesBlock.of([series[row]], 60, 12, 9), form)
        assert [field[0].tolist() for field in single_fit[:3]] == [
            field[row].tolist() for field in batched_fit[:3]
        ]


def test_recovers_true_parameters_from_simulated_series():
    shocks = np.random.default_rng(3).normal(0, 0.01, (60, 120))
    ets_series = 1 + shocks + 0.4 * (np.cumsum(shocks, axis=1) - shocks)
    assert ets.fit(make_block(ets_series), ets.Form()).parameters[
        "alpha"
    ].mean() == pytest.approx(0.4, abs=0.05)
    equivalent_arima = arima.fit(
        make_block(ets_series), arima.ModelSpec(differences=1, ma=1)
    )
    assert equivalent_arima.parameters["ma1"].mean() == pytest.approx(-0.6, abs=0.05)

    sarima_series = shocks.copy()
    for t in range(12, 120):
        sarima_series[:, t] += (
            0.5 * sarima_series[:, t - 1]
            - 0.3 * sarima_series[:, t - 2]
            + 0.4 * shocks[:, t - 12]
        )
    fitted_params = arima.fit(
        make_block(sarima_series[:, 24:]), arima.ModelSpec(ar=2, sma=1)
    ).parameters
    means = {name: values.mean() for name, values in fitted_params.items()}
    assert means == pytest.approx({"ar1": 0.5, "ar2": -0.3, "sma1": 0.4}, abs=0.06)


def test_standard_theta_extrapolates_linear_trend_at_half_slope():
    fitted = theta.fit(
        make_block(1 + 0.02 * np.arange(24)[None], horizon=6), theta.Form()
    )
    assert_allclose(np.diff(fitted.mean[0]), 0.01, rtol=1e-6)

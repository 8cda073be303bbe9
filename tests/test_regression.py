"""Tests that compare the distributed regression with an in-memory reference solution on the full dataset."""

from __future__ import annotations

import logging
import math
import re
from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from offblock.functions.distributions import (
    f_survival,
    normal_quantile,
    t_critical,
    t_two_sided_p_value,
)
from offblock.operators.sampling import bernoulli_sample
from offblock.plans.gold import GOLD_TABLE
from offblock.plans.sql import GOLD_FLIGHTS
from offblock.regression import diagnostics, gold_study, groups, queries, robust
from offblock.regression.delay_model import (
    FEATURES,
    LABEL,
    Regression,
    prepare_modelling_rows,
)
from offblock.schemas import DELAY_CAUSE_COLUMNS
from offblock.session import overridden
from offblock.settings import ROWS_PER_TASK
from offblock.sources.inputs import read_input
from tests.support import (
    assert_same,
    executed_plans,
    flight,
    make_df,
    sorted_rows,
    run_duckdb,
)


def prepare_regression_rows(flights: pd.DataFrame) -> pd.DataFrame:
    valid_rows = flights[flights.cancelled == 0].dropna(
        subset=[LABEL, "departure_delay", "distance"]
    )
    return valid_rows.fillna(dict.fromkeys(DELAY_CAUSE_COLUMNS, 0.0))


def solve(rows: pd.DataFrame, features=FEATURES):
    design = np.column_stack([np.ones(len(rows)), rows[list(features)]])
    coefficients = np.linalg.lstsq(design, rows[LABEL], rcond=None)[0]
    return design, coefficients, rows[LABEL].to_numpy() - design @ coefficients


def generate_flights(count: int, label_fn, seed: int = 0, **overrides) -> list[dict]:
    rng = np.random.default_rng(seed)
    features = [
        dict(zip(FEATURES, rng.integers(0, 90, len(FEATURES)).astype(float)))
        | overrides
        for _ in range(count)
    ]
    return [
        flight(1000 * seed + i, **x, arrival_delay=float(label_fn(x, rng)))
        for i, x in enumerate(features)
    ]


def noisy(x: dict, dice) -> float:
    return x["departure_delay"] + dice.normal(0, 5)


@pytest.fixture(scope="module")
def rows(any_dir) -> pd.DataFrame:
    return prepare_regression_rows(
        pd.read_parquet(f"{any_dir}/flights.parquet")
    ).sort_values("record_id")


def test_gold_coefficients_match_reference(spark, any_dir):
    design, coefficients, residuals = solve(
        prepare_regression_rows(run_duckdb(GOLD_FLIGHTS, any_dir).to_pandas())
    )
    dof = len(design) - 8
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * (residuals @ residuals) / dof
    )

    actual = queries.arrival_delay_regression(spark, any_dir).toPandas()
    assert list(actual.term) == ["const", *FEATURES]
    assert_allclose(actual.coef, coefficients, rtol=1e-8)
    assert_allclose(actual.std_err, std_errors, rtol=1e-8)
    assert_allclose(actual.t_value, coefficients / std_errors, rtol=1e-8)
    assert_allclose(
        actual.p_value,
        [2 * NormalDist().cdf(-abs(t)) for t in actual.t_value],
        atol=1e-3,
    )
    assert_allclose(
        actual.ci_high - actual.coef, t_critical(0.95, dof) * std_errors, rtol=1e-8
    )
    assert_allclose(actual.ci_low + actual.ci_high, 2 * coefficients, rtol=1e-7)
    assert_allclose(
        actual.position, [np.nan, *(coefficients[1:].argsort().argsort() + 1)]
    )


def test_gold_study_summary_matches_reference(spark, awkward_dir):
    gold = prepare_regression_rows(run_duckdb(GOLD_FLIGHTS, awkward_dir).to_pandas())
    design, _, residuals = solve(gold)
    quantiles = [
        NormalDist().inv_cdf(position / (len(gold) + 1))
        for position in range(1, len(gold) + 1)
    ]
    expected = {
        "n": len(gold),
        "r2": 1 - residuals.var() / gold[LABEL].var(ddof=0),
        "condition_number": np.linalg.cond(design),
        "kurtosis": (residuals**4).mean() / residuals.var() ** 2,
        "qq_correlation": np.corrcoef(np.sort(residuals), quantiles)[0, 1],
    }
    (actual,) = queries.gold_regression_study(spark, awkward_dir).collect()
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected
    ) and None not in actual


def test_study_rerun_overwrites_all_tables_even_with_empty_results(spark, lake):
    table_names = (
        gold_study.COEFFICIENTS,
        gold_study.RESIDUALS,
        gold_study.QUANTILES,
        gold_study.SUMMARY,
    )
    flights = make_df(spark, generate_flights(30, noisy)).coalesce(1)
    lake.gold(GOLD_TABLE).overwrite(flights)
    residuals = solve(flights.toPandas())[2]
    durbin_watson = (np.diff(residuals) ** 2).sum() / (residuals @ residuals)
    assert gold_study.store_study(lake).first().durbin_watson == pytest.approx(
        durbin_watson
    )
    assert [lake.gold(name).read().count() for name in table_names] == [8, 30, 30, 1]

    lake.gold(GOLD_TABLE).overwrite(flights.limit(8))
    gold_study.store_study(lake)
    assert [lake.gold(name).read().count() for name in table_names] == [8, 0, 0, 0]


def test_study_does_not_shuffle_or_sort_file_paths(spark, lake):
    lake.gold(GOLD_TABLE).overwrite(make_df(spark, generate_flights(30, noisy)))
    with executed_plans(spark) as plans:
        gold_study.store_study(lake)
    plan_text = "\n".join(plans)
    path_cols = set(re.findall(r"file_path\S* AS (\w+#\d+)", plan_text))
    input_cols = set(
        re.findall(
            r"\w+#\d+",
            " ".join(re.findall(r"\) (?:Sort|Exchange)\b.*\nInput (.*)", plan_text)),
        )
    )
    assert path_cols and input_cols and not path_cols & input_cols


@pytest.mark.parametrize(("copies", "slices"), [(0, 4), (80, 12)])
def test_study_residual_sort_partition_count_scales_with_gold_size(
    spark, lake, copies, slices
):
    flights = generate_flights(40, noisy)
    lake.gold(GOLD_TABLE).overwrite(
        make_df(spark, flights + flights[:1] * copies).coalesce(1)
    )
    with overridden(spark, {ROWS_PER_TASK.key: 80}), executed_plans(spark) as plans:
        gold_study.store_study(lake)
        assert ROWS_PER_TASK.of(spark) == 80
    matches = [
        re.search(r"shufflepartitionidpassthrough\(.*, (\d+)\),", plan, re.IGNORECASE)
        for plan in plans
    ]
    assert [int(match[1]) for match in matches if match] == [slices, slices]
    rows_per_file = (
        lake.gold(gold_study.QUANTILES).read().groupBy("_metadata.file_path").count()
    )
    assert sorted_rows(rows_per_file, "count") == [(10,)] * slices


def test_duplicates_with_same_row_index_across_files_get_unique_positions(spark, lake):
    flights = generate_flights(12, noisy)
    lake.gold(GOLD_TABLE).overwrite(
        make_df(spark, flights + flights[:1] * 18), maxRecordsPerFile=1
    )
    with overridden(spark, {ROWS_PER_TASK.key: 8}):
        gold_study.store_study(lake)
    assert sorted_rows(lake.gold(gold_study.QUANTILES).read(), "position") == [
        (position,) for position in range(1, 31)
    ]


def test_empty_gold_has_no_summary(spark, lake):
    lake.gold(GOLD_TABLE).overwrite(make_df(spark, []))
    assert (
        gold_study.store_study(lake).isEmpty()
        and lake.gold(gold_study.QUANTILES).read().isEmpty()
    )


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_study_preserves_storage_order_across_files_with_duplicate_and_invalid_rows(
    request, lake, session
):
    spark = request.getfixturevalue(session)
    lake = replace(lake, spark=spark, root=f"file://{lake.root} 100% é")
    flights = generate_flights(40, noisy)
    flights += [*flights[:1] * 20, flight(-1), flight(-2, cancelled=None)]
    gold_df = make_df(
        spark, [row | {"month": 1 + index % 12} for index, row in enumerate(flights)]
    )
    lake.gold(GOLD_TABLE).overwrite(gold_df.coalesce(2), ["month"])

    summary = gold_study.store_study(lake).first()
    ordered_rows = sorted_rows(
        lake.gold(gold_study.RESIDUALS).read(),
        *gold_study.STORAGE_ORDER_COLUMNS,
        "residual",
    )
    paths, _, residuals = map(np.array, zip(*ordered_rows))
    assert summary.n == 60 and all(path.endswith(".parquet") for path in paths)
    assert summary.durbin_watson == pytest.approx(
        (np.diff(residuals) ** 2).sum() / (residuals @ residuals)
    )
    expected_qq = diagnostics.residual_qq(
        gold_study.fit_on_gold(lake), gold_study.STORAGE_ORDER_COLUMNS
    )
    assert_same(lake.gold(gold_study.QUANTILES).read(), expected_qq)


@pytest.mark.parametrize(
    "wild",
    [
        dict.fromkeys(("departure_delay", "airline_delay", LABEL), 999999999.0),
        {"airline_delay": 1e11, LABEL: 1e11},
    ],
    ids=["in two features", "in one feature"],
)
def test_extreme_outlier_does_not_make_fit_singular_or_exact(
    spark, data_root, caplog, wild
):
    outlier = make_df(
        spark, [flight(-1, **{"departure_delay": 0.0, "distance": 100.0} | wild)]
    )
    flights = read_input(spark, str(data_root / "sf0.01"), "flights").unionByName(
        outlier
    )
    _, coefficients, residuals = solve(prepare_regression_rows(flights.toPandas()))
    with caplog.at_level(logging.INFO, "offblock"):
        regression = Regression.of(prepare_modelling_rows(flights))
    assert_allclose(regression.fit.coefficients, coefficients, rtol=1e-5)
    assert regression.fit.rmse == pytest.approx(residuals.std(), rel=1e-6)
    assert (
        f"on {len(residuals)} rows: R squared {regression.fit.r2}, RMSE {residuals.std():.4f}"
        in caplog.text
    )
    assert robust.huber_regression(regression).first().loss < residuals.var() / 2


def test_diagnostics_scan_input_at_most_three_times(spark, data_root):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = prepare_modelling_rows(
        read_input(spark, str(data_root / "sf0.01"), "flights"), "record_id"
    )
    actual = diagnostics.residual_diagnostics(
        Regression.of(df.mapInArrow(count_rows, df.schema))
    ).first()
    assert rows_read.value <= 3 * actual.n


def test_fit_summary(spark, any_dir, rows):
    design, coefficients, residuals = solve(rows)
    n = len(rows)
    rss = residuals @ residuals
    observed_and_fitted = np.concatenate([rows[LABEL], design @ coefficients])
    r2 = 1 - rss / (n * rows[LABEL].var(ddof=0))
    log_likelihood = sum(
        -0.5 * math.log(2 * math.pi * rss / n) - r * r / (2 * rss / n)
        for r in residuals
    )
    expected = {
        "n": n,
        "df_resid": n - 8,
        "r2": r2,
        "adj_r2": 1 - rss / (n - 8) / rows[LABEL].var(),
        "rmse": math.sqrt(rss / n),
        "f_value": r2 / 7 / ((1 - r2) / (n - 8)),
        "f_p_value": f_survival(r2 / 7 / ((1 - r2) / (n - 8)), 7, n - 8),
        "log_likelihood": log_likelihood,
        "aic": 16 - 2 * log_likelihood,
        "bic": 8 * math.log(n) - 2 * log_likelihood,
        "range_min": observed_and_fitted.min(),
        "range_max": observed_and_fitted.max(),
    }
    assert queries.regression_fit_summary(
        spark, any_dir
    ).first().asDict() == pytest.approx(expected, 1e-8, 1e-12)


def test_collinearity(spark, any_dir, rows):
    def compute_vif(feature: str) -> float:
        _, _, residuals = solve(
            rows.assign(**{LABEL: rows[feature]}), [f for f in FEATURES if f != feature]
        )
        return rows[feature].var(ddof=0) / residuals.var()

    actual = queries.regression_collinearity(spark, any_dir).toPandas()
    assert_allclose(
        actual.label_correlation,
        [rows[feature].corr(rows[LABEL]) for feature in actual.feature],
        rtol=1e-8,
    )
    assert_allclose(
        actual.vif, [compute_vif(feature) for feature in actual.feature], rtol=1e-8
    )
    assert_allclose(actual.condition_number, np.linalg.cond(solve(rows)[0]), rtol=1e-8)


def test_residual_diagnostics(spark, any_dir, rows):
    residuals = solve(rows)[2]
    standardized = residuals / residuals.std()
    skew = (standardized**3).mean()
    kurtosis = (standardized**4).mean()
    actual = queries.residual_diagnostics(spark, any_dir).first()
    assert (actual.n, actual.skew, actual.kurtosis) == pytest.approx(
        (len(rows), skew, kurtosis)
    )
    assert actual.jarque_bera == pytest.approx(
        len(rows) * (skew**2 / 6 + (kurtosis - 3) ** 2 / 24)
    )
    assert actual.omnibus_p == pytest.approx(math.exp(-actual.omnibus / 2), abs=1e-12)
    assert actual.durbin_watson == pytest.approx(
        (np.diff(residuals) ** 2).sum() / (residuals @ residuals), rel=1e-9
    )


def test_omnibus_of_normal_samples_is_chi_squared():
    samples = np.random.default_rng(0).normal(size=(20_000, 200))
    standardized = (samples - samples.mean(1, keepdims=True)) / samples.std(
        1, keepdims=True
    )
    moments = zip((standardized**3).mean(1), (standardized**4).mean(1))
    statistics = np.array(
        [diagnostics.omnibus(200, skew, kurtosis) for skew, kurtosis in moments]
    )
    assert statistics.mean() == pytest.approx(2, abs=0.05)
    assert (statistics > 5.991).mean() == pytest.approx(0.05, abs=0.01)
    large_sample_args = (10**12, 3e-6, 3 + 6e-6)
    assert diagnostics.omnibus(*large_sample_args) == pytest.approx(
        diagnostics.jarque_bera(*large_sample_args), rel=1e-3
    )


def test_residual_qq(spark, any_dir, rows):
    residuals = solve(rows)[2]
    actual = queries.residual_qq(spark, any_dir).toPandas().sort_values("position")
    assert list(actual.position) == list(range(1, len(rows) + 1))
    assert_allclose(
        actual.sample_quantile,
        np.sort(residuals - residuals.mean()) / residuals.std(),
        atol=1e-8,
    )
    quantiles = [
        NormalDist().inv_cdf(position / (len(rows) + 1)) for position in actual.position
    ]
    assert_allclose(actual.normal_quantile, quantiles, atol=1e-10)


def test_regression_by_airport(spark, any_dir, rows):
    actual = (
        queries.regression_by_airport(spark, any_dir)
        .toPandas()
        .set_index("origin_airport")
    )
    assert actual.n.to_dict() == rows.groupby("origin_airport").size().to_dict()
    assert (actual.status == "ok").sum() >= 5
    for airport, group in rows.groupby("origin_airport"):
        varying_features, row = [
            feature for feature in FEATURES if group[feature].nunique() > 1
        ], actual.loc[airport]
        if (
            len(group) <= 8
            or np.linalg.eigvalsh(group[varying_features].corr()).min() < 1e-6
        ):
            assert row.status == ("too_few" if len(group) <= 8 else "singular")
            assert row["intercept":].isna().all()
            continue
        _, coefficients, residuals = solve(group, varying_features)
        expected = dict(
            zip(
                ["intercept", *(f"coef_{feature}" for feature in varying_features)],
                coefficients,
            )
        )
        expected |= {
            "rmse": residuals.std(),
            "r2": 1 - residuals.var() / group[LABEL].var(ddof=0),
        }
        assert row["intercept":].dropna().to_dict() == pytest.approx(
            expected, rel=1e-7, abs=1e-7
        )


def assert_minimizes_huber_loss(actual: pd.DataFrame, rows: pd.DataFrame) -> None:
    design, ols_coefs, _ = solve(rows)

    def huber_loss(coefficients) -> float:
        abs_residuals = np.abs(rows[LABEL] - design @ coefficients)
        return np.where(
            abs_residuals <= 15, abs_residuals**2 / 2, 15 * (abs_residuals - 7.5)
        ).mean()

    irls_coefs = ols_coefs
    for _ in range(400):
        sqrt_weights = np.sqrt(
            15 / np.abs(rows[LABEL].to_numpy() - design @ irls_coefs).clip(15)
        )
        irls_coefs = np.linalg.lstsq(
            design * sqrt_weights[:, None], rows[LABEL] * sqrt_weights, rcond=None
        )[0]
    assert_allclose(actual.ols_coef, ols_coefs, rtol=1e-7)
    assert_allclose(actual.loss, huber_loss(actual.coef.to_numpy()), rtol=1e-10)
    assert actual.loss[0] <= huber_loss(irls_coefs) * (1 + 1e-9)


def test_huber_fit(spark, any_dir, rows):
    assert_minimizes_huber_loss(
        queries.robust_delay_regression(spark, any_dir).toPandas(), rows
    )


def test_huber_fit_with_heavy_tailed_residuals(spark):
    flights = make_df(
        spark,
        generate_flights(
            120, lambda x, dice: x["distance"] + 200 * dice.standard_cauchy()
        ),
    )
    actual = robust.huber_regression(Regression.of(prepare_modelling_rows(flights)))
    assert_minimizes_huber_loss(
        actual.toPandas(), prepare_regression_rows(flights.toPandas())
    )


def test_exact_fit_recovers_true_coefficients(spark):
    flights = generate_flights(
        40, lambda x, _: 3 + 2 * x["departure_delay"] - 0.5 * x["distance"]
    )
    regression = Regression.of(
        prepare_modelling_rows(make_df(spark, flights), "record_id")
    )
    assert_allclose(regression.fit.coefficients, [3, 2, -0.5, 0, 0, 0, 0, 0], atol=1e-9)
    summary = regression.summary().first()
    assert (summary.r2, summary.rmse, summary.f_value, summary.aic) == (
        1,
        0,
        None,
        None,
    )
    assert set(sorted_rows(diagnostics.residual_qq(regression), "sample_quantile")) == {
        (None,)
    }
    assert sorted_rows(diagnostics.residual_diagnostics(regression)) == [
        (40, *[None] * 7)
    ]
    assert robust.huber_regression(regression).first().loss == pytest.approx(
        0, abs=1e-12
    )


@pytest.mark.parametrize(
    "flights",
    [
        [],
        generate_flights(8, noisy),
        generate_flights(40, noisy, security_delay=None),
        generate_flights(40, noisy, distance=0.1),
        [
            row | {"weather_delay": row["airline_delay"] / 3 - row["distance"]}
            for row in generate_flights(40, noisy)
        ],
    ],
    ids=[
        "no rows",
        "eight rows",
        "a cause never reported",
        "a constant",
        "a dependent feature",
    ],
)
def test_singular_design_is_logged_and_returns_no_estimates(spark, caplog, flights):
    regression = Regression.of(
        prepare_modelling_rows(make_df(spark, flights), "record_id")
    )
    assert "singular design" in caplog.text
    assert sorted_rows(regression.coefficients()) == sorted(
        (term, *[None] * 7) for term in ("const", *FEATURES)
    )
    table_builders = [
        diagnostics.residual_diagnostics,
        diagnostics.residual_qq,
        diagnostics.residuals_by_prediction,
    ]
    for build_table in (
        *table_builders,
        robust.huber_regression,
        Regression.summary,
        Regression.scored,
    ):
        assert build_table(regression).count() == 0


def test_fit_by_group_reports_status_per_group(spark):
    collinear = [
        row | {"weather_delay": row["distance"]}
        for row in generate_flights(30, noisy, 1, origin_airport="TWIN")
    ]
    constant_label = generate_flights(
        30, lambda *_: 4, 2, origin_airport="FLAT", distance=100.0
    )
    flights = make_df(
        spark,
        collinear
        + constant_label
        + generate_flights(8, noisy, 3, origin_airport="FEW"),
    )
    actual = groups.fit_by_group(
        prepare_modelling_rows(flights, "origin_airport"), "origin_airport"
    )
    assert sorted_rows(
        actual, "origin_airport", "status", "intercept", "coef_distance", "rmse", "r2"
    ) == [
        ("FEW", "too_few", None, None, None, None),
        ("FLAT", "ok", pytest.approx(4), None, 0, None),
        ("TWIN", "singular", None, None, None, None),
    ]


def test_sample_is_uniform_and_deterministic(spark, any_dir, rows):
    sample = (
        queries.regression_sample(spark, any_dir).toPandas().sort_values("record_id")
    )
    is_sampled = rows.record_id.isin(sample.record_id)
    assert_allclose(sample, rows.loc[is_sampled, sample.columns])
    for mask in [
        is_sampled,
        *(month_mask for _, month_mask in is_sampled.groupby(rows.month)),
    ]:
        assert (
            abs(mask.sum() - 0.05 * len(mask)) <= 5 * math.sqrt(0.0475 * len(mask)) + 3
        )

    reshuffled = prepare_modelling_rows(
        spark.read.parquet(f"{any_dir}/flights.parquet"), "record_id"
    ).repartition(5)
    same_seed_ids, other_seed_ids = (
        sorted_rows(
            bernoulli_sample(reshuffled, 0.05, ["record_id"], seed), "record_id"
        )
        for seed in (0, 1)
    )
    assert (
        same_seed_ids
        == [(record_id,) for record_id in sample.record_id]
        != other_seed_ids
    )


def test_distributions_against_closed_forms_and_tables():
    for t in (0.01, 0.7, 3.0, 40.0):
        assert t_two_sided_p_value(t, 1) == pytest.approx(
            1 - 2 * math.atan(t) / math.pi, rel=1e-11
        )
        assert t_two_sided_p_value(-t, 2) == pytest.approx(
            1 - t / math.sqrt(2 + t * t), rel=1e-11
        )
        for dof in (5, 30_000, 10**7, 10**12):
            assert f_survival(t, 2, dof) == pytest.approx(
                math.exp(-dof / 2 * math.log1p(2 * t / dof)), rel=1e-6
            )
    assert t_critical(0.95, 10) == pytest.approx(2.228138852)
    assert f_survival(2.514011, 7, 20) == pytest.approx(0.05, rel=1e-5)
    for dof in (20_000, 10**7, 10**12):
        z = NormalDist().inv_cdf(0.975)
        assert t_critical(0.95, dof) == pytest.approx(
            z + (z**3 + z) / (4 * dof), rel=1e-7
        )


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    powers = spark.range(19).selectExpr("1L AS few", "bigint(pow(10, id)) AS many")
    tails = powers.select(
        "many", normal_quantile("few", "many"), normal_quantile("many", "few")
    )
    for odds, lower, upper in tails.collect():
        assert (
            lower
            == -upper
            == pytest.approx(NormalDist().inv_cdf(1 / (1 + odds)), rel=1e-13)
        )

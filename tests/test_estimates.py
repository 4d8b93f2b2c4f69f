"""Test model estimates not expressible in SQL against brute-force references or holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from doseledger.models import breaks, decline_risk, forecast, imputation, peers, regions
from doseledger.operators import gaussian
from doseledger.plans import coverage, macro
from doseledger.queries import sql
from doseledger.sources.tables import Tables
from tests.builders import export
from tests.comparison import assert_rows, to_tuples, run_sql

MART_SCHEMA = (
    "country_code string, year int, region string, per_infant double, gov_share double, "
    "dtp3 double, gni double, gavi string"
)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return spark.createDataFrame(
        run_sql(sql.load_statement("country_year_mart"), data_dir)
    )


@pytest.fixture(scope="module")
def profiles(mart):
    country_years = to_pandas(mart).query("2018 <= year <= 2023")
    measures = country_years.assign(
        per_infant=np.log(country_years.per_infant),
        gni=np.log(country_years.gni.where(country_years.gni > 0)),
        gov_share=country_years.gov_share.clip(upper=1),
    )
    means = (
        measures.groupby("country_code")[list(peers.PROFILE_MEASURES)].mean().dropna()
    )
    return (means - means.mean()) / means.std(ddof=0)


def test_nearest_peers_match_brute_force_search(mart, profiles):
    expected = []
    for code, profile in profiles.iterrows():
        distances = np.sqrt(
            ((profiles.drop(code) - profile) ** 2).sum(axis=1)
        ).nsmallest(5)
        expected += [
            (code, n, *peer) for n, peer in enumerate(distances.items(), start=1)
        ]
    assert_rows(peers.find_nearest_peers(peers.build_country_profiles(mart)), expected)


def k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [points[sq_dists.argmin(axis=1) == k].mean(axis=0) for k in range(5)]
        )
    return sq_dists.min(axis=1).sum()


def test_clusters_are_compact_converged_and_independent_of_partitioning(mart, profiles):
    result = peers.cluster_peers(peers.build_country_profiles(mart))
    clusters = to_pandas(result).set_index("country_code").sort_index()
    centroids = profiles.groupby(clusters.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(clusters.cluster.unique()) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == clusters.cluster).mean() >= 0.98
    assert np.allclose(
        distances[range(len(clusters)), clusters.cluster], clusters.distance
    )
    best_cost = min(k_means_cost(profiles.to_numpy(), seed) for seed in range(10))
    assert (clusters.distance**2).sum() <= 1.05 * best_cost
    assert_rows(
        peers.cluster_peers(peers.build_country_profiles(mart.repartition(5))),
        to_tuples(result),
    )


@pytest.mark.parametrize(
    ("coverages", "n_clusters"), [([], 0), ([1, 1], 1), ([1] * 50 + [2, 3, 4, 90], 5)]
)
def test_cluster_count_is_limited_by_distinct_profiles(table, coverages, n_clusters):
    df = table(
        MART_SCHEMA,
        [(f"C{n}", 2020, "R", 1, 1, dtp3, 1) for n, dtp3 in enumerate(coverages)],
    )
    clusters = to_pandas(peers.cluster_peers(peers.build_country_profiles(df)))
    assert len(clusters) == len(coverages)
    assert set(clusters.cluster) == set(range(n_clusters))


def test_intervals_match_row_level_bootstrap_including_skewed_shares(table):
    rng = np.random.default_rng(7)
    groups = {
        "bell": rng.beta(5, 5, 400),
        "capped": rng.exponential(0.8, 30),
        "one outlier": np.append(np.full(59, 0.1), 0.9),
        "constant": np.full(30, 0.3),
        "small": rng.random(29),
    }
    df = table(
        MART_SCHEMA,
        [("C", 2020, name, None, x) for name, shares in groups.items() for x in shares],
    )
    result = regions.bootstrap_share_intervals(df)
    for name, _, count, mean, *bounds in to_tuples(result):
        shares = groups[name].clip(max=1)
        expected = np.quantile(
            rng.choice(shares, (20_000, count)).mean(axis=1), [0.025, 0.975]
        )
        tolerance = 0.2 * shares.std(ddof=1) / np.sqrt(count) + 1e-9
        assert mean == pytest.approx(shares.mean())
        assert bounds == (
            [None, None] if name == "small" else pytest.approx(expected, abs=tolerance)
        )
    assert_rows(regions.bootstrap_share_intervals(df.repartition(3)), to_tuples(result))


def test_trend_matches_regression_on_country_and_year_dummies(mart):
    result = regions.fit_composition_adjusted_trend(mart)
    trends = to_pandas(result).set_index(["region", "year"]).sort_index()
    country_years = (
        to_pandas(mart).query("year >= 2018").dropna(subset=["region", "per_infant"])
    )
    for region, group in country_years.groupby("region"):
        year_dummies = pd.get_dummies(group.year, drop_first=True)
        design = np.hstack([year_dummies, pd.get_dummies(group.country_code)]).astype(
            float
        )
        effects = np.linalg.lstsq(design, np.log(group.per_infant))[0][
            : year_dummies.shape[1]
        ]
        assert np.allclose(
            trends.loc[region].trend_index, 100 * np.exp([0, *effects]), rtol=1e-9
        )


def test_trend_is_null_for_years_disconnected_from_base_year(table):
    rows = [
        ("A", 2018, 1),
        ("A", 2019, 2),
        ("B", 2019, 50),
        ("B", 2021, 75),
        ("C", 2020, 9),
        ("C", 2022, 9),
    ]
    trend = regions.fit_composition_adjusted_trend(
        table(MART_SCHEMA, [(c, y, "R", v) for c, y, v in rows])
    )
    expected = [(2018, 100), (2019, 200), (2021, 300), (2020, None), (2022, None)]
    assert_rows(trend.select("year", "trend_index"), expected)


def test_forecasts_beat_naive_baseline_without_data_leakage(mart):
    result = forecast.forecast_per_infant(mart)
    history = to_pandas(mart).query("year <= 2023").sort_values("year")
    last_values = history.groupby("country_code").per_infant.last()
    holdout = to_pandas(result).dropna().join(last_values, "country_code")
    model_error, naive_error = (
        np.log(holdout[c] / holdout.actual).abs().median()
        for c in ("predicted", "per_infant")
    )
    assert len(holdout) >= 300 and model_error <= naive_error
    assert 0.74 <= holdout.actual.between(holdout.lower, holdout.upper).mean() <= 0.86
    without_holdout = forecast.forecast_per_infant(mart.where("year <= 2023"))
    assert_rows(without_holdout.drop("actual"), to_tuples(result.drop("actual")))


def test_decline_risk_meets_auc_threshold_without_data_leakage(mart):
    result = decline_risk.predict_decline_risk(mart)
    holdout = to_pandas(result).dropna()
    declined = holdout.declined.astype(bool)
    ranks = holdout.risk.rank()
    assert (ranks[declined].mean() - (declined.sum() + 1) / 2) / (
        ~declined
    ).sum() >= 0.7
    without_holdout = decline_risk.predict_decline_risk(mart.where("year <= 2023"))
    assert_rows(
        without_holdout.drop("declined"),
        to_tuples(result.where("year = 2023").drop("declined")),
    )


def test_decline_risk_is_scored_in_session_with_observed_metrics(spark, mart):
    observation = Observation()
    spark.range(1).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 1}
    risks = to_pandas(decline_risk.predict_decline_risk(mart)).risk
    assert risks.between(0, 1).all() and risks.nunique() > 1


def test_imputed_shares_are_accurate_without_target_leakage(mart):
    result = imputation.impute_government_share(mart)
    labelled = to_pandas(result).dropna()
    baseline_mae = (labelled.observed - labelled.observed.mean()).abs().mean()
    assert (labelled.observed - labelled.predicted).abs().mean() <= 0.55 * baseline_mae
    is_test_country = F.col("country_code") == labelled.country_code.min()
    modified_mart = mart.withColumn(
        "gov_share", F.when(~is_test_country, F.col("gov_share")).otherwise(0.0)
    )
    recomputed = (
        imputation.impute_government_share(modified_mart)
        .where(is_test_country)
        .select("year", "predicted")
    )
    assert_rows(
        recomputed, to_tuples(result.where(is_test_country).select("year", "predicted"))
    )


def test_gaussian_model_logs_non_convergence_at_max_iterations(
    table, monkeypatch, caplog
):
    df = table("x double, y double", [(1, 2), (2, 5), (3, 5), (4, None), (None, 1)])
    gaussian.with_conditional_expectations(df, ["x", "y"])
    assert "not converged" not in caplog.text
    monkeypatch.setattr(gaussian, "_MAX_ITERATIONS", 2)
    gaussian.with_conditional_expectations(df, ["x", "y"])
    assert "not converged after 2 iterations" in caplog.text


@pytest.mark.parametrize("codes", ["", "A", "ABCDEFGH"])
def test_models_return_valid_estimates_with_minimal_training_data(table, codes, caplog):
    constant_mart = table(
        MART_SCHEMA,
        [
            (code, year, None, 5, 0.5, 80)
            for code in codes
            for year in (2021, 2022, 2023)
        ],
    )
    forecasts = to_pandas(forecast.forecast_per_infant(constant_mart))
    assert len(forecasts.query("0 < lower <= predicted <= upper < 100")) == 2 * len(
        codes
    )
    assert "too few past forecasts 2 years ahead" in caplog.text
    assert len(
        to_pandas(decline_risk.predict_decline_risk(constant_mart)).query(
            "0 < risk < 0.5"
        )
    ) == len(codes)
    assert_rows(
        imputation.impute_government_share(constant_mart).select("predicted"),
        [(0.5,)] * 3 * len(codes),
    )


@pytest.mark.parametrize(
    ("hidden_by", "typical_miss"),
    [(["country_code", "year"], 0.15), (["country_code"], 0.3)],
)
def test_imputed_health_accounts_are_accurate_and_calibrated_on_holdout(
    spark, data_dir, hidden_by, typical_miss
):
    tables = Tables(spark, data_dir)
    join_keys = ["country_code", "year", "indcode"]
    is_holdout = F.pmod(F.xxhash64(*hidden_by, "indcode"), F.lit(8)) == 0
    ground_truth = (
        tables.finance.where(is_holdout)
        .groupBy(*join_keys)
        .agg(F.avg("value").alias("truth"))
    )
    result = imputation.impute_health_accounts(
        tables.finance.where(~is_holdout), tables.gni_constant
    )
    cells = to_pandas(result.join(ground_truth, join_keys, "left"))
    holdout = cells.query("truth > 0 and filled > 0")
    observed = cells.query("not is_imputed")
    assert cells.filled.notna().all() and (observed.filled == observed.observed).all()
    assert np.log(holdout.filled / holdout.truth).abs().median() <= typical_miss
    assert 0.82 <= holdout.truth.between(holdout.lower, holdout.upper).mean() <= 0.97


def test_indicator_without_observations_is_not_imputed(inputs):
    tables = inputs(finance=[("A", 2020, "LP", 5), ("A", 2021, "EXT_USD", 0)])
    result = imputation.impute_health_accounts(tables.finance, tables.gni_constant)
    imputed = result.where("is_imputed").select("year", "indcode", "filled").dropna()
    assert_rows(imputed, [(2021, "LP", 5), (2020, "EXT_USD", 0)])
    assert_rows(
        imputation.impute_health_accounts(inputs().finance, tables.gni_constant), []
    )


def test_detects_only_persistent_level_shifts(table):
    years = np.arange(2011, 2030)
    rng = np.random.default_rng(8)
    trend = 100 * 1.05 ** (years - 2011) * rng.lognormal(0, 0.02, len(years))
    balance = rng.normal(-3, 0.3, len(years))
    series = {
        "new currency": np.where(years >= 2020, trend / 1000, trend),
        "new definition": np.where(years >= 2016, balance + 20, balance),
        "one wrong cell": np.where(years == 2020, trend * 1000, trend),
        "dashes": np.where(np.isin(years, [2020, 2021, 2022]), 0, trend),
        "high inflation": trend * 2.0 ** (years - 2011),
        "constant": np.full(len(years), -1.0),
    }
    rows = [
        ("A", name, int(y), v)
        for name, values in series.items()
        for y, v in zip(years, values)
    ]
    df = table("country_code string, subject_code string, year int, value double", rows)
    shifts = sorted(
        to_tuples(
            breaks.detect_level_shifts(df).select(
                "subject_code", "year", "kind", "shift"
            )
        )
    )
    assert shifts == [
        ("new currency", 2020, "ratio", pytest.approx(0.001, rel=0.1)),
        ("new definition", 2016, "difference", pytest.approx(20, abs=1.5)),
    ]


def test_level_shift_detection_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr("doseledger.session._SORTED_ROWS_PER_TASK", 1000, raising=False)
    rows = [(f"C{n}", "LP", *["1"] * 5, *["1,000"] * 5) for n in range(2000)]
    shifts = breaks.detect_level_shifts(
        macro.compute_series_values(export(spark, range(2011, 2021), rows))
    )
    shifts = to_pandas(
        shifts.select("country_code", "year", F.spark_partition_id().alias("task"))
    )
    assert sorted(shifts.country_code) == sorted(row[0] for row in rows)
    assert set(shifts.year) == {2016}
    assert shifts.task.value_counts().max() <= 150


def test_level_shift_detection_sorts_once(table):
    rows = [
        ("A", "LP", year, 1.0 if year < 2016 else -50.0)
        for year in range(2020, 2010, -1)
    ]
    df = table("country_code string, subject_code string, year int, value double", rows)
    shifts = breaks.detect_level_shifts(df)
    assert shifts._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert_rows(shifts.select("year", "kind", "shift"), [(2016, "difference", -51)])


def test_approximate_quantile_rank_error_is_within_one_percent(spark, data_dir):
    coverage_df = Tables(spark, data_dir).coverage
    groups = (
        to_pandas(coverage_df)
        .dropna(subset="percentage")
        .groupby([*coverage.MEASUREMENT_KEY, "year"])
    )
    result = to_tuples(coverage.estimate_coverage_quantiles(coverage_df))
    assert len(result) == groups.ngroups
    for row in result:
        values = groups.get_group(row[:3]).percentage.to_numpy()
        assert row[3] == len(values)
        for quantile, estimate in zip(coverage.QUANTILES.values(), row[4:]):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_distinct_reporter_estimates_are_accurate_and_ignore_duplicates(spark):
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "'A' AS country_code",
        "'BCG' AS vaccinecode",
        "if(id < 40000, 2020, 2021) AS year",
        "nullif(if(id < 40000, id, id - 10000), 0) AS district_id",
        "1D AS percentage",
    )
    estimates = sorted(
        to_tuples(
            coverage.estimate_distinct_reporters(df).drop("vaccinecode", "n_rows")
        )
    )
    assert np.allclose(
        estimates, [(2020, 40_000, 40_000), (2021, 20_000, 50_000)], rtol=0.03
    )
    with_duplicates = coverage.estimate_distinct_reporters(df.union(df).repartition(5))
    assert_rows(with_duplicates.drop("vaccinecode", "n_rows"), estimates)

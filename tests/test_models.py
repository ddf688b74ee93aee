"""Tests for the fitted models: accuracy on a held-out year, target leakage, and correctness on synthetic data."""

import numpy as np
import pandas as pd
import pytest

from roadtoll.models.forecast import daily_forecast
from roadtoll.models.rank_intervals import department_rank_uncertainty
from roadtoll.models.risk_factors import fit_multipliers
from roadtoll.models.severity_models import fatality_model, severity_imputation
from roadtoll.models.speed_limits import speed_limit_imputation
from roadtoll.models.typology import accident_typology
from roadtoll.plain_sql import plain_sql
from roadtoll.session import map_concurrently
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import accident, person, write_tables

pytestmark = pytest.mark.concurrent

PROBABILITIES = ["p_unhurt", "p_killed", "p_hospitalised", "p_light"]
TRAINING_YEARS = "date_accident < DATE '2022-01-01'"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_fatality_model_auc_and_calibration(spark, medium_dir, tmp_path):
    scored = to_pandas(fatality_model(spark, medium_dir, str(tmp_path)))
    positive_scores, negative_scores = (
        scored.p_killed[scored.killed == label].to_numpy() for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.75
    assert 0.8 <= scored.p_killed.mean() / scored.killed.mean() <= 1.25
    assert (tmp_path / "fatality_model/metadata").exists()


def test_severity_imputation_beats_class_prior_baseline(spark, medium_dir):
    labelled = to_pandas(severity_imputation(spark, medium_dir)).dropna(subset="grav")
    train_source = f"({plain_sql('involved_persons')}) WHERE {TRAINING_YEARS}"
    counts = np.ravel(
        run_sql(
            medium_dir,
            f"SELECT count(*) FROM {train_source} GROUP BY grav ORDER BY grav",
        )[1]
    )
    labels = labelled.grav.to_numpy(int) - 1
    log_loss = -np.log(
        labelled[PROBABILITIES].to_numpy()[np.arange(len(labelled)), labels]
    ).mean()
    assert log_loss <= 0.93 * -np.log(counts[labels] / counts.sum()).mean()


def test_speed_limit_imputation_beats_median_baseline(spark, medium_dir):
    labelled = to_pandas(speed_limit_imputation(spark, medium_dir)).dropna(
        subset="vma_known"
    )
    mae = (labelled.vma_known - labelled.vma_predicted).abs().mean()
    assert mae <= 0.5 * (labelled.vma_known - labelled.vma_known.median()).abs().mean()


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    daily = to_pandas(daily_forecast(spark, medium_dir))
    prior_year_sql = f"""
        SELECT region_code, date_accident + 364, count(*)
        FROM ({plain_sql("silver_accidents")}) JOIN departments USING (dep) GROUP BY ALL
    """
    prior_year_counts = {
        (region, day): count
        for region, day, count in run_sql(medium_dir, prior_year_sql)[1]
    }
    naive = [
        prior_year_counts.get(key, 0)
        for key in zip(daily.region_code, daily.calendar_date)
    ]
    assert (daily.n_accidents - daily.forecast).abs().mean() <= 0.8 * (
        daily.n_accidents - naive
    ).abs().mean()


def test_mean_forecast_matches_actual_total_on_sparse_counts(spark, medium_dir):
    daily = to_pandas(daily_forecast(spark, medium_dir, estimate="mean"))
    assert daily.forecast.sum() == pytest.approx(daily.n_accidents.sum(), rel=0.15)


@pytest.mark.parametrize(
    "model, truth",
    [
        (fatality_model, "killed"),
        (severity_imputation, "grav"),
        (speed_limit_imputation, "vma_known"),
        (daily_forecast, "n_accidents"),
    ],
)
def test_holdout_target_does_not_leak_into_predictions(spark, tmp_path, model, truth):
    def fit_and_predict(outcome: int) -> pd.DataFrame:
        train_ids = range(2000)
        holdout_ids = range(2000, 2040)
        day = outcome if model is daily_forecast else 1
        data_dir = write_tables(
            tmp_path / str(outcome),
            accidents=[
                accident(n, an=2021, jour=n % 28 + 1, agg=n % 2) for n in train_ids
            ]
            + [accident(n, jour=day, agg=n % 2) for n in holdout_ids],
            persons=[person(n, "a", n % 4 + 1) for n in train_ids]
            + [person(n, "a", outcome) for n in holdout_ids],
            roads=[
                {
                    "num_acc": n,
                    "vma": 50 + n % 2 * 30 if n in train_ids else 30 * outcome,
                }
                for n in range(2040)
            ],
            departments=[{"dep": "01", "dep_name": "Made-up", "region_code": "R1"}],
        )
        result = model(spark, data_dir).drop(truth)
        return to_pandas(result.orderBy(*result.columns[:2]))

    pd.testing.assert_frame_equal(
        *map_concurrently(spark, fit_and_predict, [1, 2]).values()
    )


def test_typology_recovers_known_clusters(spark, tmp_path):
    urban_ids, rural_ids = range(60), range(60, 100)
    accidents = [
        accident(n, agg=2, inter=2, col=3, atm=1 + (n % 10 == 0)) for n in urban_ids
    ]
    accidents += [
        accident(n, agg=1, lum=3, col=1, atm=1 + (n % 10 == 0)) for n in rural_ids
    ]
    data_dir = write_tables(
        tmp_path, accidents=accidents, persons=[person(n, "a", 2) for n in rural_ids]
    )
    scenarios = accident_typology(spark, data_dir, n_scenarios=2).select(
        "num_acc", "scenario_no", "scenario"
    )
    expected = [(n, 1, "at a junction, hit from the side") for n in urban_ids]
    expected += [
        (n, 2, "at night, in open country, head-on, with serious casualties")
        for n in rural_ids
    ]
    assert_same_rows(scenarios.collect(), expected)


def test_rank_intervals_detect_significant_differences_and_resample_by_accident(
    spark, tmp_path
):
    deaths = {
        "far ahead": [1] * 400,
        "close a": [1] * 100,
        "close b": [1] * 98,
        "one pile-up": [20],
        "none": [0],
    }
    death_counts = list(
        enumerate(
            (dep, n_killed) for dep, counts in deaths.items() for n_killed in counts
        )
    )
    persons = [
        person(n, str(k), 2)
        for n, (_, n_killed) in death_counts
        for k in range(n_killed)
    ]
    data_dir = write_tables(
        tmp_path,
        accidents=[accident(n, dep=dep) for n, (dep, _) in death_counts],
        persons=persons,
    )
    rows = department_rank_uncertainty(spark, data_dir).collect()
    assert rows == department_rank_uncertainty(spark, data_dir).collect()

    top_ranked, close_a, close_b, pile_up, no_deaths = rows
    assert (top_ranked.rank_low, top_ranked.rank_high, top_ranked.share_first) == (
        1,
        1,
        1.0,
    )
    assert (top_ranked.killed_low, top_ranked.killed_high) == pytest.approx(
        (400 - 1.96 * 20, 400 + 1.96 * 20), abs=6
    )
    assert (
        (close_a.rank_low, close_a.rank_high)
        == (close_b.rank_low, close_b.rank_high)
        == (2, 3)
    )
    assert (
        pile_up.killed_low == 0
        and pile_up.killed_high >= 60
        and no_deaths.killed_high == 0
    )


def test_multipliers_recover_known_effects_despite_confounding(spark):
    rows = [
        ("x", 1, 3000, 30),
        ("x", None, 1000, 30),
        ("y", 1, 1000, 20),
        ("y", None, 3000, 180),
        ("z", 1, 50, 0),
    ]
    casualties = spark.createDataFrame(
        rows, "dep string, atm int, n_persons long, n_killed long"
    )
    fit = fit_multipliers(casualties, ["dep", "atm"], 8)
    multipliers = dict(fit.select("factor_level", "multiplier").collect())
    assert multipliers["y"] / multipliers["x"] == pytest.approx(2, rel=1e-3)
    assert multipliers[None] / multipliers["1"] == pytest.approx(3, rel=1e-3)
    assert multipliers["z"] == 0

"""Tests for ML and fuzzy matching using holdout metrics, brute-force checks and synthetic cases."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tablewright.plans import audiobooks, bank_model, retail_forecast, smartphones
from tablewright.plans.audiobook_matching import find_near_duplicates
from tablewright.plans.log_anomalies import find_anomalies
from tablewright.queries.retail import HELD_OUT_WEEKS_SQL
from tablewright.sources import schemas
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.files import read_file
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.tables import table, write_parquet


def area_under_roc(scores) -> float:
    pos, neg = (
        scores.probability[scores.accepted == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(pos[:, None] - neg).mean() + 1) / 2


@pytest.mark.parametrize(
    "folder, least_area", [("medium_dir", 0.68), ("large_dir", 0.77)]
)
def test_loan_model_meets_minimum_holdout_auc(
    spark, request, tmp_path, folder, least_area
):
    campaign_path = table_path(request.getfixturevalue(folder), schemas.BANK_MARKETING)
    scores = bank_model.run_training(spark, campaign_path, tmp_path).toPandas()
    training = scores[~scores.held_out]
    holdout = scores[scores.held_out]
    assert scores.probability.between(0, 1).all()
    assert training.probability.mean() == pytest.approx(
        training.accepted.mean(), abs=0.002
    )
    assert area_under_roc(holdout) >= least_area

    metrics = read_file(spark, tmp_path / "quality" / "held_out.csv").first()
    assert float(metrics.area_under_roc) == pytest.approx(
        area_under_roc(holdout), abs=1e-3
    )


def test_loan_model_converges_before_max_iterations(spark, large_dir):
    examples = bank_model.with_labels(
        load_table(spark, large_dir, schemas.BANK_MARKETING)
    )
    regression = bank_model.train(examples).stages[-1]
    assert regression.summary.numIterations < bank_model.MAX_ITERATIONS


def test_saved_loan_model_scores_new_campaign(spark, small_dir, tmp_path):
    campaign_path = table_path(small_dir, schemas.BANK_MARKETING)
    expected = bank_model.run_training(spark, campaign_path, tmp_path).select(
        "client_id", "probability"
    )
    bank_model.run_scoring(
        spark, tmp_path / "model", campaign_path, tmp_path / "again.parquet"
    )
    assert_same_rows(read_file(spark, tmp_path / "again.parquet"), expected)

    unseen_clients = [
        {"job": "astronaut", "age": 10**12, "cons_price_idx": math.nan},
        {},
    ]
    unseen_path = write_parquet(
        tmp_path / "later.parquet", schemas.BANK_MARKETING, unseen_clients
    )
    bank_model.run_scoring(
        spark, tmp_path / "model", unseen_path, tmp_path / "scored.parquet"
    )
    assert all(
        0 < p < 1 for _, p in rows(read_file(spark, tmp_path / "scored.parquet"))
    )


def test_loan_model_ignores_holdout_labels_and_contact_duration(
    spark, small_dir, tmp_path
):
    campaign = load_table(spark, small_dir, schemas.BANK_MARKETING)
    outcome = when(col("client_id") % 5 == 0, "yes").otherwise(col("campaign_outcome"))
    modified_df = campaign.withColumns(
        {"campaign_outcome": outcome, "contact_duration": lit(1)}
    )
    modified_df.write.parquet(str(tmp_path / "changed.parquet"))
    original_path = table_path(small_dir, schemas.BANK_MARKETING)
    before = bank_model.run_training(spark, original_path, tmp_path / "before")
    after = bank_model.run_training(
        spark, tmp_path / "changed.parquet", tmp_path / "after"
    )
    assert_same_rows(
        after.select("row_id", "probability"), before.select("row_id", "probability")
    )


def test_forecast_beats_mean_baseline_on_holdout_weeks(spark, medium_dir, tmp_path):
    inputs = [
        table_path(medium_dir, s) for s in (schemas.GROCERY_SALES, schemas.STORE_EXTRAS)
    ]
    forecasts = retail_forecast.run_backtest(spark, *inputs, tmp_path)
    assert_matches_sql(forecasts.drop("forecast_sales"), HELD_OUT_WEEKS_SQL, medium_dir)

    pdf = forecasts.toPandas()
    errors = (
        pdf[["forecast_sales", "baseline_sales"]]
        .sub(pdf.actual_sales, axis=0)
        .abs()
        .sum()
    )
    error_ratio = errors.forecast_sales / errors.baseline_sales
    assert error_ratio <= 0.6
    metrics = read_file(spark, tmp_path / "quality" / "errors.csv").first()
    assert float(metrics.error_ratio) == pytest.approx(error_ratio)


def test_forecast_ignores_holdout_sales(spark, small_dir):
    inputs = schemas.GROCERY_SALES, schemas.STORE_EXTRAS
    sales_df = retail_forecast.build_observations(
        *[load_table(spark, small_dir, s) for s in inputs]
    )
    forecasts = retail_forecast.backtest(sales_df).drop("actual_sales")
    is_holdout = col("week_date") >= forecasts.agg(F.min("week_date")).first()[0]
    modified_sales = when(is_holdout, -1e9).otherwise(col("actual_sales"))
    new_forecasts = retail_forecast.backtest(
        sales_df.withColumn("actual_sales", modified_sales)
    )
    assert_same_rows(new_forecasts.drop("actual_sales"), forecasts)


def test_forecast_from_holdout_cutoff_matches_backtest(spark, small_dir):
    inputs = schemas.GROCERY_SALES, schemas.STORE_EXTRAS
    sales_df = retail_forecast.build_observations(
        *[load_table(spark, small_dir, s) for s in inputs]
    )
    join_keys = ["store_id", "dept", "week_date"]
    backtest_df = retail_forecast.backtest(sales_df).select(
        *join_keys, "forecast_sales"
    )
    train_df = sales_df.where(
        col("week_date") < backtest_df.agg(F.min("week_date")).first()[0]
    )
    forecasts = retail_forecast.forecast_future_sales(train_df)
    assert (
        forecasts.count() == 8 * train_df.select("store_id", "dept").distinct().count()
    )
    assert_same_rows(
        forecasts.join(backtest_df, join_keys, "semi").select(backtest_df.columns),
        backtest_df,
    )


@pytest.mark.parametrize("screen", ["free", "constant", "twice the speed"])
def test_price_model_matches_least_squares_on_full_design_matrix(spark, screen):
    rng = np.random.default_rng(7)
    os_names = np.array([*rng.choice(["a", "A", "b"], 59), "alone"])
    speed = rng.uniform(1, 3, 60)
    battery = rng.uniform(2e3, 6e3, 60)
    sizes = {"free": rng.uniform(5, 7, 60), "constant": np.full(60, 6.1)}.get(
        screen, 2 * speed
    )
    cents = np.exp(speed + rng.normal(9, 0.3, 60))

    design = np.column_stack(
        [speed, battery, sizes, os_names[:, None] == np.unique(os_names)]
    )
    fitted = np.exp(
        design @ np.linalg.lstsq(design, np.log(cents / 100), rcond=None)[0]
    )

    columns = ", ".join(
        f"{name} double" for name in ["price", *smartphones.PRICE_FEATURES]
    )
    data = [
        *zip(range(60), os_names, cents, speed, battery, sizes),
        (60, "a", 0.0, 1.0, 1.0, 1.0),
    ]
    predictions = smartphones.estimate_prices(
        table(spark, f"record_id int, os string, {columns}", data)
    )
    assert_same_rows(
        predictions.select("record_id", "expected_price"), list(enumerate(fitted))
    )


def test_detects_injected_anomalies_and_ignores_daily_seasonality(spark):
    rng = random.Random(8)
    start = datetime(2024, 9, 1)
    data = []
    for hour, endpoint, _ in itertools.product(
        range(21 * 24), ["/pay", "/item"], range(12)
    ):
        is_down = endpoint == "/pay" and hour in (100, 101, 103)
        slowdown = 6 if endpoint == "/item" and hour in (300, 301) else 1
        backup_slowdown = 3 if hour % 24 == 2 else 1
        is_timeout = rng.random() < 0.001
        latency_ms = rng.lognormvariate(5, 0.4) * slowdown * backup_slowdown
        data.append(
            {
                "request_ts": start + timedelta(hours=hour, minutes=rng.randrange(60)),
                "endpoint": rng.choice(
                    [f"{endpoint}/{hour}", f"{endpoint.upper()}/7/?q=1"]
                ),
                "status_code": (
                    503 if rng.random() < (0.7 if is_down else 0.01) else 200
                ),
                "response_time_ms": 30_000 if is_timeout else round(latency_ms),
            }
        )
    anomalies = find_anomalies(table(spark, schemas.SERVER_LOGS, data))
    assert_same_rows(
        anomalies.select("endpoint", "period_start", "period_end", "kind"),
        [
            (
                "/pay/{id}",
                start + timedelta(hours=100),
                start + timedelta(hours=104),
                "outage",
            ),
            (
                "/item/{id}",
                start + timedelta(hours=300),
                start + timedelta(hours=302),
                "overload",
            ),
        ],
    )


def test_low_traffic_routes_have_under_one_false_positive_per_10k_hours(spark):
    rng = random.Random(3)
    start = datetime(2024, 9, 1)
    routes = 60
    hours = 21 * 24
    data = [
        {
            "request_ts": start + timedelta(hours=hour),
            "endpoint": f"/quiet-{chr(0x4E00 + route)}",
            "status_code": 503 if rng.random() < 0.01 else 200,
            "response_time_ms": round(
                rng.lognormvariate(10 if rng.random() < 0.002 else 5, 0.4)
            ),
        }
        for route, hour in itertools.product(range(routes), range(hours))
        for _ in range(rng.randrange(7))
    ]
    assert (
        find_anomalies(table(spark, schemas.SERVER_LOGS, data)).count()
        < routes * hours / 10_000
    )


def test_loan_model_learns_numeric_feature_ranges(spark):
    data = [
        {
            "client_id": n,
            "cons_price_idx": 300.0 + n,
            "campaign_outcome": ["no", "yes"][n > 60],
        }
        for n in range(100)
    ]
    examples = bank_model.with_labels(table(spark, schemas.BANK_MARKETING, data))
    assert (
        area_under_roc(
            bank_model.score(bank_model.train(examples), examples).toPandas()
        )
        > 0.99
    )


def test_groups_near_duplicate_titles_but_not_distinct_books(spark):
    # The misspellings are intentional test data.
    long_title = "A very long road " * 10_000
    title_groups = [
        [
            "The Salt Road",
            "THE SALT ROAD ",
            "The Salt Road.",
            "The Sält Road (Unabridged)",
        ],
        ["Winter Harbour", "Winter Harbor", "Wintre Harbor"],
        ["Iron Gate, Book 1", "Iron Gate: Book 1"],
        ["Ember", "Embre", "Emmber - unabridged"],
        ["The Long Winter Part II", "the long wintre part ii"],
        [long_title + "to the sea", long_title + "to the see"],
    ]
    non_matches = [
        "Iron Gate, Book 2",
        "Cat",
        "Cot",
        "Twin",
        "Twin",
        long_title + "uphill",
        "?",
        None,
    ]
    non_matches += [
        f"The Long Winter Part {number}" for number in ("III", "IV", "V", "X")
    ]
    non_matches += ["Learn Spanish Level A", "Learn Spanish Level B"]
    data = [
        (title, "N", "1 hr")
        for title in [*itertools.chain(*title_groups), *non_matches]
    ]
    data += [
        ("The Salt Road!", "Another narrator", "1 hr"),
        ("The Salt Road?", "N", "2 hrs"),
    ]
    listings = [
        (n, title, None, *recording) for n, (title, *recording) in enumerate(data)
    ]

    duplicates_df = find_near_duplicates(table(spark, schemas.AUDIOBOOKS, listings))
    expected = [
        (titles[0], title, len(titles)) for titles in title_groups for title in titles
    ]
    assert_same_rows(
        duplicates_df.select("canonical_title", "title", "n_listings"), expected
    )


def test_near_duplicate_groups_match_brute_force_comparison(spark):
    rng = random.Random(9)
    titles = sorted(
        {"".join(rng.choices("ab🎧", k=rng.randint(10, 12))) for _ in range(900)}
    )
    deletion_variants = [
        {t[:i] + t[i + 1 :] for i in range(len(t) + 1)} for t in titles
    ]
    group_ids = list(range(len(titles)))
    for a, b in itertools.combinations(range(len(titles)), 2):
        if deletion_variants[a] & deletion_variants[b]:
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    expected = [
        (n, group_id)
        for n, group_id in enumerate(group_ids)
        if group_ids.count(group_id) > 1
    ]

    duplicates_df = find_near_duplicates(
        table(spark, schemas.AUDIOBOOKS, enumerate([*titles, None, ""]))
    )
    assert 50 < len(expected) < 350
    assert_same_rows(duplicates_df.select("row_id", "group_id"), expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_samples_listings_from_each_population(spark, request, folder):
    listings = load_table(spark, request.getfixturevalue(folder), schemas.AUDIOBOOKS)
    all_rows = set(rows(listings.select("row_id", "stars", "duration")))
    populations = {
        "all": all_rows,
        "rated": {row for row in all_rows if row[1] != "Not rated yet"},
        "minutes": {row for row in all_rows if "min" in (row[2] or "")},
    }
    samples = rows(audiobooks.sample_listings(listings))
    for name, population in populations.items():
        sample, size = sorted(row[1:] for row in samples if row[0] == name), min(
            10, len(population)
        )
        assert [row[:2] for row in sample] == [
            (n + 1, len(population)) for n in range(size)
        ]
        assert len({row[2:] for row in sample} & population) == size

"""Validate models against brute-force results and holdout data. Error messages are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.functions.messages import TRUNCATED_MESSAGE_TEXT
from daybook.operators.calendar_effects import fit_multiplicative
from daybook.operators.clustering import with_cluster_id
from daybook.plans import patterns
from daybook.sources.tables import ETL_LOG, ETL_LOG_HISTORY, HOLIDAY, STAGE_RECORD
from tests.support import to_multiset, land_rows

DAYS = pd.date_range(patterns.FIRST_DAY, patterns.LAST_DAY)
IS_HOLIDAY = (DAYS.day == 4) & DAYS.month.isin([1, 7])
IS_OUTAGE = (DAYS >= "2022-08-09") & (DAYS <= "2022-08-10")


def generate_daily_volumes():
    baseline = (20 + np.arange(len(DAYS)) / 200) * (1 + DAYS.month / 30)
    expected = (
        baseline * np.where(DAYS.weekday < 5, 1, 0.3) * np.where(IS_HOLIDAY, 0.2, 1)
    )
    return np.random.default_rng(0).poisson(np.where(IS_OUTAGE, 0, expected))


def land_volumes(source_dir, volumes):
    holidays = (DAYS[IS_HOLIDAY] + timedelta(hours=8)).repeat(2)
    land_rows(source_dir, HOLIDAY, [{"observed_date": day} for day in holidays])
    timestamps = [None, datetime(1961, 1, 1), *DAYS.repeat(volumes).to_pydatetime()]
    return land_rows(
        source_dir,
        STAGE_RECORD,
        [{"opened_utc": opened_at} for opened_at in timestamps],
    )


def assert_margins_agree(result):
    dates = pd.DatetimeIndex(result.full_date)
    assert list(dates) == list(DAYS)
    for factor in dates.year, dates.month, dates.weekday, result.is_holiday:
        totals = result.groupby(factor)[["row_count", "expected_rows"]].sum()
        np.testing.assert_allclose(totals.expected_rows, totals.row_count, rtol=1e-8)


def test_calendar_effects_match_iterative_proportional_fitting(spark, tmp_path):
    volumes = generate_daily_volumes()
    result = patterns.calendar_adjusted_volume(spark, land_volumes(tmp_path, volumes))
    result = result.orderBy("full_date").toPandas()
    fitted = pd.DataFrame({"real": volumes, "expected": 1.0})
    for factor in [DAYS.year, DAYS.month, DAYS.weekday, IS_HOLIDAY] * 20:
        totals = fitted.groupby(factor).transform("sum")
        fitted["expected"] *= totals.real / totals.expected
    assert_margins_agree(result)
    np.testing.assert_allclose(result.expected_rows, fitted.expected, rtol=1e-7)
    np.testing.assert_allclose(
        result.volume_ratio, volumes / fitted.expected, rtol=1e-7
    )


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir", "empty_dir"])
def test_calendar_effects_preserve_marginal_totals_on_sparse_data(
    spark, request, source
):
    result = patterns.calendar_adjusted_volume(spark, request.getfixturevalue(source))
    result = result.orderBy("full_date").toPandas()
    assert_margins_agree(result)
    assert list(result.volume_ratio.isna()) == list(result.expected_rows == 0)


@pytest.mark.parametrize("busy_days", [3, 5, 30])
def test_calendar_effects_preserve_small_totals_with_extreme_outlier(spark, busy_days):
    rng = np.random.default_rng(busy_days)
    volumes = np.zeros(len(DAYS), dtype=np.int64)
    volumes[rng.choice(len(DAYS), busy_days)] = 1
    volumes[rng.choice(len(DAYS))] = 10**11
    daily_df = pd.DataFrame(
        {"full_date": DAYS.date, "is_holiday": IS_HOLIDAY, "row_count": volumes}
    )
    daily_df = spark.createDataFrame(daily_df)
    date_col = F.col("full_date")
    factors = [
        F.year(date_col),
        F.month(date_col),
        F.dayofweek(date_col),
        F.col("is_holiday"),
    ]
    expected = fit_multiplicative(daily_df, "row_count", factors)
    assert_margins_agree(daily_df.withColumn("expected_rows", expected).toPandas())


def test_forecast_is_accurate_on_holdout_year_without_leakage(spark, tmp_path):
    def run_forecast(name, volumes):
        result = patterns.daily_volume_forecast(
            spark, land_volumes(tmp_path / name, volumes)
        )
        return result.orderBy("full_date").toPandas()

    volumes = generate_daily_volumes()
    is_holdout = DAYS > str(patterns.LAST_TRAINING_DAY)
    result = run_forecast("real", volumes)
    features = [
        np.arange(len(DAYS)),
        np.eye(7)[DAYS.weekday],
        np.eye(13)[DAYS.month],
        IS_HOLIDAY,
    ]
    design = np.column_stack(features)
    least_squares = (
        design[is_holdout]
        @ np.linalg.lstsq(design[~is_holdout], volumes[~is_holdout])[0]
    )

    def mean_absolute_error(predicted):
        return np.abs(predicted - volumes[is_holdout]).mean()

    assert list(result.actual_rows) == list(volumes[is_holdout])
    assert mean_absolute_error(result.predicted_rows) <= 1.001 * mean_absolute_error(
        least_squares.clip(0)
    )
    assert mean_absolute_error(result.predicted_rows) < 0.5 * mean_absolute_error(
        volumes[~is_holdout].mean()
    )
    masked_result = run_forecast("blind", np.where(is_holdout, 0, volumes))
    assert list(masked_result.predicted_rows) == list(result.predicted_rows)


@pytest.mark.parametrize("source", ["odd_dir", "empty_dir"])
def test_forecast_is_finite_and_non_negative_on_sparse_data(spark, request, source):
    result = patterns.daily_volume_forecast(
        spark, request.getfixturevalue(source)
    ).toPandas()
    assert len(result) == 365
    assert result.predicted_rows.between(0, 1000).all()


def test_load_profile_clusters_match_brute_force_optimum(spark, tmp_path, configure):
    rng = Random(0)
    hours_by_system = {
        system_id: [
            round(rng.gauss(peak, 2)) % 24 for _ in range(rng.randrange(30, 200))
        ]
        for system_id, peak in enumerate([2, 3, 5, 9, 11, 12, 18, 21])
    }
    events = [
        (system_id, hour, "Central")
        for system_id, hours in hours_by_system.items()
        for hour in hours
    ]
    events += [(8, 1, "Central")] * 29 + [
        (8, 1, "central"),
        *[(None, 1, "Central")] * 40,
    ]
    rows = [
        {
            "source_system_id": system_id,
            "timezone_name": zone,
            "opened_utc": datetime(2024, 7, 1, 5) + timedelta(hours=hour),
        }
        for system_id, hour, zone in events
    ]
    source_dir = land_rows(tmp_path, STAGE_RECORD, rows)
    result = patterns.source_load_profiles(spark, source_dir)
    actual = result.orderBy("source_system_id").toPandas()
    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_system.values()
        ]
    )

    def compute_inertia(labels):
        clusters = (profiles[np.equal(labels, label)] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert list(actual.row_count) == [len(hours) for hours in hours_by_system.values()]
    assert list(actual.peak_hour) == list(profiles.argmax(axis=1))
    min_inertia = min(
        map(compute_inertia, product(range(3), repeat=len(hours_by_system)))
    )
    assert compute_inertia(list(actual.profile_group)) == pytest.approx(min_inertia)
    configure("spark.sql.adaptive.enabled", "false")
    assert to_multiset(patterns.source_load_profiles(spark, source_dir)) == to_multiset(
        result
    )


def test_small_cluster_is_detected_regardless_of_partitioning(spark, configure):
    rng = np.random.default_rng(0)
    peaks = np.repeat([3, 5, 0], [4000, 2000, 4])
    shares = np.eye(6)[peaks] + rng.normal(0, 0.004, (len(peaks), 6))
    scaled_shares = np.rint(shares * patterns.SHARE_PARTS).astype(np.int64)
    points_df = spark.createDataFrame(
        pa.table({"id": range(len(peaks)), "shares": list(scaled_shares)})
    )
    labels_by_run = []
    for num_partitions in 2, 7:
        configure("spark.sql.shuffle.partitions", str(num_partitions))
        clustered_df = with_cluster_id(
            points_df.repartition(num_partitions), "id", "shares", 3, "group"
        )
        labels_by_run.append(
            [row.group for row in clustered_df.orderBy("id").select("group").collect()]
        )
    assert labels_by_run[0] == labels_by_run[1]
    assert len(set(zip(peaks, labels_by_run[0]))) == len(set(labels_by_run[0])) == 3


def test_clustering_handles_fewer_distinct_profiles_than_clusters(
    spark, tmp_path, empty_dir
):
    event = {"timezone_name": "Eastern", "opened_utc": datetime(2024, 1, 1, 12)}
    rows = [{"source_system_id": system_id, **event} for system_id in (1, 2)] * 30
    result = patterns.source_load_profiles(
        spark, land_rows(tmp_path, STAGE_RECORD, rows)
    )
    assert sorted(result.collect()) == [(1, 30, 7, 0), (2, 30, 7, 0)]
    assert patterns.source_load_profiles(spark, empty_dir).collect() == []


def test_templates_are_recovered_from_generated_messages(spark, tmp_path):
    rng = Random(0)
    placeholder_values = {
        "table": ["orders"] * 9 + ["sites", "parts", "leads", "routes", "stage.visits"],
        "column": ["price", "status", "owner", "größe", "col_7"],
        "value": ["17", "-3.5", "'a b'", "2024-02-30", "0x1F"],
    }
    formats = [
        "Value {value} in column {column} of {table} is no number",
        "Column {column} of {table} needs a value",
        "Key {value} is taken in {table}",
        "Key {value} is missing in {table}",
        "The source gave no answer",
        "Timeout",
    ]
    header = "ErrorNumber - 5 ; ErrorState - 1 ; ErrorProcedure - p ; ErrorLine -2 ; ErrorMessage - "
    sampled_formats = rng.choices(formats, k=3000)
    texts = [
        fmt.format(**{k: rng.choice(v) for k, v in placeholder_values.items()})
        for fmt in sampled_formats
    ]
    texts += [
        "Key 1 is taken in sites\nFrom " + "a.b " * 900,
        "Again: Key 2 is taken in leads",
    ]
    sampled_formats += [formats[2]] * 2
    messages = [rng.choice([header, ""]) + text for text in texts] + [None, header]
    entries = [
        {
            "log_id": i,
            "message": text,
            "log_created_date": date(2024, 1, 1),
            "log_created_time": i,
        }
        for i, text in enumerate(messages)
    ]
    land_rows(tmp_path, ETL_LOG, entries[2000:])
    source_dir = land_rows(tmp_path, ETL_LOG_HISTORY, entries[:2500] + entries[:100])

    result = patterns.error_template_mining(spark, source_dir).collect()
    templates = [
        fmt.format(**dict.fromkeys(placeholder_values, "<*>"))
        for fmt in sampled_formats
    ]
    assert {row.template: row.entry_count for row in result} == Counter(templates)
    assert all(templates[row.example_log_id] == row.template for row in result)


def get_template_counts(spark, source_dir, message_counts):
    land_rows(source_dir, ETL_LOG, [])
    entries = [
        {"log_id": i, "message": text}
        for i, text in enumerate(Counter(message_counts).elements())
    ]
    result = patterns.error_template_mining(
        spark, land_rows(source_dir, ETL_LOG_HISTORY, entries)
    )
    return dict(result.select("template", "entry_count").collect())


def test_frequent_column_name_does_not_split_template(spark, tmp_path):
    counts = {
        f"Column {name} of orders is full": 1
        for name in ("price", "owner", "size", "note")
    }
    counts |= {
        f"Column size of {name} is full": 1 for name in ("parts", "leads", "routes")
    }
    counts["Column size of sites is full"] = 500
    assert get_template_counts(spark, tmp_path, counts) == {
        "Column <*> of <*> is full": 507
    }


def test_templates_from_short_messages_match_longer_variants(spark, tmp_path):
    counts = {f"Missing {name}": 5 for name in ("orders", "sites", "parts", "leads")}
    single_words = {"Timeout": 10, "Aborted": 1, "Deadlock": 1, "Overflow": 1}
    longer_variants = {"Missing routes since Monday": 1, "Again: Timeout": 1}
    assert get_template_counts(
        spark, tmp_path, counts | single_words | longer_variants
    ) == {
        **single_words,
        "Timeout": 11,
        "Missing <*>": 21,
    }


def test_token_masking_depends_on_context(spark, tmp_path):
    table_errors = {
        f"Cannot read table {name}": 20 for name in ("reset", "sites", "parts", "leads")
    }
    suffixes = "refused", "reset", "throttled", "unauthorized"
    other_errors = {f"The connection was {suffix}": 9 for suffix in suffixes}
    other_errors["Password reset is required"] = 1
    assert get_template_counts(spark, tmp_path, table_errors | other_errors) == {
        "Cannot read table <*>": 80,
        **other_errors,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_template_count_is_stable_across_scale_factors(spark, sample_dir, scale):
    source_dir = str(Path(sample_dir).with_name(scale))
    assert patterns.error_template_mining(spark, source_dir).count() == 16


def test_template_mining_handles_edge_cases_and_empty_input(spark, odd_dir, empty_dir):
    result = patterns.error_template_mining(spark, odd_dir).collect()
    assert {"", "m", "Entered by hand"} <= {row.template for row in result}
    assert patterns.error_template_mining(spark, empty_dir).collect() == []


def test_messages_truncated_at_different_lengths_share_one_template(spark, tmp_path):
    header = "ErrorNumber - 5 ; ErrorState - 1 ; ErrorProcedure - p ; ErrorLine -2 ; ErrorMessage"
    entries = [
        {"log_id": length, "message": header[:length]} for length in range(20, 80)
    ]
    land_rows(tmp_path, ETL_LOG, [])
    result = patterns.error_template_mining(
        spark, land_rows(tmp_path, ETL_LOG_HISTORY, entries)
    )
    assert to_multiset(result.select("template", "entry_count")) == {
        (TRUNCATED_MESSAGE_TEXT, 60): 1
    }

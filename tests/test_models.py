"""Tests for model quality on held-out data, data leakage, and invariance to irrelevant inputs."""

import math
from datetime import date

import numpy as np
import pytest

from tallydock.queries import models
from tests.support import connect_duckdb, data_dir

SAMPLE_SCALE_FACTOR = "sf0.01"


def write_derived_tables(output_dir, **queries):
    """Run each query on the sample tables and write its result to ``output_dir`` as Parquet."""
    with connect_duckdb(data_dir(SAMPLE_SCALE_FACTOR)) as connection:
        for table, query in queries.items():
            connection.sql(query).write_parquet(str(output_dir / f"{table}.parquet"))
    return str(output_dir)


def sample(query):
    with connect_duckdb(data_dir(SAMPLE_SCALE_FACTOR)) as connection:
        return connection.sql(query).df()


def assert_same_values(pandas_df, spark_df, column):
    np.testing.assert_allclose(
        np.sort(pandas_df[column]), np.sort(spark_df.toPandas()[column]), atol=1e-6
    )


def test_forecast_beats_station_mean_baseline_without_data_leakage(spark, tmp_path):
    forecast_pdf = models.station_demand_forecast(
        spark, data_dir(SAMPLE_SCALE_FACTOR)
    ).toPandas()
    counts_pdf = sample(
        """SELECT start_station_id, count(*) FILTER (start_date < '2018-01-15') / 35 AS mean,
                  count(*) FILTER (start_date >= '2018-01-15') AS week
           FROM trips WHERE trip_id IS NOT NULL AND start_station_id IS NOT NULL
                        AND start_date >= '2017-12-11' GROUP BY ALL HAVING mean > 0"""
    )
    joined_pdf = forecast_pdf.merge(counts_pdf, on="start_station_id")
    assert len(forecast_pdf) == len(joined_pdf) == 7 * len(counts_pdf)
    assert forecast_pdf.actual_trips.sum() == counts_pdf.week.sum()
    errors = [
        ((joined_pdf[column] - joined_pdf.actual_trips) ** 2).sum()
        for column in ("forecast_trips", "mean")
    ]
    assert errors[0] < 0.6 * errors[1]

    train_only_dir = write_derived_tables(
        tmp_path, trips="FROM trips WHERE start_date < '2018-01-15'"
    )
    assert_same_values(
        forecast_pdf,
        models.station_demand_forecast(spark, train_only_dir),
        "forecast_trips",
    )


def test_imputation_beats_median_baseline_without_target_leakage(spark, tmp_path):
    imputed_pdf = models.trip_duration_imputation(
        spark, data_dir(SAMPLE_SCALE_FACTOR)
    ).toPandas()
    median, expected_count = sample(
        """SELECT median(duration_sec) FILTER (known), count(*) FILTER (known IS NOT TRUE)
           FROM (SELECT *, start_date < '2018-01-15' AND duration_sec > 0 AS known FROM trips)
           WHERE start_date IS NOT NULL"""
    ).iloc[0]
    assert len(imputed_pdf) == expected_count
    labeled_pdf = imputed_pdf[imputed_pdf.duration_sec > 0]
    predictions = (labeled_pdf.predicted_sec, median)
    errors = [
        np.log(pred / labeled_pdf.duration_sec).abs().mean() for pred in predictions
    ]
    assert errors[0] < 0.7 * errors[1]

    masked_dir = write_derived_tables(
        tmp_path,
        trips="""SELECT * REPLACE (if(start_date < '2018-01-15', duration_sec, 1) AS duration_sec,
                                   start_date AS end_date, start_date AS loaded_at) FROM trips""",
    )
    assert_same_values(
        imputed_pdf, models.trip_duration_imputation(spark, masked_dir), "predicted_sec"
    )


def test_usage_clusters_explain_most_of_the_variance(spark):
    clusters_pdf = models.station_usage_clusters(
        spark, data_dir(SAMPLE_SCALE_FACTOR)
    ).toPandas()
    clusters_pdf = clusters_pdf.set_index("start_station_id").sort_index()
    hourly_counts = sample(
        "SELECT start_station_id, hour(start_date) AS hour FROM trips"
    ).value_counts()
    counts_pdf = (
        hourly_counts.unstack(fill_value=0)
        .loc[lambda pdf: pdf.sum(axis=1) >= 50]
        .sort_index()
    )
    assert clusters_pdf.trip_rows.to_dict() == counts_pdf.sum(axis=1).to_dict()
    assert set(clusters_pdf.usage_type) == {0, 1, 2, 3}
    profiles = counts_pdf.div(clusters_pdf.trip_rows, axis=0)
    residuals = profiles - profiles.groupby(clusters_pdf.usage_type).transform("mean")
    np.testing.assert_allclose(
        clusters_pdf.distance, np.linalg.norm(residuals, axis=1), atol=1e-9
    )
    assert (clusters_pdf.distance**2).sum() < 0.25 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_match_model_is_accurate_and_symmetric_without_label_leakage(spark, tmp_path):
    predictions_pdf = models.duplicate_match_model(
        spark, data_dir(SAMPLE_SCALE_FACTOR)
    ).toPandas()
    holdout_pdf = sample("FROM member_reviews WHERE queued_at >= '2018-01-08'")
    assert sorted(predictions_pdf.review_id) == sorted(holdout_pdf.review_id)
    labeled_pdf = predictions_pdf.merge(holdout_pdf.dropna(), on="review_id")
    assert (labeled_pdf.is_match == labeled_pdf.same_person).mean() > 0.93

    swapped_dir = write_derived_tables(
        tmp_path,
        dw_members="FROM dw_members UNION ALL FROM dw_members",
        member_reviews="""
            SELECT r.* REPLACE (r.right_member_id AS left_member_id,
                                r.left_member_id AS right_member_id,
                                r.same_person = (queued_at < '2018-01-08') AS same_person)
            FROM member_reviews r""",
    )
    assert_same_values(
        predictions_pdf, models.duplicate_match_model(spark, swapped_dir), "match_score"
    )


def test_each_injected_anomaly_ranks_first_on_its_day(spark, tmp_path):
    # Inject synthetic anomalies at the busiest station, one per day.
    anomalous_dir = write_derived_tables(
        tmp_path,
        trips="""
            WITH marked AS (
                SELECT *, if(start_station_id = '42', strftime(start_date, '%m-%d'), '') AS day
                FROM trips
            )
            SELECT * EXCLUDE (day) REPLACE (
                CASE day WHEN '01-03' THEN duration_sec * 5 WHEN '01-04' THEN NULL
                         ELSE duration_sec END AS duration_sec,
                if(day = '01-05', loaded_at + INTERVAL 3 DAY, loaded_at) AS loaded_at)
            FROM (FROM marked WHERE day NOT IN ('01-08', '01-21')
                  UNION ALL FROM marked WHERE day = '01-09')""",
    )
    scores_df = models.load_anomaly_scores(spark, anomalous_dir)
    top_ranked_df = scores_df.where("day_rank = 1 AND start_station_id = '42'")
    signals = dict(top_ranked_df.select("trip_date", "main_signal").collect())
    expected = {
        3: "duration",
        4: "nulls",
        5: "lateness",
        8: "volume",
        9: "repeats",
        21: "volume",
    }
    assert {day: signals.get(date(2018, 1, day)) for day in expected} == expected
    assert scores_df.where("anomaly_score > 5").count() < 0.01 * scores_df.count()


@pytest.mark.parametrize(
    "job, name, highest",
    [
        (models.station_demand_forecast, "forecast_trips", math.inf),
        (models.trip_duration_imputation, "predicted_sec", math.inf),
        (models.station_usage_clusters, "distance", 2),
        (models.duplicate_match_model, "match_score", 1),
        (models.load_anomaly_scores, "anomaly_score", math.inf),
    ],
)
def test_model_outputs_are_finite_on_edge_case_data(
    spark, awkward_dir, job, name, highest
):
    assert all(0 <= row[name] < highest for row in job(spark, awkward_dir).collect())

"""Test model accuracy on held-out data and check for data leakage from the evaluation period."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from editpulse.functions.times import HOUR, timestamp_lit
from editpulse.models import anomalies, bots, clusters, forecast
from editpulse.models.reports import read_report
from editpulse.plans import learning
from editpulse.sources.inputs import read_changes
from tests.helpers import (
    assert_same,
    at,
    make_change,
    events,
    run_sql,
    collect_sorted_tuples,
)

SPLIT = learning.DEFAULT_SPLIT


def test_bot_scores_rank_unseen_bots_above_humans(spark, data_dir, tmp_path):
    scored = learning.bot_classifier(spark, data_dir, str(tmp_path))
    holdout_df = read_changes(spark, data_dir).filter(
        F.col("event_time") >= timestamp_lit(SPLIT)
    )
    assert_same(scored.drop("bot_score"), holdout_df.select("seq", "bot"))

    rows = collect_sorted_tuples(scored, "bot", "bot_score")
    assert all(0 <= score <= 1 for _, score in rows)
    bot_scores, human_scores = (
        [s for flag, s in rows if flag is label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(bot_scores, human_scores)).mean() + 1) / 2
    assert auc >= 0.9
    assert read_report(spark, str(tmp_path))["auc"] == pytest.approx(auc, abs=0.005)

    flipped_labels_df = holdout_df.withColumns(
        {"bot": ~F.col("bot"), "is_bot": ~F.col("is_bot")}
    )
    assert_same(
        bots.score(flipped_labels_df, str(tmp_path)).select("seq", "bot_score"),
        scored.drop("bot"),
    )


@pytest.mark.parametrize("flag", [None, False])
def test_bot_classifier_handles_missing_training_classes(spark, tmp_path, flag):
    changes = [make_change(0, bot=flag), make_change(60, None, None, change_type=None)]
    scored = bots.train_and_score(events(spark, changes), str(tmp_path), at(60))
    ((seq, bot, score),) = collect_sorted_tuples(scored)
    assert (seq, bot) == (2, None) and 0 < score < 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_trailing_mean(spark, data_root, tmp_path, scale):
    input_dir = str(data_root / scale)
    forecasts = learning.site_rate_forecast(spark, input_dir, str(tmp_path))
    expected = run_sql(
        input_dir,
        f"""WITH counts AS (
            SELECT coalesce(server_name, 'unknown') AS site,
                time_bucket(INTERVAL 5 MINUTE, event_time) AS start, count(*) AS n
            FROM wiki_changes GROUP BY ALL),
        grid AS (
            SELECT site, '{SPLIT}'::TIMESTAMPTZ + to_minutes(5 * unnest(range(36))) AS window_start
            FROM (SELECT DISTINCT site FROM counts WHERE start < '{SPLIT}'))
        SELECT site, window_start, sum(if(start = window_start, n, 0))::BIGINT AS edits,
            sum(if(start < window_start AND start >= window_start - INTERVAL 25 MINUTE, n, 0)) / 5
                AS trailing_mean
        FROM grid JOIN counts USING (site) GROUP BY ALL""",
    )
    assert_same(forecasts.drop("forecast"), expected)

    edits, baseline, predicted = np.array(
        collect_sorted_tuples(forecasts, "edits", "trailing_mean", "forecast")
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    forecast_sse = ((predicted - edits) ** 2).sum()
    baseline_sse = ((baseline - edits) ** 2).sum()
    assert forecast_sse < 0.9 * baseline_sse
    report = read_report(spark, str(tmp_path))
    assert report["forecast_squared_error"] == pytest.approx(forecast_sse)
    assert report["trailing_mean_squared_error"] == pytest.approx(baseline_sse)


def test_forecast_has_no_leakage_from_current_or_future_windows(
    spark, data_dir, tmp_path
):
    changes = read_changes(spark, data_dir)
    cutoff = timestamp_lit(SPLIT + HOUR)
    with_future, without_future = (
        forecast.train_and_forecast(df, str(tmp_path / name), SPLIT, 36)
        .filter(F.col("window_start") <= cutoff)
        .select("site", "window_start", F.round("forecast", 6))
        for name, df in [
            ("all", changes),
            ("past", changes.filter(F.col("event_time") < cutoff)),
        ]
    )
    assert_same(with_future, without_future)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clustering_finds_five_compact_clusters_and_saves_centroids(
    spark, data_root, tmp_path, scale
):
    clustered = learning.site_profile_clusters(
        spark, str(data_root / scale), str(tmp_path)
    )
    matrix = np.array(
        collect_sorted_tuples(clustered, *clusters.PROFILE_FEATURES, "cluster_no")
    )
    points = matrix[:, :-1]
    labels = matrix[:, -1].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * len(points) * points.var(
        axis=0
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    saved_centroids = np.array(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/centres"))
    )
    assert saved_centroids[:, 1:] == pytest.approx(centroids)


def test_fewer_distinct_profiles_than_k_yields_one_cluster_per_profile(spark, tmp_path):
    sites = {
        "a": (20, True),
        "b": (30, True),
        "c": (20, None),
        "too small": (19, False),
    }
    changes = [
        make_change(0, site, bot=bot)
        for site, (n, bot) in sites.items()
        for _ in range(n)
    ]
    clustered = clusters.cluster_sites(events(spark, changes), str(tmp_path))
    assert collect_sorted_tuples(clustered, "site", "cluster_no") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]


def test_anomaly_detection_uses_per_site_baselines_and_reports_main_cause(
    spark, tmp_path
):
    def make_minute_changes(
        minute, site, edit_count, user_count, bot_edits=0, size=100
    ):
        return [
            make_change(
                60 * minute, site, f"user{n % user_count}", size, bot=n < bot_edits
            )
            for n in range(edit_count)
        ]

    changes = make_minute_changes(0, None, 1, 1)
    for minute in range(40):
        changes += make_minute_changes(minute, "small", 38 + minute % 5, 20)
        changes += make_minute_changes(minute, "automated", 200, 2, bot_edits=200)
    changes += make_minute_changes(40, "small", 200, 20) + make_minute_changes(
        41, "small", 40, 1
    )
    changes += make_minute_changes(
        42, "small", 40, 20, bot_edits=40
    ) + make_minute_changes(43, "small", 40, 20, size=90_000)
    scored = anomalies.train_and_score(events(spark, changes), str(tmp_path))
    assert collect_sorted_tuples(
        scored.filter("is_anomaly"), "site", "window_start", "main_cause"
    ) == [
        ("small", at(60 * minute), cause)
        for minute, cause in enumerate(
            ["volume", "users", "bot_share", "edit_size"], 40
        )
    ]
    assert scored.filter("anomaly_score IS NULL OR isnan(anomaly_score)").count() == 0


def test_forecast_features_include_all_rows_before_split(spark):
    changes = [make_change(-86400 * day) for day in range(1, 31)] + [
        make_change(-1, site="new")
    ]
    windows_by_site = forecast.build_window_features(
        events(spark, changes), at(0), horizon=1
    ).groupBy("site")
    assert collect_sorted_tuples(windows_by_site.agg(F.sum("edits"), F.count("*"))) == [
        ("en", 30, 8641),
        ("new", 1, 6),
    ]

"""Anomaly scoring of per-minute site activity against each site's learned baseline.

The spike rule only considers volume. This model also covers unique users, bot share and edit size.
It uses medians and quartiles, so it is robust to outliers in the training data.
"""

from pyspark.sql import DataFrame

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import MINUTE, floor_time
from editpulse.sources.scratch import materialize

# SQL for each feature: its value on a scale with roughly constant variance, and its sampling
# variance, which accounts for noise in minutes with few events.
FEATURES = {
    "volume": ("ln(edits)", "1 / exp(usual_volume)"),
    "users": ("ln(unique_users)", "1 / exp(usual_users)"),
    "bot_share": ("bot_share", "0.25 / edits"),
    "edit_size": ("log1p(avg_edit_size)", "4 / edits"),
}
ANOMALY_THRESHOLD = 4.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def build_minute_features(events: DataFrame) -> DataFrame:
    """Aggregate events into model features, with one row per site and non-empty minute."""
    return events.groupBy(
        "site", floor_time("event_time", MINUTE).alias("window_start")
    ).agg(
        *build_aggregates(
            edits="count(*)",
            unique_users="count(DISTINCT editor)",
            bot_share="count_if(is_bot) / count(*)",
            avg_edit_size="avg(edit_size)",
        )
    )


def train(features_df: DataFrame, model_dir: str) -> None:
    """Save the per-site median and normalized IQR of every feature under ``model_dir``."""
    stats = {}
    for name, (value, _) in FEATURES.items():
        quartiles = f"percentile_approx({value}, array(0.25, 0.5, 0.75))"
        stats[f"usual_{name}"] = f"{quartiles}[1]"
        stats[f"spread_{name}"] = f"({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}"
    features_df.groupBy("site").agg(*build_aggregates(**stats)).write.parquet(
        f"{model_dir}/habits"
    )


def score(
    features_df: DataFrame, model_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score``, ``main_cause`` and ``is_anomaly`` (null for sites with no baseline).

    The score is the Euclidean norm of the features' robust z-scores against the site's baseline.
    """
    baselines = features_df.sparkSession.read.parquet(f"{model_dir}/habits")
    squared_z_scores = [
        f"pow({value} - usual_{name}, 2) / (pow(spread_{name}, 2) + {sampling_var}) AS off_{name}"
        for name, (value, sampling_var) in FEATURES.items()
    ]
    distance = f"sqrt({' + '.join(f'off_{name}' for name in FEATURES)})"
    causes = ", ".join(
        f"named_struct('off', off_{name}, 'name', '{name}')" for name in FEATURES
    )
    return (
        features_df.join(baselines, "site", "left")
        .selectExpr(*features_df.columns, *squared_z_scores)
        .selectExpr(
            *features_df.columns,
            f"{distance} AS anomaly_score",
            f"if({distance} IS NULL, NULL, greatest({causes}).name) AS main_cause",
            f"{distance} > {threshold} AS is_anomaly",
        )
    )


def train_and_score(events: DataFrame, model_dir: str) -> DataFrame:
    """Fit per-site baselines on the events, then score each minute of the same events."""
    features_df = materialize(build_minute_features(events))
    train(features_df, model_dir)
    return score(features_df, model_dir)

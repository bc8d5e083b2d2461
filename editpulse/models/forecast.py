"""One-step-ahead forecasting of each site's edit count per window.

Every burst distorts the trailing mean for five windows. This linear regression uses recent counts
with bursts capped, longer-term averages, and the edit rate at the end of the previous window, with
coefficients fitted across all sites. An ongoing burst is square-root transformed, because bursts
are short and extrapolating a large one overshoots.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import (
    MINUTE,
    timestamp_lit,
    duration_to_micros,
    to_epoch_micros,
)
from editpulse.models.reports import write_report
from editpulse.sources.scratch import materialize

WINDOW = 5 * MINUTE
TRAILING_WINDOWS = 5

_FEATURES = (
    "uncapped_level",
    "level",
    "last_hour",
    "recent",
    "last",
    "closing",
    "closing_burst",
)
_LEVEL_WINDOWS = 72
_STEPS_PER_ARRAY = 2016
_SITE_WINDOW_SPEC = "PARTITION BY site ORDER BY step"


def build_window_features(
    events: DataFrame, split_time: datetime, horizon: int
) -> DataFrame:
    """Build per-window counts and features for the sites seen before ``split_time``.

    ``step`` is the window index relative to ``split_time``. Windows, including empty ones, run
    from each site's first event to ``horizon`` windows after ``split_time``. Features use earlier
    windows only.
    """
    window_micros = duration_to_micros(WINDOW)
    offset = f"(unix_micros(event_time) - {to_epoch_micros(split_time)}L)"
    in_last_fifth = f"pmod({offset}, {window_micros}) >= {window_micros * 4 // 5}"
    counts = materialize(
        events.filter(
            F.col("event_time") < timestamp_lit(split_time + horizon * WINDOW)
        )
        .groupBy(
            "site",
            F.expr(
                f"({offset} - pmod({offset}, {window_micros})) div {window_micros} AS step"
            ),
        )
        .agg(
            *build_aggregates(
                edits="count(*)", end_rate=f"5 * count_if({in_last_fifth})"
            )
        )
    )
    first_step_sql = f"least(min(step), {-TRAILING_WINDOWS})"
    global_first_step = counts.selectExpr(first_step_sql).first()[0]
    # Explode the steps in chunks so that a long history never becomes one huge array.
    window_grid = (
        counts.filter("step < 0")
        .groupBy("site")
        .agg(*build_aggregates(first=first_step_sql))
        .selectExpr(
            "site", f"explode(sequence(first, {horizon - 1}, {_STEPS_PER_ARRAY})) AS at"
        )
        .selectExpr(
            "site",
            f"explode(sequence(at, least(at + {_STEPS_PER_ARRAY}, {horizon}) - 1)) AS step",
        )
        .selectExpr("*", f"step - ({global_first_step}) AS elapsed")
    )
    lags = ", ".join(
        f"lag(edits, {n}, 0) OVER ({_SITE_WINDOW_SPEC})" for n in (1, 2, 3)
    )
    baseline = f"greatest(sort_array(array({lags}))[1], {_trailing_mean_sql('edits', _LEVEL_WINDOWS)})"
    return (
        window_grid.join(counts, ["site", "step"], "left")
        .fillna(0, ["edits", "end_rate"])
        .selectExpr("*", f"2 * {baseline} + 5 AS cap")
        .selectExpr(
            "*", "least(edits, cap) AS calm", "least(end_rate, cap) AS calm_end"
        )
        .selectExpr(
            "site",
            "step",
            f"timestamp_micros({to_epoch_micros(split_time)}L + step * {window_micros}) AS window_start",
            "edits",
            f"{_trailing_mean_sql('edits', TRAILING_WINDOWS)} AS trailing_mean",
            f"{_trailing_mean_sql('edits', _LEVEL_WINDOWS)} AS uncapped_level",
            f"{_trailing_mean_sql('calm', _LEVEL_WINDOWS)} AS level",
            f"{_trailing_mean_sql('calm', 12)} AS last_hour",
            f"{_trailing_mean_sql('calm', 3)} AS recent",
            f"{_trailing_mean_sql('calm', 1)} AS last",
            f"{_trailing_mean_sql('calm_end', 1)} AS closing",
            f"{_trailing_mean_sql('sqrt(end_rate - calm_end)', 1)} AS closing_burst",
        )
    )


def train(window_features: DataFrame, model_dir: str) -> None:
    """Fit the model in one pass and save it under ``model_dir``."""
    # Synthetic constant-rate rows act as a weak prior that keeps the fit defined on little data.
    prior_features = [
        f"{'0D' if name == 'closing_burst' else 'edits'} AS {name}"
        for name in _FEATURES
    ]
    prior = (
        window_features.sparkSession.sql("VALUES 0D, 1D")
        .toDF("edits")
        .selectExpr("*", *prior_features)
    )
    training_data = window_features.select("edits", *_FEATURES).unionByName(prior)
    # The variance of a count grows with its level, so busy sites get less weight per window.
    weighted_data = _with_features(training_data).selectExpr(
        "*", "1 / (1 + level) AS weight"
    )
    estimator = LinearRegression(
        labelCol="edits",
        weightCol="weight",
        solver="normal",
        fitIntercept=False,
        regParam=0.001,
    )
    estimator.fit(weighted_data).save(f"{model_dir}/model")


def predict(window_features: DataFrame, model_dir: str) -> DataFrame:
    """Return each window's edit count, trailing mean and ``forecast`` from the saved model."""
    model = LinearRegressionModel.load(f"{model_dir}/model")
    return model.transform(_with_features(window_features)).selectExpr(
        "site",
        "window_start",
        "edits",
        "trailing_mean",
        "greatest(prediction, 0) AS forecast",
    )


def train_and_forecast(
    events: DataFrame, model_dir: str, split_time: datetime, horizon: int
) -> DataFrame:
    """Train on windows before ``split_time`` and forecast each later window one step ahead.

    Also reports the squared errors of the model and of the trailing mean baseline.
    """
    window_features = materialize(build_window_features(events, split_time, horizon))
    train(window_features.filter("step < 0 AND level > 0"), model_dir)
    forecasts = predict(window_features.filter("step >= 0"), model_dir)
    error_metrics = forecasts.selectExpr(
        "count(*) AS windows",
        "sum(pow(forecast - edits, 2)) AS forecast_squared_error",
        "sum(pow(trailing_mean - edits, 2)) AS trailing_mean_squared_error",
    )
    write_report(events.sparkSession, model_dir, error_metrics.first().asDict())
    return forecasts


def _trailing_mean_sql(value_sql: str, num_windows: int) -> str:
    """Build SQL for the mean of ``value_sql`` over the previous ``num_windows`` windows.

    Windows before a site's first event count as zero, back to the start of the archive.
    """
    frame = f"ROWS BETWEEN {num_windows} PRECEDING AND 1 PRECEDING"
    trailing_sum = f"sum({value_sql}) OVER ({_SITE_WINDOW_SPEC} {frame})"
    return f"coalesce(try_divide({trailing_sum}, least(elapsed, {num_windows})), 0)"


def _with_features(window_features: DataFrame) -> DataFrame:
    return window_features.withColumn("features", array_to_vector(F.array(*_FEATURES)))

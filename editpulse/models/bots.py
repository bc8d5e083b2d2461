"""A classifier that distinguishes automated edits from human ones.

It is a logistic regression on hashed tokens of the user, comment and change type, so model size is
independent of the number of users and words. The ``bot`` label is never used as a feature.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import timestamp_lit
from editpulse.models.reports import write_report
from editpulse.session import cached
from editpulse.sources.scratch import materialize

_NUM_FEATURES = 1 << 15
_SCORE_BINS = 10_000

# Capitalized words in the editor name and all words in the comment are used as unprefixed tokens.
_TOKENS_SQL = r"""concat(
    array(
        concat('user ', editor),
        concat('site ', site),
        concat('type ', coalesce(change_type, '')),
        concat('size ', ceil(log2(edit_size + 1)))),
    regexp_extract_all(editor, r'\p{Lu}\p{Ll}+', 0),
    split(coalesce(edit_comment, ''), ' '))"""


def train(events: DataFrame, model_dir: str, max_iter: int = 15) -> None:
    """Fit the classifier on the labelled events and save it under ``model_dir``."""
    spark = events.sparkSession
    labelled = events.filter("bot IS NOT NULL")
    # One blank example per class acts as a weak prior and keeps the fit well-defined on any input.
    prior = spark.sql("SELECT array('') AS tokens, explode(array(0D, 1D)) AS label")
    train_df = _with_features(
        labelled.selectExpr(f"{_TOKENS_SQL} AS tokens", "double(bot) AS label").union(
            prior
        )
    ).select("features", "label")
    with cached(train_df):
        # This L2 penalty is a standard normal prior per token, to avoid overfitting rare tokens.
        estimator = LogisticRegression(
            maxIter=max_iter, regParam=1 / train_df.count(), standardization=False
        )
        estimator.fit(train_df).save(f"{model_dir}/model")


def score(events: DataFrame, model_dir: str) -> DataFrame:
    """Add ``bot_score``, the saved model's probability that an event is flagged as a bot edit."""
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    predicted = model.transform(
        _with_features(events.selectExpr("*", f"{_TOKENS_SQL} AS tokens"))
    )
    return predicted.select(
        *events.columns, vector_to_array("probability")[1].alias("bot_score")
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Compute class counts, ROC AUC and Brier score over the scored events that have a label."""
    histogram = (
        scored.filter("bot IS NOT NULL")
        .groupBy(F.floor(F.col("bot_score") * _SCORE_BINS).alias("bin"))
        .agg(
            *build_aggregates(
                bots="count_if(bot)",
                humans="count_if(NOT bot)",
                error="sum(pow(bot_score - double(bot), 2))",
            )
        )
        .collect()
    )
    bots = humans = concordant_pairs = sq_error = 0
    for row in sorted(histogram):
        concordant_pairs += row.bots * (humans + row.humans / 2)
        bots = bots + row.bots
        humans = humans + row.humans
        sq_error = sq_error + row.error
    return {
        "bots": bots,
        "humans": humans,
        "auc": concordant_pairs / (bots * humans) if bots and humans else None,
        "brier_score": sq_error / (bots + humans) if histogram else None,
    }


def train_and_score(
    events: DataFrame, model_dir: str, split_time: datetime
) -> DataFrame:
    """Train on events before ``split_time``, score the rest, and write their evaluation report."""
    is_train = F.col("event_time") < timestamp_lit(split_time)
    train(events.filter(is_train), model_dir)
    scored = materialize(
        score(events.filter(~is_train), model_dir).select("seq", "bot", "bot_score")
    )
    write_report(events.sparkSession, model_dir, evaluate(scored))
    return scored


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)

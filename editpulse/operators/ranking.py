"""Top-N rows per group.

Spark turns a filter on ``row_number`` into a limit that it applies before the shuffle, so each
task shuffles at most ``n`` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.measures import percentage


def top_n(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_cols``, with a 1-based ``rank_no``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def newest(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ordering by ``order_cols`` descending with nulls last."""
    return top_n(df, keys, [F.desc(name) for name in order_cols], 1).drop("rank_no")


def top_n_with_share(
    counts: DataFrame, keys: Sequence[str], tiebreak_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``edits``, breaking ties by ``tiebreak_col``.

    ``percentage`` is each row's share of all the key's edits, including those outside the top ``n``.
    """
    totals = counts.groupBy(*keys).agg(F.sum("edits").alias("all_edits"))
    return (
        top_n(counts, keys, [F.desc("edits"), tiebreak_col], n)
        .join(totals, list(keys))
        .withColumn("percentage", percentage("edits", "all_edits"))
        .drop("all_edits")
    )

"""Hot key detection and skew-aware joins."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.session import shuffle_partitions
from editpulse.sources.scratch import materialize, stored_bytes

BROADCAST_SETTING = "spark.editpulse.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_BLOOM_FILTER_WORDS = 1 << 20
_MIN_BUCKETS = 64
_MAX_BUCKETS = 4096
_SAMPLE_FRACTION = 0.04


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of equal-sized buckets to use so that each fits in a single task."""
    return min(max(2 * shuffle_partitions(spark), _MIN_BUCKETS), _MAX_BUCKETS)


@dataclass(frozen=True)
class Distribution:
    """Estimated distribution of the integer SQL expression ``value``.

    ``cuts`` are quantile boundaries that split the rows into roughly equal buckets. ``hot`` lists
    the values that each account for at least half of a task's rows.
    """

    value: str
    cuts: Sequence[int]
    hot: Sequence[int]

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches rows with a hot value."""
        return (
            f"{self.value} IN ({', '.join(f'{hot_value}L' for hot_value in self.hot)})"
        )


def estimate_distributions(df: DataFrame, *exprs: str) -> list[Distribution]:
    """Estimate the distribution of each expression from a sample.

    Use the estimates only to partition work. They must never affect results.
    """
    spark = df.sparkSession
    buckets = get_bucket_count(spark)
    buckets_per_half_task = max(1, buckets // (2 * shuffle_partitions(spark)))
    names = [f"value_{i}" for i in range(len(exprs))]
    sample = df.selectExpr(*exprs).toDF(*names).sample(_SAMPLE_FRACTION, seed=0)
    quantiles = sample.approxQuantile(
        names, [n / buckets for n in range(1, buckets)], 0.1 / buckets
    )
    distributions = []
    for expr, boundaries in zip(exprs, quantiles):
        counts = Counter(min(int(boundary), 2**63 - 1) for boundary in boundaries)
        hot_values = [
            value for value, count in counts.items() if count > buckets_per_half_task
        ]
        distributions.append(Distribution(expr, sorted(counts), hot_values))
    return distributions


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes the key columns, or a constant if there are none."""
    return f"hash({', '.join(keys)})" if keys else "0"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has few rows per join key.

    The lookup table is materialized to measure its size. If its uncompressed size is at most
    ``spark.editpulse.broadcastBytes``, it is broadcast to avoid shuffling ``df``. Otherwise a Bloom
    filter excludes most unmatched rows from the shuffle (except in a left join), and hot keys are
    salted using the ``spread_by`` column. Omit ``spread_by`` if the keys cannot be skewed.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have the same types on both sides to hash alike"
        )
    if stored_bytes(lookup) is None:
        lookup = materialize(lookup)
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    if stored_bytes(lookup) <= threshold and _uncompressed_bytes(lookup) <= threshold:
        return df.join(F.broadcast(lookup), list(keys), how)
    if how == "left":
        return _salted_join(df, lookup, keys, how, spread_by)
    flagged = with_bloom_filter_match(df, lookup, keys, "_may_match")
    candidates = flagged.filter("_may_match").select(df.columns)
    joined = _salted_join(candidates, lookup, keys, how, spread_by)
    if how == "left_anti":
        return joined.unionByName(flagged.filter("NOT _may_match").select(df.columns))
    return joined


def with_bloom_filter_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a Bloom filter match flag as ``output_col`` without shuffling ``df``.

    The flag is false only if the row's key is absent from ``lookup``. Each key sets three bits in
    one 64-bit word, and the filter has at most ``_BLOOM_FILTER_WORDS`` words. Beyond roughly ten
    million keys it saturates and the false positive rate rises, but there are no false negatives.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"int(pmod({key_hash}, {_BLOOM_FILTER_WORDS})) AS _word"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom_filter = lookup.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return (
        df.selectExpr("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .selectExpr("*", f"(({mask}) & ~_bits = 0) IS TRUE AS {output_col}")
        .drop("_word", "_bits")
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str | None,
) -> DataFrame:
    # Force a sort-merge join, or Spark would auto-broadcast a large table that compresses well.
    lookup = lookup.hint("merge")
    distribution = (
        estimate_distributions(df, key_hash_sql(keys))[0] if spread_by else None
    )
    if distribution is None or not distribution.hot:
        return df.join(lookup, list(keys), how)
    is_hot = distribution.is_hot
    num_salts = get_bucket_count(df.sparkSession)
    salted = df.selectExpr(
        "*", f"if({is_hot}, pmod(hash({spread_by}), {num_salts}), 0) AS _salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _uncompressed_bytes(df: DataFrame) -> int:
    """Return the size of the rows as JSON. Unlike file size, it counts repeated values in full."""
    return df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0

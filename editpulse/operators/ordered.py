"""Skew-tolerant running aggregates over ordered rows.

A plain window puts all rows of a key into one task, or the whole table if there is no key. This
module splits hot keys into consecutive blocks. Each block is reduced to a partial aggregate, the
partials of the preceding blocks are combined into one carry row, and the window runs per block with
that row prepended. The result equals the plain window's regardless of the block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.skew import Distribution, estimate_distributions, key_hash_sql


@dataclass(frozen=True)
class BlockOrdering:
    """An ordering partitioned by ``keys`` and sorted ascending by the non-null ``order`` columns.

    ``cut`` adds the ``_block`` column, which must be non-decreasing within a key and may vary only
    for keys that match the SQL predicate ``is_cut``. If ``cut`` is None, no key is split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cut: Callable[[DataFrame], DataFrame] | None = None
    is_cut: str = "true"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate within a key. Without ``aggregate``, takes the last non-null value."""

    value: Column
    aggregate: Callable[[str], Column] | None = None
    include_current: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum, including the current row."""
    return RunningAggregate(value.cast("bigint"), F.sum)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(column: str) -> RunningAggregate:
    """Return the cumulative maximum, including the current row."""
    return RunningAggregate(F.col(column), F.max)


def running_min(column: str) -> RunningAggregate:
    """Return the cumulative minimum, including the current row."""
    return RunningAggregate(F.col(column), F.min)


def previous_row(
    *columns: Column | str, where: Column | None = None
) -> RunningAggregate:
    """Return a struct of ``columns`` from the nearest preceding row matching ``where``, if given."""
    value = F.struct(*columns)
    return RunningAggregate(
        value if where is None else F.when(where, value), include_current=False
    )


def ordering_by_block(
    keys: Sequence[str], order_cols: Sequence[str], block: Column
) -> BlockOrdering:
    """Build an ordering split by ``block``, for use when each block is known to be small."""
    return BlockOrdering(
        keys, order_cols, lambda rows: rows.withColumn("_block", block)
    )


def build_balanced_ordering(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> BlockOrdering:
    """Build an ordering that splits hot keys so that no block exceeds one task's share of rows.

    Runs one narrow job to find the hot keys and the quantiles of the order columns, which must be
    timestamps, integers or booleans. A hot key is split at the quantiles of the first order column
    and, where many rows tie, at those of the next.
    """
    dtypes = dict(rows.dtypes)
    order_exprs = [
        f"unix_micros({name})" if dtypes[name] == "timestamp" else f"bigint({name})"
        for name in order_cols
    ]
    key_dist, *order_dists = estimate_distributions(
        rows, key_hash_sql(keys), *order_exprs
    )
    if not key_dist.hot:
        return BlockOrdering(keys, order_cols)

    def assign_blocks(df: DataFrame) -> DataFrame:
        block_sql = f"if({key_dist.is_hot}, 0L, NULL)"
        is_tied_sql = "true"
        for dist in order_dists:
            df = _with_bucket_index(df.withColumn("_block", F.expr(block_sql)), dist)
            num_buckets = len(dist.cuts) + 1
            block_sql = f"_block * {num_buckets + 1} + if({is_tied_sql}, _passed, {num_buckets})"
            if not dist.hot:
                break
            is_tied_sql += f" AND {dist.is_hot}"
        return df.withColumn("_block", F.expr(block_sql)).drop("_passed")

    return BlockOrdering(keys, order_cols, assign_blocks, key_dist.is_hot)


def with_running_aggregates(
    rows: DataFrame, ordering: BlockOrdering, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each of the running ``aggregates``, computed over ``ordering``."""
    keys = list(ordering.keys)
    order_cols = list(ordering.order)
    inputs = rows.withColumns({name: spec.value for name, spec in aggregates.items()})
    if ordering.cut is None:
        return inputs.withColumns(
            _build_window_aggregates(aggregates, keys, order_cols)
        )

    inputs = ordering.cut(inputs)
    # A filter on _block would be pushed through the binary search, tripling in size at every step.
    partials = (
        inputs.filter(ordering.is_cut)
        .groupBy(*keys, "_block")
        .agg(
            *(
                _block_aggregate(name, spec, order_cols).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    carry_rows = partials.withColumns(
        _build_window_aggregates(aggregates, keys, ["_block"], earlier_only=True)
    )
    # A carry row has null order columns, so it sorts first in its block. Repartition explicitly,
    # or the window would reuse an existing partitioning by the key alone.
    return (
        inputs.unionByName(carry_rows, allowMissingColumns=True)
        .repartition(*keys, "_block")
        .withColumns(
            _build_window_aggregates(aggregates, [*keys, "_block"], order_cols)
        )
        .filter(F.col(order_cols[0]).isNotNull())
        .drop("_block")
    )


def _build_window_aggregates(
    aggregates: dict[str, RunningAggregate],
    keys: list[str],
    order_cols: list[str],
    earlier_only: bool = False,
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    window_exprs = {}
    for name, spec in aggregates.items():
        frame_end = (
            Window.currentRow if spec.include_current and not earlier_only else -1
        )
        agg_expr = (
            spec.aggregate(name) if spec.aggregate else F.last(name, ignorenulls=True)
        )
        window_exprs[name] = agg_expr.over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
    return window_exprs


def _block_aggregate(
    name: str, spec: RunningAggregate, order_cols: list[str]
) -> Column:
    if spec.aggregate:
        return spec.aggregate(name)
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_cols)))


def _with_bucket_index(rows: DataFrame, dist: Distribution) -> DataFrame:
    """Add the bucket index ``_passed``: the number of boundaries at or below the row's value.

    Uses a binary search with one projection per step, which unlike a lambda supports codegen.
    """
    # Constant-folds to an array, which avoids parsing thousands of literals at every step.
    boundaries_sql = (
        f"CAST(split('{','.join(map(str, dist.cuts))}', ',') AS array<bigint>)"
    )
    index_sql = "0"
    for bit in reversed(range(len(dist.cuts).bit_length())):
        condition_sql = (
            f"get({boundaries_sql}, {index_sql} + {2**bit - 1}) <= {dist.value}"
        )
        rows = rows.withColumn(
            "_passed", F.expr(f"{index_sql} + if({condition_sql}, {2**bit}, 0)")
        )
        index_sql = "_passed"
    return rows

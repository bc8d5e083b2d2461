"""Metric and aggregation helpers shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or 0 if ``total`` is 0."""
    return F.coalesce(F.try_divide(part, total) * 100, F.lit(0.0))


def build_aggregates(**exprs: str) -> list[Column]:
    """Build aliased columns from SQL aggregate expressions, to be unpacked into ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]

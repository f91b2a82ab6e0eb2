"""Helpers for merging partial aggregates in multi-stage aggregations."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

MergeFunctions = Mapping[str, Callable[[str], Column]]
"""Maps each partial aggregate column to the aggregate function that merges its values."""


def build_merge_aggregates(merge_functions: MergeFunctions) -> list[Column]:
    """Build aggregate expressions that preserve column names so the result can be merged again."""
    return [merge_fn(name).alias(name) for name, merge_fn in merge_functions.items()]


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles in element order, so the result is deterministic."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)

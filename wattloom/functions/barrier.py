"""Prevent the optimiser from inlining an expensive expression into downstream operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def optimizer_barrier(*columns: Column | str) -> Column:
    """Wrap named columns in a single-row generator, for use in a `select`.

    To push down a filter or trace a join key through a projection, Spark replaces aliases with
    their expressions. That would parse the same JSON once per referenced field, and the cost
    grows exponentially along a chain of projections. Inlining stops at a generator's output.
    """
    return inline(array(struct(*columns)))

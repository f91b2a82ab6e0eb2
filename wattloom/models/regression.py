"""Shared helpers for fitting and evaluating the small linear models used by the modelling jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, struct

from wattloom.functions.units import coalesce_zero
from wattloom.sinks import resolve_load_name
from wattloom.sinks.folder import FolderSink

_log = logging.getLogger(__name__)


def fit_ridge(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | float = 1.0,
    prior_examples: int = 24,
) -> dict[str, float]:
    """Fit ridge regression weights, without an intercept, in a single aggregation.

    Weights shrink toward 0 as if by `prior_examples` extra rows, so little or no data yields a
    conservative model instead of an error. Rounding makes them independent of summation order.
    """
    terms = [*map(col, features), label]
    products = [
        coalesce_zero(F.sum(weight * col(name) * term))
        for name in features
        for term in terms
    ]
    count, sums = examples.agg(F.count("*"), array(*products)).first()
    moments = np.array(sums, dtype=float).reshape(len(features), len(terms))
    gram, target = moments[:, :-1], moments[:, -1]
    penalty = np.diag(np.diag(gram)) * prior_examples / max(count, 1)
    weights = np.linalg.lstsq(gram + penalty, target, rcond=None)[0]
    return {
        name: round(float(value), 6)
        for name, value in zip(features, weights, strict=True)
    }


def weighted_sum(weights: dict[str, float]) -> Column:
    return sum(col(name) * value for name, value in weights.items())


def report_errors(
    predictions: DataFrame,
    actual_col: str,
    prediction_col: str,
    baseline_col: str,
    weights: dict[str, float],
    path: str,
) -> None:
    """Write and log the weights and the model and baseline MAE on the held-out rows."""
    metrics = predictions.agg(
        F.count(actual_col).alias("held_out_rows"),
        avg(F.abs(col(prediction_col) - col(actual_col))).alias("model_error"),
        avg(F.abs(col(baseline_col) - col(actual_col))).alias("baseline_error"),
        struct(*[lit(value).alias(name) for name, value in weights.items()]).alias(
            "weights"
        ),
    )
    sink = FolderSink(path)
    load_name = resolve_load_name()
    sink.append(metrics, load_name)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "%s: %s", path, sink.read_load(predictions.sparkSession, load_name).first()
        )

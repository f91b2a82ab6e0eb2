"""Filter out documents whose character or word distribution is atypical for their language.

Each document's character-class and common-word histograms are compared with its language's
reference by Jensen-Shannon distance, from 0 (identical) to 1. All-caps text and symbol spam skew
the first; keyword lists, menus and keyword stuffing skew the second. A document whose `lang` is
null is compared with the nearest reference. If its language is too rare to have a reference, its
character classes are compared with the nearest reference in the same script. If there is none
either, the distances are null and only the base rules apply.

Short texts have noisy histograms, so two safeguards limit false rejections: histograms with too few
observations are skipped, and the threshold for the others is raised to allow for sampling noise at
their length. Given the references, evaluation is a single scan without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wattloom.llm.batches import slice_by_bytes, values
from wattloom.llm.corpus import share, text_as_utf8
from wattloom.llm.language_references import (
    LanguageReference,
    fit_language_references,
    word_rank_bins,
)
from wattloom.llm.text_statistics import (
    CHARACTER_CLASSES,
    compute_base_counts,
    count_character_classes,
)
from wattloom.llm.words import Words

References = Mapping[str, LanguageReference]
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)
_SCRIPTS = [("lower", "upper", "accented"), ("other_alphabet",), ("east_asian",)]
_CLASS_SCRIPT_MASK = np.array(
    [[name in script for script in _SCRIPTS] for name in CHARACTER_CLASSES]
)


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    """Base rules: minimum word count, and maximum percentage of words in repeated trigrams."""
    class_distance: float = 0.2
    word_distance: float = 0.2
    min_observations: int = 20
    chance_allowance: float = 2.0
    """Tolerance above a histogram's threshold, in multiples of its expected sampling divergence."""


def evaluate_quality(
    docs: DataFrame,
    references: References | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, the base counts, `base_failed`, `kept` and both distances for each row.

    `docs` must have a `lang` column. By default the references are fitted on `docs`. A null or
    empty text has no words, so it fails the base rules and has null distances.
    """
    return docs.select(
        "doc_id", _build_verdict_column(docs, references, thresholds).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    references: References | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` marks as `kept`."""
    return docs.where(_build_verdict_column(docs, references, thresholds)["kept"])


def jensen_shannon_divergence(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return each row's divergence (squared distance) from the reference distribution, in bits."""
    observed_probs = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    mean_entropy = (_entropy(observed_probs) + _entropy(reference_probs)) / 2
    return (_entropy((observed_probs + reference_probs) / 2) - mean_entropy).clip(0, 1)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _build_verdict_column(
    docs: DataFrame, references: References | None, thresholds: QualityThresholds
) -> Column:
    if references is None:
        references = fit_language_references(docs)
    broadcast = share(docs.sparkSession, references)

    @arrow_udf(_VERDICT_SCHEMA)
    def evaluate_texts(texts: pa.Array, langs: pa.Array) -> pa.Array:
        langs = langs.to_numpy(zero_copy_only=False)
        slices = slice_by_bytes(texts)
        return pa.concat_arrays(
            [
                _evaluate_batch(values(texts[s]), langs[s], broadcast.value, thresholds)
                for s in slices
            ]
        )

    return evaluate_texts(text_as_utf8(), col("lang").cast("string"))


def _evaluate_batch(
    texts: Sequence[bytes],
    langs: np.ndarray,
    references: References,
    thresholds: QualityThresholds,
) -> pa.StructArray:
    class_counts = count_character_classes(texts)
    counts = compute_base_counts(texts, class_counts)
    repetitive = (
        100 * counts["n_repeat_words"]
        > thresholds.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < thresholds.min_words) | repetitive

    words = Words(texts)
    divergences, n_bins = _compute_divergences(class_counts, words, langs, references)
    n_observations = np.column_stack([class_counts.sum(axis=1), words.counts])
    eligible = (n_observations >= thresholds.min_observations) & (n_bins > 0)
    sampling_bias = (n_bins - 1) / (8 * math.log(2) * np.maximum(1, n_observations))
    cutoffs = np.square([thresholds.class_distance, thresholds.word_distance])
    is_outlier = eligible & (
        divergences > cutoffs + thresholds.chance_allowance * sampling_bias
    )

    fields = counts | {
        "base_failed": base_failed,
        "kept": ~base_failed & ~is_outlier.any(axis=1),
    }
    for column, name in enumerate(["class_distance", "word_distance"]):
        fields[name] = pa.array(
            np.sqrt(divergences[:, column]), mask=~eligible[:, column]
        )
    return pa.record_batch(fields).to_struct_array()


def _compute_divergences(
    class_counts: np.ndarray, words: Words, langs: np.ndarray, references: References
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's class and word divergences from its reference, and the numbers of bins."""
    divergences = np.full((len(langs), 2), np.inf)
    n_bins = np.zeros((len(langs), 2))
    is_null_lang = np.array([lang is None for lang in langs])
    (word_ids, vocabulary), row_ids = words.coded(), words.owners()
    distinct_langs = set(langs)
    for lang, reference in references.items():
        if distinct_langs.isdisjoint([lang, None]):
            continue
        is_applicable = is_null_lang | (langs == lang)
        n_word_bins = len(reference.word_shares)
        common_words = pa.array(reference.common_words, vocabulary.type)
        ranks = (
            pc.index_in(vocabulary, common_words)
            .fill_null(len(common_words))
            .to_numpy()
        )
        flat_indices = (
            row_ids * n_word_bins + word_rank_bins(len(common_words))[ranks][word_ids]
        )
        histograms = np.bincount(flat_indices, minlength=len(langs) * n_word_bins)
        candidates = np.column_stack(
            [
                jensen_shannon_divergence(class_counts, reference.class_shares),
                jensen_shannon_divergence(
                    histograms.reshape(-1, n_word_bins), reference.word_shares
                ),
            ]
        )
        is_closer = is_applicable & (candidates.sum(axis=1) < divergences.sum(axis=1))
        divergences[is_closer] = candidates[is_closer]
        n_bins[is_closer] = np.count_nonzero(reference.class_shares), n_word_bins
    is_rare = ~is_null_lang & np.array([lang not in references for lang in langs])
    if is_rare.any():
        divergences[is_rare, 0], n_bins[is_rare, 0] = _min_script_divergence(
            class_counts[is_rare], references
        )
    return divergences, n_bins


def _min_script_divergence(
    class_counts: np.ndarray, references: References
) -> tuple[np.ndarray, np.ndarray]:
    """Return class divergence and number of bins for each text's nearest same-script reference."""
    divergences = np.full(len(class_counts), np.inf)
    n_bins = np.zeros(len(class_counts))
    scripts = (class_counts @ _CLASS_SCRIPT_MASK).argmax(axis=1)
    for reference in references.values():
        probs = reference.class_shares
        candidates = jensen_shannon_divergence(class_counts, probs)
        is_closer = (scripts == (probs @ _CLASS_SCRIPT_MASK).argmax()) & (
            candidates < divergences
        )
        divergences[is_closer], n_bins[is_closer] = candidates[
            is_closer
        ], np.count_nonzero(probs)
    return divergences, n_bins

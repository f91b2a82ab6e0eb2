"""Detect licences from the sequence of licence sentences in a text.

The method is from German et al., "A sentence-matching method for automatic license identification
of source code files" (2010). A text is split into sentences, each is normalised and mapped to the
identifier of a known licence sentence, and ordered rules are matched against the sequence of
identifiers. As a result, reordered or missing clauses do not match the same licence, and a licence
that is mentioned without a grant is ignored.

Detection runs in a single scan with no shuffle and uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    create_map,
    format_string,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from wattloom.functions.barrier import optimizer_barrier
from wattloom.llm.corpus import text_or_empty
from wattloom.llm.license_catalogue import CATEGORIES, DEFAULT_CATALOGUE, Catalogue

UNKNOWN = "UNKNOWN"
_UNMATCHED_MARKER = "-"
# Do not split on a single line break (licence texts are hard-wrapped) or on the dot in "v.".
_SENTENCE_END_PATTERN = r"[.!?](?<! v\.)[\"')]*+(?:\s|$)|:[ \t\r]*+\n|\n[ \t\r#*/]*+\n"
_WORD_SEPARATOR_PATTERN = r"(?:[^a-z0-9.©]|(?<!\d)\.|\.(?!\d))++"
_LIST_MARKER_PATTERN = r"^[^\p{L}©]*+\p{L}?[^\p{L}©]*+$"


def scan_licenses(
    docs: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Return each row's `doc_id`, its `licenses` in text order, and the supporting evidence.

    `license` is the most restrictive match (ties go to the first), and `category` is its category.
    `sentence_ids` lists the licensing sentences, with `UNKNOWN` for unrecognised ones. `license`
    and `category` are null if no licence is detected, including for null or empty text.
    """
    lower_text = col("lowered")
    sequence = col("sequence")
    licenses = col("licenses")
    sentences = when(
        _has_stem(lower_text, catalogue), split(lower_text, _SENTENCE_END_PATTERN)
    )
    normalised = transform(
        sentences, lambda sentence: _normalise_sentence(sentence, catalogue)
    )
    tags = transform(normalised, lambda sentence: _tag_sentence(sentence, catalogue))
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in catalogue.rules}
    rank_map = create_map(*[lit(part) for entry in ranks.items() for part in entry])
    max_rank = array_max(transform(licenses, lambda name: rank_map[name]))
    return (
        docs.select(
            "doc_id", optimizer_barrier(lower(text_or_empty()).alias("lowered"))
        )
        .select("doc_id", optimizer_barrier(array_join(tags, "").alias("sequence")))
        .select(
            "*", optimizer_barrier(_match_rules(sequence, catalogue).alias("licenses"))
        )
        .select(
            "doc_id",
            get(F.filter(licenses, lambda name: rank_map[name] == max_rank), 0).alias(
                "license"
            ),
            get(lit(list(CATEGORIES)), max_rank).alias("category"),
            licenses,
            _array_or_empty(regexp_extract_all(sequence, lit(r"<(\w+)>"))).alias(
                "sentence_ids"
            ),
        )
    )


def _has_stem(lower_text: Column, catalogue: Catalogue) -> Column:
    return (
        reduce(or_, map(lower_text.contains, catalogue.stems))
        if catalogue.stems
        else lit(True)
    )


def _normalise_sentence(sentence: Column, catalogue: Catalogue) -> Column:
    """Normalise a sentence. Return null for a list marker, or empty if it fails the stem filter."""
    words = trim(regexp_replace(sentence, _WORD_SEPARATOR_PATTERN, " "))
    normalised = replace(words, lit("licenc"), lit("licens"))
    filtered = when(_has_stem(sentence, catalogue), normalised).otherwise("")
    return when(~sentence.rlike(_LIST_MARKER_PATTERN), filtered)


def _tag_sentence(sentence: Column, catalogue: Catalogue) -> Column:
    """Return a normalised sentence's `<ID>` tags, or an unmatched marker that no rule can span."""
    # Replace each name with its identifier so that a shorter name cannot match inside it.
    tagged = sentence
    for identifier, pattern in catalogue.names.items():
        tagged = regexp_replace(
            tagged, _with_word_boundaries(pattern), f"<{identifier}>"
        )
    name_tags = regexp_replace(
        regexp_replace(tagged, r"(^|(?<=>))[^<]+", ""), "^$", f"<{UNKNOWN}>"
    )

    tag_expr = when(sentence.isNull(), "").when(sentence == "", _UNMATCHED_MARKER)
    for identifier, pattern in catalogue.clauses.items():
        tag_expr = tag_expr.when(
            sentence.rlike(_with_word_boundaries(pattern)), f"<{identifier}>"
        )
    return (
        tag_expr.when(sentence.rlike(_with_word_boundaries(catalogue.grant)), name_tags)
        .when(sentence.rlike(r"©|\bcopyright (c |\d)"), "<COPYRIGHT>")
        .when(sentence.rlike(_with_word_boundaries(catalogue.legal)), f"<{UNKNOWN}>")
        .otherwise(_UNMATCHED_MARKER)
    )


def _match_rules(sequence: Column, catalogue: Catalogue) -> Column:
    """Apply the rules in order, consuming matched tags, and return the distinct licences found."""
    rules = array(
        *[
            lit(
                [
                    re.sub(r"(\w+)", r"(?:<\1>)", rule.sequence).replace(" ", ""),
                    rule.license,
                ]
            )
            for rule in catalogue.rules
        ]
    )
    replaced = aggregate(
        when(sequence.contains("<"), rules),
        sequence,
        lambda acc, rule: regexp_replace(acc, rule[0], format_string("[%s]", rule[1])),
    )
    return _array_or_empty(
        array_distinct(regexp_extract_all(replaced, lit(r"\[(.+?)\]")))
    )


def _with_word_boundaries(pattern: str) -> str:
    return rf"\b(?:{pattern})\b"


def _array_or_empty(items: Column) -> Column:
    return coalesce(items, array())

"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010).

Each text is split into sentences, which are normalised and mapped to the IDs of known licence
sentences. Rules are then matched in order against the sequence of IDs. Line wrapping, comment
markers and the copyright holder's name don't affect the result, while a missing clause yields a
different licence. The scan is a single pass of DataFrame expressions with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from gymfold.llm.corpus import columns_except
from gymfold.llm.license_rules import (
    CATEGORIES,
    PROPRIETARY,
    Rule,
    Rulebook,
    standard_rulebook,
)

UNKNOWN = "Unknown"

_PROSE_MARKER = "-"
_SENTENCE_START_PATTERN = "copyright|licen[cs]e:|licen[cs]ed|released|spdx|all rights|this (program|work|file)"
# Notices are line-wrapped, so a single line break only ends a sentence if a new notice follows.
_SENTENCE_END_PATTERN = rf"(?i)[.!?](?<!\bv\.|\binc\.|\bltd\.)\s|\n[^\p{{L}}\p{{N}}\n]*+(?=\n|{_SENTENCE_START_PATTERN})|(?<=met|ons):"
_OR_LATER_REPLACEMENT = r"(?<=\d)\+", " or later "
_RESULT_COLUMNS = ("licenses", "category", "sentence_ids")


def scan_licenses(
    docs: DataFrame,
    rulebook: Rulebook | None = None,
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns plus ``licenses``, ``category`` and ``sentence_ids``.

    ``licenses`` lists the distinct licences granted anywhere in ``text``, in order of appearance.
    "All rights reserved" is listed only if no licence is granted. ``category`` is the most
    restrictive category among them. ``sentence_ids`` lists the legal sentences found. The category
    is ``unknown`` if there are legal sentences but no rule matches, and ``none`` if there are none.

    A null or empty text has category ``none``. Duplicate rows are preserved, and input columns
    with the same names as the result columns are replaced.
    """
    rulebook = rulebook or standard_rulebook()
    sentences = transform(split("text", _SENTENCE_END_PATTERN), _normalise_sentence)
    sentences_with_words = F.filter(
        sentences, lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    sentence_ids = flatten(
        transform(
            sentences_with_words,
            lambda sentence: _classify_sentence(sentence, rulebook),
        )
    )
    has_keyword = col("text").rlike(f"(?i){rulebook.text_keywords}")
    scanned = docs.select(
        struct(*columns_except(keep, _RESULT_COLUMNS)).alias("row"),
        when(has_keyword, sentence_ids).otherwise(array()).alias("ids"),
    ).withColumn("found", _apply_rules(col("ids"), rulebook))

    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rulebook.rules}
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    grants = F.filter(
        "found", lambda name: rank_map[name] != CATEGORIES.index(PROPRIETARY)
    )
    licenses = when(size(grants) > 0, grants).otherwise(col("found"))
    max_rank = array_max(transform(licenses, lambda name: rank_map[name]))
    legal_sentence_ids = array_remove("ids", _PROSE_MARKER)
    fallback_category = when(size(legal_sentence_ids) > 0, "unknown").otherwise("none")
    return scanned.select(
        "row.*",
        licenses.alias("licenses"),
        coalesce(get(lit(list(CATEGORIES)), max_rank), fallback_category).alias(
            "category"
        ),
        legal_sentence_ids.alias("sentence_ids"),
    )


def _normalise_sentence(sentence: Column) -> Column:
    normalised = replace(lower(sentence), lit("licenc"), lit("licens"))
    normalised = when(
        sentence.contains("+"), regexp_replace(normalised, *_OR_LATER_REPLACEMENT)
    ).otherwise(normalised)
    return trim(regexp_replace(normalised, r"(?!(?<=\d)\.\d)[^\p{L}\p{N}]+", " "))


def _classify_sentence(sentence: Column, rulebook: Rulebook) -> Column:
    """Return an array with an ID per licence granted by name, in order, or else one sentence ID."""
    known_matches = (
        when(sentence.rlike(pattern), name)
        for name, pattern in rulebook.sentences.items()
    )
    sentence_id = coalesce(
        *known_matches, when(sentence.contains("licens"), UNKNOWN), lit(_PROSE_MARKER)
    )
    ids = when(~sentence.rlike(rulebook.sentence_keywords), lit([_PROSE_MARKER]))
    if rulebook.names:
        names_pattern = "|".join(rulebook.names.values())
        prefix_pattern = (
            rf"(?:{rulebook.offer}|\G(?!\A))(?: (?:{rulebook.glue})(?= ))*+ "
        )
        pattern = f"{_to_non_capturing(prefix_pattern)}({_to_non_capturing(names_pattern)})(?![^ ])"
        granted_names = regexp_extract_all(sentence, lit(pattern))
        ids = ids.when(
            sentence.rlike(pattern),
            transform(granted_names, _make_license_matcher(rulebook)),
        )
    return ids.otherwise(array(sentence_id))


def _make_license_matcher(rulebook: Rulebook) -> Callable[[Column], Column]:
    patterns = {
        f"Under:{name}": f"^(?:{pattern})$" for name, pattern in rulebook.names.items()
    }
    return lambda text: coalesce(
        *(when(text.rlike(p), name) for name, p in patterns.items())
    )


def _to_non_capturing(pattern: str) -> str:
    return re.sub(r"(?<!\\)\((?!\?)", "(?:", pattern)


def _apply_rules(sentence_ids: Column, rulebook: Rulebook) -> Column:
    """Apply the rules in order and return the distinct licences matched.

    Each rule replaces the sentences it matches, so later rules can't match them again.
    """

    def compile_rule(rule: Rule) -> list[str]:
        names = rule.sentences.split()
        pattern_parts = (
            ".*?" if name == "..." else re.escape(f"<{name}>") for name in names
        )
        return [f"<{names[-1]}>", "".join(pattern_parts), f"[{rule.license}]"]

    def apply_rule(text: Column, rule: Column) -> Column:
        replaced = regexp_replace(text, rule[1], rule[2])
        return when(text.contains(rule[0]), replaced).otherwise(text)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rewritten = aggregate(
        lit([*map(compile_rule, rulebook.rules)]), sequence, apply_rule
    )
    return array_distinct(regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]")))

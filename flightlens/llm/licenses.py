"""Detect licences by sentence matching, with DataFrame functions only and no shuffle.

The method is that of German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010): a text becomes a sequence of sentence identifiers, and
ordered rules over that sequence identify the licences. ``license_rules`` defines the sentences and rules.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import any_of, let
from flightlens.llm.license_rules import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    ADDITIONAL_LICENSE_PATTERN,
    ADDITIONAL_NOTICE_PREFIX,
    KEYWORDS,
    LICENSE_OFFER_PATTERN,
    RULES,
    SENTENCES,
    Rule,
)
from flightlens.llm.rows import wrap_rows, or_empty, unwrap_rows
from flightlens.plans.shaping import with_column_evaluated_once

# Sentence-ending punctuation followed by whitespace (except in "v. 2.0"), or a line with no letters or digits.
SENTENCE_END = r"""[.!?](?<!\sv\.)["')\]]?\s|\n[^\p{L}\p{N}\n]*+\n"""

UNKNOWN = "?"

# Maximum number of unknown sentences between two sentences of a rule, e.g. when "Inc." splits a sentence early.
MAX_GAP = 2


def _has_keyword(lowercase_text: Column) -> Column:
    return any_of(lowercase_text.contains(keyword) for keyword in KEYWORDS)


def _normalize_sentence(sentence: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.replace(sentence, F.lit("licenc"), F.lit("licens")),
            r"[^\p{L}\p{N}]+",
            " ",
        )
    )


def _expand_multi_license_notice(sentence: Column) -> Column:
    return F.when(
        sentence.rlike(LICENSE_OFFER_PATTERN),
        F.regexp_replace(
            sentence, ADDITIONAL_LICENSE_PATTERN, ADDITIONAL_NOTICE_PREFIX
        ),
    ).otherwise(sentence)


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids of all patterns matching a normalised sentence, in order of position.

    Several can match because notices often omit the full stop between sentences.
    """
    matches = (
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in SENTENCES.items()
    )
    return F.concat_ws(
        " ",
        F.sort_array(F.filter(F.array(*matches), lambda match: match.place > 0))[
            "name"
        ],
    )


def sentence_sequence(text: Column | str) -> Column:
    """Return a text's sentence ids, each prefixed with a space, using ``?`` for unknown sentences.

    A text without any of the keywords has no known sentence and yields the empty string.
    """

    def identify_sentence(sentence: Column) -> Column:
        matched_ids = F.when(
            _has_keyword(sentence),
            let(
                let(_normalize_sentence(sentence), _expand_multi_license_notice),
                _match_sentence_ids,
            ),
        )
        return let(
            matched_ids,
            lambda ids: F.when(ids != "", ids).when(sentence.rlike(r"\p{L}"), UNKNOWN),
        )

    def build_sequence(lowercase_text: Column) -> Column:
        ids = F.concat_ws(
            " ",
            F.lit(""),
            F.transform(F.split(lowercase_text, SENTENCE_END), identify_sentence),
        )
        return F.when(_has_keyword(lowercase_text), ids).otherwise("")

    return let(F.lower(or_empty(text)), build_sequence)


def _pattern(rule: Rule) -> str:
    gap = f"(?: {re.escape(UNKNOWN)}){{0,{MAX_GAP}}}"
    subpatterns = (
        rf"(?:{gap if index else ''} {re.escape(name.rstrip('?'))}(?!\S)){'?' if name.endswith('?') else ''}"
        for index, name in enumerate(rule.sentences)
    )
    return "".join(subpatterns)


def _apply_rules(sequence: Column) -> Column:
    """Apply the rules in order, replacing the matched sentence ids with ``<licence>``."""
    return reduce(
        lambda acc, rule: F.regexp_replace(acc, _pattern(rule), f" <{rule.license}>"),
        RULES,
        sequence,
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the detected ``licenses`` in text order, and the most restrictive as ``license`` and ``category``.

    Detects notices, SPDX tags and full licence texts. Multi-licensed texts list every option, and ties in
    restrictiveness go to the first. "All rights reserved" is reported only if no other licence is found,
    since many open licences start with it. ``unmatched_sentences`` lists known sentences that match no
    rule, which suggests a modified or partial licence. A text without a licence, including null and empty
    text, gets empty ``licenses`` and a null ``license`` and ``category``.
    """
    matched = let(
        sentence_sequence("row.text"),
        lambda ids: F.when(ids == "", "").otherwise(_apply_rules(ids)),
    )
    rows = with_column_evaluated_once(wrap_rows(docs), "matched", matched)
    detected = F.array_distinct(F.regexp_extract_all("matched", F.lit("<([^>]+)>")))
    granted = F.array_remove(detected, ALL_RIGHTS_RESERVED.license)
    rows = rows.withColumn(
        "licenses", F.when(F.size(granted) > 0, granted).otherwise(detected)
    )

    def get_first_license(category: str) -> Column:
        category_licenses = F.lit(
            sorted({rule.license for rule in RULES if rule.category == category})
        )
        return F.get(F.array_intersect("licenses", category_licenses), 0)

    first_by_category = {
        category: get_first_license(category) for category in reversed(CATEGORIES)
    }
    return unwrap_rows(
        rows,
        licenses=F.col("licenses"),
        license=F.coalesce(*first_by_category.values()),
        category=F.coalesce(
            *(
                F.when(first.isNotNull(), category)
                for category, first in first_by_category.items()
            )
        ),
        unmatched_sentences=F.array_distinct(
            F.regexp_extract_all("matched", F.lit(r" (\w\S*)"))
        ),
    )

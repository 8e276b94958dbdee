"""License detection by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences. Those containing a licensing keyword are normalised and mapped to the
identifiers of known license sentences. Rules are then applied in order to the identifier sequence.
Each rule consumes its matches, so a general rule never rematches what a specific one has matched.
The scan is a single Spark expression per row, with no Python UDFs and no shuffle.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    concat,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from anchorline.functions.binding import let
from anchorline.llm.license_rules import (
    GRANT_PATTERN,
    KEYWORDS,
    LEGAL_PATTERN,
    RULES,
    SENTENCES,
    LicenseRule,
    SentencePattern,
)

UNKNOWN = "UNKNOWN"

# Split at sentence-ending punctuation (except in "v. 2.0") and at lines that are blank or contain
# only comment markers.
_SENTENCE_BREAK = r"[.!?](?<!\bv\.)[\"')]?\s+|\n[ \t\r/*#;-]*+\n"
_PUNCTUATION = r"[^\p{L}\p{N}.+]+|(?<!\d)[.+]|\.(?!\d)"
# Exceeds the longest license's identifier count. Bounds the cost of a title with no end marker.
_MAX_BODY_LENGTH = 400


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    *,
    sentences: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Scan each row's full text and add `sentence_ids`, `licenses`, `categories` and `license`.

    `sentence_ids` lists the known sentences in text order, with `UNKNOWN` for unrecognised legal
    wording. `licenses` (SPDX names where available) and their `categories` are deduplicated and
    listed in rule order. `license` is the first match, or null if there is none. Null or empty text
    yields empty arrays. Rows are scanned independently, so duplicate rows get identical results and
    empty input produces empty output.
    """

    def extract_sentence_ids(text: Column) -> Column:
        candidates = F.filter(
            split(text, _SENTENCE_BREAK), lambda s: _contains_any(s, keywords)
        )
        ids_per_sentence = transform(
            candidates,
            lambda s: let(_normalise(s), lambda n: _match_sentence_ids(n, sentences)),
        )
        return when(_contains_any(text, keywords), flatten(ids_per_sentence)).otherwise(
            array()
        )

    def build_result(sentence_ids: Column) -> Column:
        matched_rules = when(
            size(sentence_ids) > 0, _match_rules(sentence_ids, rules)
        ).otherwise(array())
        return let(
            matched_rules,
            lambda matches: struct(
                sentence_ids.alias("sentence_ids"),
                array_distinct(matches.license).alias("licenses"),
                array_distinct(matches.category).alias("categories"),
                get(matches.license, 0).alias("license"),
            ),
        )

    scan_result = let(let(lower(text_col), extract_sentence_ids), build_result)
    base_docs = docs.drop("sentence_ids", "licenses", "categories", "license")
    return base_docs.select("*", inline(array(scan_result)))


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def _normalise(sentence: Column) -> Column:
    cleaned = regexp_replace(regexp_replace(sentence, _PUNCTUATION, " "), " +", " ")
    return trim(replace(cleaned, lit("licenc"), lit("licens")))


def _match_sentence_ids(
    sentence: Column, patterns: Sequence[SentencePattern]
) -> Column:
    """Return the identifiers matched in a sentence, ordered by position.

    If several patterns match at the same position, only the first in `patterns` is kept.
    """

    def locate_patterns(is_name: bool) -> Column:
        return array(
            *[
                struct(
                    regexp_instr(sentence, lit(entry.pattern)).alias("place"),
                    lit(rank).alias("rank"),
                    lit(entry.identifier).alias("identifier"),
                )
                for rank, entry in enumerate(patterns)
                if entry.name == is_name
            ]
        )

    def resolve_identifiers(matches: Column) -> Column:
        first_matches = F.filter(
            matches, lambda match, i: ~match.place.eqNullSafe(get(matches, i - 1).place)
        )
        is_unknown = (size(matches) == 0) & sentence.rlike(LEGAL_PATTERN)
        return when(is_unknown, lit([UNKNOWN])).otherwise(
            array_distinct(first_matches.identifier)
        )

    name_matches = when(
        sentence.rlike(GRANT_PATTERN), locate_patterns(is_name=True)
    ).otherwise(array())
    matches = F.filter(
        concat(locate_patterns(is_name=False), name_matches),
        lambda match: match.place > 0,
    )
    return let(sort_array(matches), resolve_identifiers)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the identifiers, encoded as a string such as `<A><B>`."""
    title_ids = sorted(
        {rule.sentences.split()[0] for rule in rules if "..." in rule.sentences}
    )
    rule_array = array(
        *[
            struct(
                lit(rule.license).alias("license"),
                lit(rule.category).alias("category"),
                lit(_build_sequence_pattern(rule, title_ids)).alias("pattern"),
            )
            for rule in rules
        ]
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = struct(
            regexp_replace(state.rest, rule.pattern, lit("<>")).alias("rest"),
            array_append(state.found, rule).alias("found"),
        )
        return when(regexp_like(state.rest, rule.pattern), next_state).otherwise(state)

    encoded_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial_state = struct(
        encoded_ids.alias("rest"), F.slice(rule_array, 1, 0).alias("found")
    )
    return aggregate(rule_array, initial_state, apply_rule).found


def _build_sequence_pattern(rule: LicenseRule, title_ids: Sequence[str]) -> str:
    """Build the regex for a rule's identifier sequence.

    The `...` wildcard is non-greedy and never matches past a long license's title (`title_ids`).
    """
    body_pattern = f"(?:<(?!(?:{'|'.join(map(re.escape, title_ids))})>)[^>]++>){{0,{_MAX_BODY_LENGTH}}}?"

    def build_token_pattern(token: str) -> str:
        quantifier = "?" if token.endswith("?") else ""
        return (
            body_pattern
            if token == "..."
            else f"(?:<{re.escape(token.rstrip('?'))}>){quantifier}"
        )

    return "".join(map(build_token_pattern, rule.sentences.split()))

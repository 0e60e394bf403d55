"""Sentence-based license detection (German et al., 2010), using only built-in Spark functions.

Each text is split into sentences, which are normalised and mapped to the IDs of the known license
sentences they contain. Ordered rules are then matched against the sequence of IDs. All processing is
row-local, so no shuffle is needed.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT,
    LicenseRule,
)

# A sentence ends at a blank line, or at terminal punctuation followed by whitespace (excluding abbreviations).
SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.|\bco\.|\be\.g\.|\bi\.e\.)[\"')]?\s|\n[ \t\r]*\n"
# Placeholder for an unrecognised sentence. Prevents a rule from matching across unrelated text.
UNMATCHED_SENTENCE_ID = "?"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def normalize_sentence(sentence: Column) -> Column:
    """Strip punctuation, comment markers and line breaks from a lowercase sentence, and unify spellings of "license"."""
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}+]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs of the patterns in a normalised sentence, ordered by position, or ``UNMATCHED_SENTENCE_ID``."""
    positions = F.array(
        *(
            F.regexp_instr(sentence, F.lit(rf"\b{pattern}"))
            for pattern in patterns.values()
        )
    )
    candidates = F.arrays_zip(
        positions.alias("place"), F.lit(list(patterns)).alias("identifier")
    )
    matches = F.sort_array(F.filter(candidates, lambda match: match["place"] > 0))
    sentence_ids = F.regexp_replace(
        F.array_join(matches["identifier"], " "),
        f"{UNKNOWN_GRANT} | {UNKNOWN_GRANT}",
        "",
    )
    return F.regexp_replace(sentence_ids, "^$", UNMATCHED_SENTENCE_ID)


def _build_sentence_id_sequence(
    text: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return the sentence IDs of a lowercase text, each padded with spaces. Clause numbers are ignored."""

    def match_sentence(sentence: Column) -> Column:
        sentence_ids = _evaluate_once(
            normalize_sentence(sentence),
            lambda normalized: _match_sentence_ids(normalized, patterns),
        )
        return F.when(_contains_any(sentence, keywords), sentence_ids).when(
            sentence.rlike(r"\p{L}{2}"), UNMATCHED_SENTENCE_ID
        )

    sentence_ids = F.array_join(
        F.transform(F.split(text, SENTENCE_END), match_sentence), " "
    )
    return F.concat(
        F.lit(" "), F.replace(sentence_ids, F.lit(" "), F.lit("  ")), F.lit(" ")
    )


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the ``license`` and ``category`` of each matching rule. Rules apply in order and consume their matches."""
    rule_array = F.arrays_zip(
        F.lit([f" {'  '.join(rule.sentences)} " for rule in rules]).alias("sentences"),
        F.lit([rule.license for rule in rules]).alias("license"),
        F.lit([rule.category for rule in rules]).alias("category"),
    )

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.replace(
            acc["rest"], rule["sentences"], F.lit(f" {UNMATCHED_SENTENCE_ID} ")
        )
        updated_acc = F.struct(
            remaining.alias("rest"),
            F.array_append(acc["matches"], rule).alias("matches"),
        )
        return F.when(acc["rest"].contains(rule["sentences"]), updated_acc).otherwise(
            acc
        )

    initial_acc = F.struct(
        sequence.alias("rest"), F.slice(rule_array, 1, 0).alias("matches")
    )
    return F.aggregate(rule_array, initial_acc, apply_rule, lambda acc: acc["matches"])


def scan_licenses(
    documents: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
    text: str = "text",
) -> DataFrame:
    """Add ``license_sentences`` (matched sentence IDs in text order), ``licenses`` and ``license_category`` columns.

    Licenses are deduplicated and listed in rule order. The category is that of the most restrictive license; it
    is ``proprietary`` only if rights are reserved and no license is granted. Texts without a license, including
    null and empty texts, get two empty arrays and a null category. Duplicate rows are each scanned.

    A license grant that matches no rule is reported as ``Unknown``, to distinguish it from a text with no
    license terms. Only ``restricted`` takes precedence over its category, ``unknown``.
    """

    def build_scan_result(sequence: Column) -> Column:
        sentence_ids = F.regexp_extract_all(
            sequence, F.lit(f"[^ {UNMATCHED_SENTENCE_ID}]+"), 0
        )
        return F.struct(
            sentence_ids.alias("identifiers"),
            _apply_rules(sequence, rules).alias("matches"),
        )

    def scan_text(lower_text: Column) -> Column:
        return F.when(
            _contains_any(lower_text, keywords),
            _evaluate_once(
                _build_sentence_id_sequence(lower_text, patterns, keywords),
                build_scan_result,
            ),
        )

    def summarize(scan_result: Column) -> Column:
        empty_array = F.array().cast("array<string>")
        categories = F.array_intersect(
            F.lit(list(CATEGORIES)), scan_result["matches"]["category"]
        )
        return F.struct(
            F.coalesce(scan_result["identifiers"], empty_array).alias(
                "license_sentences"
            ),
            F.coalesce(
                F.array_distinct(scan_result["matches"]["license"]), empty_array
            ).alias("licenses"),
            F.get(categories, 0).alias("license_category"),
        )

    # Use a single-row generator so the scan is evaluated once for all three columns.
    scan_results = F.transform(
        F.transform(F.array(F.lower(text)), scan_text), summarize
    )
    return documents.drop("license_sentences", "licenses", "license_category").select(
        "*", F.inline(scan_results)
    )

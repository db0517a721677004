"""License detection with ordered signature rules, using only Spark SQL expressions and no shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    arrays_overlap,
    coalesce,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    regexp_replace,
    rlike,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskloom.llm.batches import text_or_empty, with_struct_fields
from riskloom.llm.expressions import indices, let, lower_ascii
from riskloom.llm.license_rules import SIGNATURES, Signature

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_RULES_TYPE = "array<struct<number: int, label: string, priority: int, keywords: array<string>, pattern: string>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Detect license statements and add the `n_words`, `detections`, `licenses` and `score` columns.

    A single set intersection finds a text's keywords, and only signatures with one of those keywords are evaluated.
    Each match is a detection with `start` and `end` (zero-based word offsets, end exclusive), `rule` (the index in
    `signatures`), `label`, `priority` and `suppressed`. A detection is suppressed if it overlaps one of higher
    priority or is contained in one of equal priority; if their spans are identical, the earlier rule wins.

    `licenses` holds the sorted, distinct labels of the unsuppressed detections, and `score` is their highest priority
    divided by 100. A null or empty text has no words, no detections and score 0.
    """

    def build_result(words: Column, detections: Column) -> Column:
        unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
        return struct(
            size(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(unsuppressed["label"])).alias("licenses"),
            coalesce(array_max(unsuppressed["priority"]) / 100, lit(0.0)).alias(
                "score"
            ),
        )

    def scan_words(words: Column) -> Column:
        return let(
            let(_find_signature_matches(words, signatures), _flag_suppressed_matches),
            lambda detections: build_result(words, detections),
        )

    normalized_words = array_remove(
        split(lower_ascii(text_or_empty()), _SEPARATORS), ""
    )
    return with_struct_fields(
        docs,
        let(normalized_words, scan_words),
        ["n_words", "detections", "licenses", "score"],
    )


def _find_signature_matches(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the matches of all signatures that pass the keyword prefilter, sorted by start offset."""
    rule_records = [
        {
            **signature._asdict(),
            "number": rule_idx,
            "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])",
        }
        for rule_idx, signature in enumerate(signatures)
    ]
    rules = from_json(lit(json.dumps(rule_records)), _RULES_TYPE)
    keywords = split(
        lit(
            " ".join(
                sorted(
                    {word for signature in signatures for word in signature.keywords}
                )
            )
        ),
        " ",
    )

    def match_candidate_rules(found_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rules, lambda rule: arrays_overlap(rule["keywords"], found_keywords)
        )
        matches = let(
            array_join(words, " "),
            lambda text: transform(
                candidate_rules, lambda rule: _find_rule_matches(rule, text)
            ),
        )
        return when(size(found_keywords) > 0, sort_array(flatten(matches))).otherwise(
            array()
        )

    return let(array_intersect(words, keywords), match_candidate_rules)


def _find_rule_matches(rule: Column, text: Column) -> Column:
    """Return the matches of `rule` in `text` as word spans.

    Each match is wrapped in `<` and `>`, which never occur in normalized text, to locate its first and last word.
    """

    def build_detection(first_idx: Column, last_idx: Column) -> Column:
        span_fields = first_idx.cast("long").alias("start"), (last_idx + 1).cast(
            "long"
        ).alias("end")
        rule_fields = (
            rule["number"].alias("rule"),
            rule["label"].alias("label"),
            rule["priority"].alias("priority"),
        )
        return struct(*span_fields, *rule_fields)

    def extract_spans(words: Column) -> Column:
        first_indices = F.filter(indices(words), lambda idx: words[idx].startswith("<"))
        last_indices = F.filter(indices(words), lambda idx: words[idx].endswith(">"))
        return zip_with(first_indices, last_indices, build_detection)

    marked_words = split(regexp_replace(text, rule["pattern"], lit("<$0>")), " ")
    return when(
        rlike(text, rule["pattern"]), let(marked_words, extract_spans)
    ).otherwise(array())


def _flag_suppressed_matches(matches: Column) -> Column:
    """Add a `suppressed` flag to each match, comparing only nearby matches to keep the cost linear in their number.

    A rule produces at most one match per start offset. In the sorted array, the distance between overlapping
    matches is therefore at most the maximum match length times the number of rules that matched.
    """

    def is_suppressed_by(match: Column, other: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        wins_tie = (_match_length(other) > _match_length(match)) | (
            other["rule"] < match["rule"]
        )
        same_priority = other["priority"] == match["priority"]
        return (overlaps & (other["priority"] > match["priority"])) | (
            contains & same_priority & wins_tie
        )

    def flag_matches(radius: Column) -> Column:
        def flag_match(match: Column, idx: Column) -> Column:
            nearby_indices = sequence(
                greatest(idx - radius, lit(0)), least(idx + radius, size(matches) - 1)
            )
            return match.withField(
                "suppressed",
                exists(
                    nearby_indices,
                    lambda other_idx: is_suppressed_by(match, matches[other_idx]),
                ),
            )

        return transform(matches, flag_match)

    max_match_length = array_max(transform(matches, _match_length)).cast("int")
    return let(max_match_length * size(array_distinct(matches["rule"])), flag_matches)


def _match_length(match: Column) -> Column:
    return match["end"] - match["start"]

"""License signatures, keyword prefilters and overlap resolution. All notices are synthetic."""

import random
import re

from hypothesis import HealthCheck, given, settings, strategies

from riskloom.llm.license_rules import SIGNATURES, Signature
from riskloom.llm.licenses import scan_licenses
from tests.llm.texts import collect_ordered, create_documents_df, generate_text
from tests.support import get_physical_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Permit licenses and transmit license plates; Mit Freunden.": [],
    "Licensed under the Apache\nLicense, Version 2.0": ["apache-2.0"],
    "under the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "LGPL-2.1+ or GPLv3": ["gpl-3.0", "lgpl-2.1"],
    "CC BY-NC-SA 4.0, the photo CC-BY": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright © 2021 Someone. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "MİT license, MIT License": [],
    "": [],
    None: [],
}


def test_assigns_most_specific_labels_to_notices(spark):
    assert collect_ordered(
        scan_licenses(create_documents_df(spark, list(NOTICES))), "licenses"
    ) == list(NOTICES.values())


def test_every_signature_match_contains_a_prefilter_keyword():
    assert len(set(SIGNATURES)) == len(SIGNATURES) > 200
    for signature in SIGNATURES:

        @settings(
            max_examples=12,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(strategies.from_regex(signature.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(match.split(" ")) & set(signature.keywords), signature

        assert_contains_keyword()


def brute_force_matches(text: str) -> list[tuple]:
    """Run all signatures without keyword prefilters and resolve overlaps by comparing every pair of matches."""
    normalized = b" ".join(
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    ).decode()
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule_id,
            signature.label,
            signature.priority,
        )
        for rule_id, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized, re.ASCII
        )
    )

    def is_suppressed(
        start: int, end: int, rule_id: int, label: str, priority: int
    ) -> bool:
        higher_priority = [
            (other_start, other_end)
            for other_start, other_end, _, _, other_priority in matches
            if other_priority > priority
        ]
        same_priority = [
            (other_start, other_end, other_id)
            for other_start, other_end, other_id, _, other_priority in matches
            if other_priority == priority
        ]
        return any(
            other_start < end and start < other_end
            for other_start, other_end in higher_priority
        ) or any(
            other_start <= start
            and end <= other_end
            and (other_end - other_start, -other_id) > (end - start, -rule_id)
            for other_start, other_end, other_id in same_priority
        )

    return [(*match, is_suppressed(*match)) for match in matches]


def test_prefiltered_scan_matches_brute_force(spark):
    phrases = list(filter(None, NOTICES))
    rng = random.Random(0)
    for signature in SIGNATURES:

        @settings(
            max_examples=2,
            deadline=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            strategies.from_regex(
                re.compile(signature.pattern, re.ASCII), fullmatch=True
            )
        )
        def collect_phrase(match):
            phrases.append(match)

        collect_phrase()
    texts = [
        rng.choice([" ", ", ", " and\n"])
        .join([phrase, *rng.choices(phrases, k=4)])
        .title()
        for phrase in phrases
    ]
    expected = list(map(brute_force_matches, texts))
    assert (
        collect_ordered(scan_licenses(create_documents_df(spark, texts)), "detections")
        == expected
    )
    assert len(
        {match[2] for doc_matches in expected for match in doc_matches}
    ) > 0.95 * len(SIGNATURES)
    assert sum(match[-1] for doc_matches in expected for match in doc_matches) > 100


def test_overlaps_are_resolved_by_priority_then_containment_then_order(spark):
    rules = [
        ("inner", 50, "b c"),
        ("outer", 50, "a b c"),
        ("twin", 50, "a b c"),
        ("crossing", 50, "c d"),
        ("weak", 10, "d e"),
        ("apart", 10, "f"),
    ]
    signatures = [
        Signature(label, priority, (pattern[0],), pattern)
        for label, priority, pattern in rules
    ]
    skipped_signature = Signature("gated", 99, ("absent",), "a b")
    (row,) = scan_licenses(
        create_documents_df(spark, ["x, A-b (c) d e f"]),
        [*signatures, skipped_signature],
    ).collect()
    assert [
        (match.label, match.start, match.end, match.suppressed)
        for match in row.detections
    ] == [
        ("outer", 1, 4, False),
        ("twin", 1, 4, True),
        ("inner", 2, 4, True),
        ("crossing", 3, 5, False),
        ("weak", 4, 6, True),
        ("apart", 6, 7, False),
    ]
    assert (row.n_words, row.licenses, row.score) == (
        7,
        ["apart", "crossing", "outer"],
        0.5,
    )


def test_scans_long_text_with_many_notices_without_truncation(spark):
    text = f"{generate_text(0, 100_000)} {'MIT License, Apache License 2.0; ' * 20_000} WTFPL"
    result_df = scan_licenses(create_documents_df(spark, [text])).selectExpr(
        "size(detections)", "licenses"
    )
    assert result_df.collect() == [(60_001, ["apache-2.0", "mit", "wtfpl"])]


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(1).selectExpr("CAST(id AS STRING) AS text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)

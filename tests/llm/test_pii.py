"""PII detection, checked against regular expressions. All addresses, numbers and secrets here are synthetic."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from riskloom.llm.pii import Scanner, find_pii, mask_pii
from riskloom.llm.pii_parsers import BASIC_RECOGNIZERS, Recognizer
from riskloom.llm.queries import pii_scan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import get_physical_plan

SCANNER = Scanner()
CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@@..-+ ()_%é🙂٣\n:aZ019",
    "25",
    "256",
    "007",
    "1.2",
    "x@y",
    ".org",
    "+49",
    CARD,
    "4111-",
    "1111",
]
CUES = [
    "tel",
    "ssn",
    "token=",
    "http://",
    "de8",
    " road",
    "[at]",
    "Main ",
    "acct",
    "::",
    "555-01",
]


def is_luhn_valid(digits: str) -> bool:
    products = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return (
        sum(
            int(product_digit) for product in products for product_digit in str(product)
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def scan_matches(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in SCANNER.spans(text)]


@given(
    strategies.lists(strategies.sampled_from(FRAGMENTS + CUES), max_size=40).map(
        "".join
    )
)
@settings(deadline=None, max_examples=2000)
def test_basic_pii_matches_reference_and_same_kind_spans_do_not_overlap(text):
    spans = SCANNER.spans(text)
    assert [span for span in spans if span.kind in PATTERNS] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert all(
        left.end <= right.start
        for left, right in zip(spans, spans[1:])
        if left.kind == right.kind
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c@d.e x@y.z.", [("email", "a@b.c"), ("email", "x@y.z")]),
        (
            "1.2.3.4.5.6.7.8 999.1.2.3.4 0001.0.0.255",
            [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "0001.0.0.255")],
        ),
        (f"{CARD}, 5 {CARD} 123, 4111-1111-1111-1112", [("card", CARD)]),
        (
            "+1 (202) 555-0100). +1234567 +1234567890123456",
            [("phone", "+1 (202) 555-0100")],
        ),
        (
            "Account No.: 12-345678, acct 123, accts 12345678",
            [("account", "12-345678")],
        ),
        ("ask @jo_2, not @3pm, @app.route or @cache()", [("handle", "@jo_2")]),
        (
            "DE89 3704 0044 0532 0130 00 and GB82WEST12345698765433",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "from 2001:db8::8a2e:7334: std::vector at 12:30:45",
            [("ipv6", "2001:db8::8a2e:7334")],
        ),
        ("Tel. (030) 555 0100. Hotel 5550100", [("local_phone", "(030) 555 0100")]),
        ("00:1A:2b:3c:4d:5e", [("mac", "00:1A:2b:3c:4d:5e")]),
        (
            'ACCESS_TOKEN = "0f3a9c77", password: forgotten. A token 0f3a9c77',
            [("secret", "0f3a9c77")],
        ),
        (
            "jo [AT] example [dot] org, look (at) this",
            [("spelled_email", "jo [AT] example [dot] org")],
        ),
        ("SSN: 123-45-6789, ssn 666-45-6789", [("ssn", "123-45-6789")]),
        (
            "at 221 Old Mill Road, not 12 on the road or 3 Big Roads",
            [("street", "221 Old Mill Road")],
        ),
        (
            "(see https://example.org/a_(b)), http://.",
            [("url", "https://example.org/a_(b)")],
        ),
        ("sftp://jo:pw@host/", [("login", "jo:pw"), ("url", "sftp://jo:pw@host/")]),
    ],
)
def test_detects_each_pii_kind_without_false_positives(text, expected):
    assert scan_matches(text) == expected


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "+1",
        "a:",
        ":",
        "http://",
        "token=",
        "de8",
        "1 A road ",
        "tel ",
        "a",
    ],
)
def test_long_adversarial_texts_take_linear_time(unit):
    text = unit * 50_000 + ".1.1.1 jo@example.org"
    assert ("email", "jo@example.org") in scan_matches(text)


def test_offsets_count_code_points_and_plain_text_has_no_pii(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 2000), "🙂 İé jo@example.org"]
    result_df = find_pii(create_documents_df(spark, texts))
    assert collect_ordered(result_df, "pii") == [[]] * (len(texts) - 1) + [
        [("email", 5, 19)]
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_masking_merges_overlaps_and_changes_nothing_else(spark):
    texts = [None, "", "clean", "é jo@10.0.0.1 or http://jo:pw@example.org/x."]
    masked_df = mask_pii(
        create_documents_df(spark, texts).selectExpr("*", "doc_id AS masked")
    )
    assert masked_df.columns == ["doc_id", "text", "masked"]
    assert collect_ordered(masked_df, "text") == [*texts[:3], "é <email> or <url>."]
    assert mask_pii(table(spark, [])).collect() == []


def test_supports_custom_recognizers(spark):
    badge_recognizer = Recognizer(
        "badge",
        ("badge-",),
        lambda hit: (hit.start, hit.end + 4),
        lambda text: text[-4:].isdigit(),
    )
    result_df = find_pii(
        create_documents_df(spark, ["BADGE-0042, badge-none"]),
        [*BASIC_RECOGNIZERS, badge_recognizer],
    )
    assert collect_ordered(result_df, "pii") == [[("badge", 0, 10)]]
    with pytest.raises(ValueError, match="at least one anchor"):
        Scanner([])


def test_query_matches_reference_on_sample_corpus(spark, medium_dir):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .fill_null("")
        .to_pylist()
    )
    report_df = pii_scan(spark, medium_dir)
    for text, (*counts, digest, serialized_spans) in zip(
        texts, collect_ordered(report_df, *report_df.columns[1:]), strict=True
    ):
        spans = reference_spans(text)
        basic_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(
            basic_spans.encode()
        ).hexdigest() and serialized_spans.startswith(basic_spans)

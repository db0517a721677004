"""Tests for text quality metrics against a Python reference, and for cascade ordering and short-circuiting."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from riskloom.llm.quality import (
    RULES,
    TOO_SHORT,
    Rule,
    CascadeStep,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    create_documents_df,
    generate_text,
)
from tests.support import get_physical_plan

UNSCALED_STEPS = [CascadeStep(rule, 1.0, 0.0) for rule in RULES]
CLEAN = generate_text(0, 120)
LINES = [generate_text(seed, 10) for seed in range(8)]
# Maps each rule name to a text constructed to fail that rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": " ".join([generate_text(0, 30)] * 2),
    "odd_word_length": CLEAN.replace(" ", "ationalistically "),
    "symbols": CLEAN.replace(" ", "# "),
    "few_letters": CLEAN.replace(" ", "1234 "),
    "capitals": CLEAN.upper(),
    "exclamations": CLEAN.replace(" ", "! "),
    "repeated_lines": CLEAN + "\nmenu" * 5,
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "teasers": "...\n".join(LINES),
    "placeholder": f"{CLEAN} Lorem ipsum",
}


def measured(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    repetitive_texts = [generate_text(seed, 9 * seed, 4) for seed in range(9)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a\n\na\n \na\r\na",
        generate_text(1, 200_000, 2000),
        *repetitive_texts,
    ]
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_df = evaluate_quality(
        create_documents_df(spark, texts), UNSCALED_STEPS, metric_names
    )
    assert collect_ordered(result_df, *metric_names) == [
        measured(text or "") for text in texts
    ]


def test_each_rule_rejects_matching_text(spark):
    result_df = evaluate_quality(
        create_documents_df(
            spark, [*LOW_QUALITY_TEXTS.values(), None, CLEAN, generate_text(0, 50)]
        ),
        UNSCALED_STEPS,
    )
    expected = [
        *((name, False) for name in LOW_QUALITY_TEXTS),
        ("too_short", False),
        (None, True),
        (None, True),
    ]
    assert collect_ordered(result_df, "rejected_by", "kept") == expected


def test_planned_rule_order_preserves_filter_results(spark):
    docs_df = create_documents_df(spark, [CLEAN, *LOW_QUALITY_TEXTS.values(), None])
    cascade = plan_cascade(docs_df)
    assert sorted(step.rule.name for step in cascade) == sorted(LOW_QUALITY_TEXTS)
    assert drop_low_quality(docs_df, cascade).collect() == [(0, CLEAN)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, TOO_SHORT.rejects) for name in ("dear", "shadowed", "cheap", "idle")
    ]
    pattern_counts = {
        (True, False, False, False): 40,
        (False, True, True, False): 30,
        (False,) * 4: 30,
    }
    steps = order_rules(rules, [10, 2, 1, 1], pattern_counts)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 0.3),
        ("dear", 40 / 70),
        ("idle", 0),
        ("shadowed", 0),
    ]


def test_rule_order_is_stable_on_ties():
    assert [step.rule for step in order_rules(RULES, [1] * len(RULES), {})] == list(
        RULES
    )


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule("trap", lambda metrics: raise_error(metrics.text).isNull())
    cascade = [CascadeStep(TOO_SHORT, 1, 1), CascadeStep(raising_rule, 1, 0)]
    assert collect_ordered(
        evaluate_quality(create_documents_df(spark, ["short"]), cascade), "rejected_by"
    ) == ["too_short"]
    assert (
        drop_low_quality(create_documents_df(spark, ["short"]), cascade).collect() == []
    )


@pytest.mark.parametrize("cascade", [UNSCALED_STEPS, UNSCALED_STEPS[::-1]])
@pytest.mark.parametrize(
    "apply",
    [
        drop_low_quality,
        partial(evaluate_quality, report=("n_dup_lines", "n_repeat_words")),
    ],
)
def test_word_and_line_splits_are_computed_once(spark, apply, cascade):
    assert (
        get_physical_plan(
            apply(spark.range(1).selectExpr("CAST(id AS STRING) AS text"), cascade)
        ).count("split(")
        == 2
    )


def test_quality_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        evaluate_quality(
            spark.range(1).selectExpr("CAST(id AS STRING) AS text"), UNSCALED_STEPS
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)

"""Text quality rules in a short-circuit cascade, ordered by rejection rate per unit cost.

Everything here is Spark SQL: no Python runs on the executors, and evaluating the rules needs no shuffle.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.llm.batches import TEXT, text_or_empty, with_struct_fields
from riskloom.llm.expressions import let
from riskloom.llm.text_measures import Formula, Measures
from riskloom.runtime import materialize

# Lower bound on a rule's measured cost, since shorter timings are indistinguishable from job startup noise.
MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over a text's measures."""

    name: str
    rejects: Formula


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)

# Most thresholds follow Rae et al. (2021) and Raffel et al. (2020), excluding their English-only rules.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(3, 10),
    ),
    Rule("symbols", lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    Rule("few_letters", lambda m: m["n_letters"] < 0.6 * m["word_chars"]),
    Rule("capitals", lambda m: m["n_capitals"] > 0.4 * m["word_chars"]),
    Rule("exclamations", lambda m: m["n_exclamations"] > 0.25 * m["n_words"]),
    Rule("repeated_lines", lambda m: m["n_dup_lines"] > 0.5 * m["n_lines"]),
    Rule(
        "bullet_list",
        lambda m: m["n_bullet_lines"] > greatest(0.9 * m["n_lines"], lit(2)),
    ),
    Rule(
        "teasers",
        lambda m: m["n_ellipsis_lines"] > greatest(0.3 * m["n_lines"], lit(2)),
    ),
    Rule(
        "placeholder",
        lambda m: m.text.contains("Lorem ipsum") | m.text.contains("lorem ipsum"),
    ),
)


class CascadeStep(NamedTuple):
    """A rule, its runtime in `seconds` on the sample, and its rejection rate among the sample texts that reach it."""

    rule: Rule
    seconds: float
    selectivity: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> list[CascadeStep]:
    """Order the rules by profiling their cost and rejections on a random sample of about `sample_rows` texts.

    The sample only affects rule order, and hence runtime and the reported reason. It never changes which texts pass.
    """
    texts = docs.select(text_or_empty().alias(TEXT))
    sample = materialize(
        texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0).repartition(
            4
        )
    )
    predicates = [
        coalesce(rule.rejects(Measures(col(TEXT))), lit(False)) for rule in rules
    ]
    pattern_counts = sample.groupBy(array(*predicates)).count().collect()
    overhead = _time_condition(sample, col(TEXT) == "")
    costs = [
        max(_time_condition(sample, predicate) - overhead, MIN_SECONDS)
        for predicate in predicates
    ]
    return order_rules(
        rules, costs, {tuple(pattern): n for pattern, n in pattern_counts}
    )


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    pattern_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Greedily order the rules by rejections per unit cost among the texts not yet rejected.

    `pattern_counts` counts the texts for each combination of rule results, so a rule gets no credit for texts that an
    earlier one rejects. Counts are smoothed by 0.5 to order rules with no rejections by cost. Ties keep input order.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_rejected = {
            i: sum(n for pattern, n in pattern_counts.items() if pattern[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (n_rejected[i] + 0.5) / costs[i])
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                n_rejected[best] / max(sum(pattern_counts.values()), 1),
            )
        )
        remaining.remove(best)
        pattern_counts = {
            pattern: n for pattern, n in pattern_counts.items() if not pattern[best]
        }
    return steps


def evaluate_quality(
    docs: DataFrame,
    cascade: Sequence[CascadeStep],
    report: Sequence[str] = ("n_words",),
) -> DataFrame:
    """Add the measures named in `report`, `kept`, and `rejected_by` (the first rule in `cascade` to reject the text).

    Each measure is computed at most once per text. Measures not in `report` are computed only for texts that reach a
    rule that needs them. All measures are 0 for a null or empty text, so `RULES` reject it as too short.
    """

    def build_result(measures: Measures) -> Column:
        report_cols = [measures[name].alias(name) for name in report]
        return let(
            _first_rejection(measures, cascade),
            lambda reason: struct(
                *report_cols, reason.isNull().alias("kept"), reason.alias("rejected_by")
            ),
        )

    def evaluate_text(text: Column) -> Column:
        return Measures(text).sharing(
            list(map(itemgetter, report)),
            [step.rule.rejects for step in cascade],
            build_result,
        )

    return with_struct_fields(
        docs, let(text_or_empty(), evaluate_text), [*report, "kept", "rejected_by"]
    )


def drop_low_quality(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Keep the rows that pass every rule, with their columns unchanged."""
    return docs.filter(
        let(
            text_or_empty(), lambda text: _first_rejection(Measures(text), cascade)
        ).isNull()
    )


def _first_rejection(measures: Measures, cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects the text, or null.

    Each rule is nested in the previous rule's `otherwise`, so it can reuse the measures already computed.
    """
    if not cascade:
        return lit(None).cast("string")
    rule = cascade[0].rule
    remaining_steps = cascade[1:]

    def apply_rule(measures: Measures) -> Column:
        return when(rule.rejects(measures), rule.name).otherwise(
            _first_rejection(measures, remaining_steps)
        )

    return measures.sharing(
        [rule.rejects], [step.rule.rejects for step in remaining_steps], apply_rule
    )


def _time_condition(sample: DataFrame, condition: Column) -> float:
    """Time a job that evaluates `condition` on the sample, taking the faster of two runs to exclude compilation."""
    durations = []
    for _ in range(2):
        writer = sample.select(condition).write.format("noop").mode("append")
        start_time = time.perf_counter()
        writer.save()
        durations.append(time.perf_counter() - start_time)
    return min(durations)

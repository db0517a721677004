"""Detect and mask personally identifiable information (PII) using anchor expansion.

One Aho-Corasick automaton finds the anchors for all PII types in a single pass: at signs, URL schemes, number
prefixes and keywords such as "account number". Each type's parser runs only at those matches to find the bounds of a
candidate, which is then validated with checksums or range checks.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from riskloom.llm.batches import TEXT, annotate, apply_batch_udf
from riskloom.llm.pii_parsers import RECOGNIZERS, AnchorMatch, Recognizer
from riskloom.runtime import ship_package


class Span(NamedTuple):
    """A PII match of type `kind` at `text[start:end]`."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Scanner:
    """Scans text for the PII types defined by `recognizers`.

    Candidates of the same type are matched left to right and never overlap. A candidate that fails validation is
    discarded entirely, and its substrings are not retried. Spans of different types may overlap.
    """

    recognizers: Sequence[Recognizer] = RECOGNIZERS

    def __post_init__(self):
        if not any(recognizer.anchors for recognizer in self.recognizers):
            raise ValueError("A scanner needs at least one anchor.")

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in `text`, ordered by recognizer and then by start offset."""
        min_starts = [0] * len(self.recognizers)
        spans_by_recognizer = [[] for _ in self.recognizers]
        # Lowercasing as bytes affects only A-Z, which preserves character offsets.
        for last_pos, (length, recognizer_indices) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            anchor_start = last_pos + 1 - length
            for index in recognizer_indices:
                if anchor_start < min_starts[index]:
                    continue
                recognizer = self.recognizers[index]
                if bounds := recognizer.expand(
                    AnchorMatch(text, anchor_start, last_pos + 1, min_starts[index])
                ):
                    min_starts[index] = bounds[1]
                    if recognizer.is_valid(text[slice(*bounds)]):
                        spans_by_recognizer[index].append(
                            Span(recognizer.kind, *bounds)
                        )
        return [span for spans in spans_by_recognizer for span in spans]

    def masked(self, text: str) -> str:
        """Replace each span with `<kind>`. Overlapping spans merge and take the type of the earliest, then longest."""
        parts, pos = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= pos:
                parts += text[pos:start], f"<{kind}>"
            pos = max(pos, end)
        return "".join([*parts, text[pos:]])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        indices_by_anchor = defaultdict(list)
        for index, recognizer in enumerate(self.recognizers):
            for anchor in recognizer.anchors:
                indices_by_anchor[anchor].append(index)
        automaton = ahocorasick.Automaton()
        for anchor, recognizer_indices in indices_by_anchor.items():
            automaton.add_word(anchor, (len(anchor), recognizer_indices))
        automaton.make_automaton()
        return automaton


def find_pii(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Add a `pii` column with the `kind`, `start` and `end` of each span a `Scanner` finds, without a shuffle.

    Offsets are zero-based code point indices, and `end` is exclusive. A null or empty text has no spans.
    """
    scanner = Scanner(recognizers)
    schema = "pii array<struct<kind: string, start: long, end: long>>"
    return annotate(
        docs, lambda texts: [[scanner.spans(text.decode()) for text in texts]], schema
    )


def mask_pii(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Replace the PII in each text with `<kind>` placeholders. Nulls are preserved and no columns are added."""
    ship_package(docs.sparkSession)
    scanner = Scanner(recognizers)
    masked = apply_batch_udf(
        lambda texts: [[scanner.masked(text.decode()) for text in texts]],
        "masked string",
    )["masked"]
    return docs.withColumn(TEXT, when(col(TEXT).isNotNull(), masked))

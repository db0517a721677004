"""Measures of a text's length, noise and repetition, as Spark SQL expressions that need no shuffle."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.expressions import indices, let

REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Measures:
    """Looks up the `MEASURES` and `INTERMEDIATES` of a non-null `text` by name.

    Values in `known` are reused. Every other lookup is recorded in `computed`, after its dependencies.
    """

    text: Column
    known: Mapping[str, Column] = field(default_factory=dict)
    computed: list[str] = field(default_factory=list)

    def __getitem__(self, name: str) -> Column:
        if name in self.known:
            return self.known[name]
        value = (
            INTERMEDIATES[name](self)
            if name in INTERMEDIATES
            else MEASURES[name](self).cast("long")
        )
        self.computed.append(name)
        return value

    def needed_by(self, formulas: Iterable["Formula"]) -> list[str]:
        """Return the names of the values that the formulas would compute, with one entry per computation."""
        tracer = Measures(self.text, self.known)
        for formula in formulas:
            formula(tracer)
        return tracer.computed

    def sharing(
        self,
        current: Sequence["Formula"],
        downstream: Sequence["Formula"],
        body: "Formula",
    ) -> Column:
        """Evaluate `body` with common subexpressions computed once.

        A value is shared if the `current` formulas need it and it is used again in `current` or `downstream`.
        """
        dependencies = self.needed_by(current)
        n_uses = Counter(dependencies + self.needed_by(downstream))
        return self._binding(
            [name for name in dict.fromkeys(dependencies) if n_uses[name] > 1], body
        )

    def _binding(self, names: Sequence[str], body: "Formula") -> Column:
        if not names:
            return body(self)
        name, *remaining = names
        return let(
            self[name],
            lambda value: Measures(self.text, {**self.known, name: value})._binding(
                remaining, body
            ),
        )


Formula = Callable[[Measures], Column]


def extract_words(text: Column) -> Column:
    """Split the text on ASCII whitespace into an array of non-empty words."""
    return Measures(text)["words"]


def _char_count_formula(character_class: str) -> Formula:
    return lambda m: length(regexp_replace(m.text, f"[^{character_class}]+", ""))


def _n_ellipsis_lines(text: Column) -> Column:
    """Count lines ending in an ellipsis. Few texts contain one, so a much cheaper substring check guards the regex."""
    n_lines = regexp_count(text, lit(r"(?m)(\.\.\.|…)\h*$"))
    return when(text.contains("...") | text.contains("…"), n_lines).otherwise(0)


def _n_equal_to_previous(ordered: Column) -> Column:
    return size(F.filter(ordered, lambda x, i: x == get(ordered, i - 1)))


def _filter_duplicates_by_key(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that share their key with an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return (key(element) == key(get(ordered, index - 1))) | (
            key(element) == key(get(ordered, index + 1))
        )

    return F.filter(ordered, is_duplicate)


def _n_repeat_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur at least twice.

    Each n-gram's hash (high bits) and position (low bits) are packed into an integer, and sorting these finds the few
    candidates cheaply. Sorting the candidates by their actual words then rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gaps, lit(0), lambda total, gap: total + gap)

    starts = F.slice(
        indices(words), 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    )
    packed_keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = let(
        sort_array(packed_keys),
        lambda ordered: _filter_duplicates_by_key(ordered, lambda x: shiftright(x, 32)),
    )
    ngrams = sort_array(transform(candidates, unpack_ngram))
    repeats = let(
        ngrams,
        lambda ordered: _filter_duplicates_by_key(
            ordered, lambda ngram: ngram["words"]
        ),
    )
    return let(sort_array(repeats["start"]), count_covered_words)


# Intermediate values shared by several measures. Normalizing the less common whitespace characters to spaces lets
# words be split and counted without a regex. Blank lines are excluded.
INTERMEDIATES: dict[str, Formula] = {
    "spaced": lambda m: regexp_replace(m.text, r"[\x09-\x0D]", " "),
    "words": lambda m: array_remove(split(m["spaced"], " "), ""),
    "lines": lambda m: F.filter(
        split(m.text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    ),
}

MEASURES: dict[str, Formula] = {
    "n_words": lambda m: size(m["words"]),
    "word_chars": lambda m: length(replace(m["spaced"], lit(" "))),
    "n_symbols": _char_count_formula("#*$%&|<>"),
    "n_letters": lambda m: length(m.text)
    - length(regexp_replace(m.text, r"[\p{L}\p{M}]+", "")),
    "n_capitals": _char_count_formula(r"\p{Lu}"),
    "n_exclamations": lambda m: octet_length(m.text)
    - octet_length(replace(m.text, lit("!"))),
    "n_lines": lambda m: size(m["lines"]),
    "n_dup_lines": lambda m: let(sort_array(m["lines"]), _n_equal_to_previous),
    "n_bullet_lines": lambda m: size(
        F.filter(m["lines"], lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
    ),
    "n_ellipsis_lines": lambda m: _n_ellipsis_lines(m.text),
    "n_repeat_words": lambda m: let(m["words"], _n_repeat_words),
}

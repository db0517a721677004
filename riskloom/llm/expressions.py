"""Helpers for the operators that are written entirely in Spark SQL functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, transform, translate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark inlines an expression everywhere it is referenced. Inside the lambda of an array function, it would be
    re-evaluated for every element, making the cost quadratic in the length of the text.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array, or an empty array if the input is empty."""
    return F.slice(sequence(lit(0), size(array)), 1, size(array))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Helpers for building safely escaped Spark SQL expressions.

Operators that touch hundreds of columns write their expressions as SQL: one string costs one call into the
JVM, where the same expression built from `Column` objects costs dozens.
"""

import math
import re

Scalar = str | int | float | None

_NEEDS_NO_ESCAPING = re.compile(r"[\w :.\-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote `name` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar | list[Scalar]) -> str:
    """Format `value` as a SQL literal.

    Strings with special characters are hex-encoded, so that neither the parser's escaping rules nor its `${...}`
    substitution can reinterpret a value that came from the data.
    """
    if value is None:
        return "NULL"
    if isinstance(value, list):
        return f"array({', '.join(map(literal, value))})"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, int):
        return str(value)
    if _NEEDS_NO_ESCAPING.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def random_bucket(key: str, n_buckets: int, seed: int) -> str:
    """Return a SQL expression that hashes the key and seed to a bucket from 0 to `n_buckets - 1`.

    Unlike `rand`, it does not depend on row order or partitioning, so it is deterministic across reruns and task
    retries.
    """
    return f"CAST(pmod(xxhash64({seed}, {quote(key)}), {n_buckets}) AS INT)"

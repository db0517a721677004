"""A size-bounded Bloom filter that drops non-matching rows before a join's shuffle."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from riskloom.functions.sql import quote
from riskloom.runtime import materialize

# Gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16
MAX_HASHES = 6
PAGE_WORDS = 64
# The size of a page's words plus the per-row overhead of a broadcast hash table.
PAGE_BYTES = 8 * PAGE_WORDS + 64

_PAGE, _WORDS = "_bloom_page", "_bloom_words"


@dataclass(frozen=True)
class BloomFilter:
    """Parameters of a blocked Bloom filter: each key sets `n_hashes` bits of one 64-bit word (Putze et al., 2007).

    The filter is built and probed entirely in SQL. Words are grouped into pages, one per row, so it can be built in
    parallel.
    """

    n_pages: int
    n_hashes: int

    @classmethod
    def within(cls, n_keys: int, max_bytes: int) -> "BloomFilter | None":
        """Size a filter for `n_keys` within `max_bytes`. Return None if that allows less than one bit per key."""
        page_bits = 64 * PAGE_WORDS
        n_keys = max(n_keys, 1)
        n_pages = min(
            math.ceil(n_keys * BITS_PER_KEY / page_bits), max_bytes // PAGE_BYTES
        )
        bits_per_key = n_pages * page_bits / n_keys
        return (
            cls(n_pages, min(MAX_HASHES, math.ceil(bits_per_key / 2)))
            if bits_per_key >= 1
            else None
        )

    def pages(self, build_df: DataFrame, key: str) -> DataFrame:
        """Build the filter's pages from the keys of `build_df`. Pages are partially aggregated before the shuffle."""
        page, word, mask = self._address(key)
        masks_df = build_df.selectExpr(
            f"{page} AS {_PAGE}", f"{word} AS word", f"{mask} AS bits"
        )
        words_sql = ", ".join(
            f"bit_or(IF(word = {index}, bits, 0L))" for index in range(PAGE_WORDS)
        )
        return materialize(
            masks_df.groupBy(_PAGE).agg(expr(f"array({words_sql}) AS {_WORDS}"))
        )

    def screen(self, probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
        """Filter `probe_df`, without shuffling it, to rows whose key is in `build_df`, plus a few false positives.

        The join key must have the same type on both sides.
        """
        return self._probe(probe_df, build_df, key, "left_semi")

    def flag(
        self, probe_df: DataFrame, build_df: DataFrame, key: str, flag_col: str
    ) -> DataFrame:
        """Add the boolean column `flag_col`, which is true for the rows that `screen` would keep."""
        return (
            self._probe(probe_df, build_df, key, "left")
            .withColumn(flag_col, col(_PAGE).isNotNull())
            .drop(_PAGE, _WORDS)
        )

    def _probe(
        self, probe_df: DataFrame, build_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        page, word, mask = self._address(key)
        may_match = expr(f"{_PAGE} = {page} AND (~{_WORDS}[{word}] & ({mask})) = 0")
        return probe_df.join(broadcast(self.pages(build_df, key)), may_match, how)

    def _address(self, key: str) -> tuple[str, str, str]:
        """Return SQL expressions for a key's page index, word index within the page, and bitmask within the word."""
        word, *bit_positions = (
            f"int(shiftright(xxhash64(1, {quote(key)}), {6 * n}) & 63)"
            for n in range(self.n_hashes + 1)
        )
        mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        return f"pmod(xxhash64(0, {quote(key)}), {self.n_pages})", word, mask

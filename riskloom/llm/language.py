"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are interleaved, one bit per language
in every cell, so a few lookups and a bitwise AND return all the languages that contain an n-gram.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskloom.llm.arrays import (
    HASH_MULTIPLIER,
    KeyIndex,
    hash_to_bucket,
    mix_hashes,
    offsets_to_segment_ids,
    iter_batch_slices,
    sum_segments,
)
from riskloom.llm.batches import (
    BATCH_BYTES,
    TEXT,
    annotate,
    as_bytes,
    share,
    text_or_empty,
)
from riskloom.llm.words import (
    SPACE,
    to_code_points,
    build_case_folding_table,
    major_unicode_categories,
)
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.runtime import materialize, ship_package

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
# With 12 cells per n-gram and two hashes, the fullest filter has a false positive rate of 2.4%.
CELLS_PER_GRAM = 12
N_HASHES = 2
# Size limit for the broadcast filters, enough for at least 170 languages.
MAX_FILTER_BYTES = 1 << 28
# A task flushes its partial counts once it holds more than this many distinct n-grams.
MAX_COUNTED_GRAMS = 2_000_000

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for `languages`: bit `k % 8` of `cells[k // 8, c]` is cell `c` of language `k`."""

    languages: tuple[str, ...]
    cells: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each filter, estimated from its fill ratio."""
        n_set = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.cells]
        )
        return (n_set[: len(self.languages)] / self.cells.shape[1]) ** N_HASHES

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bitmask of the languages that contain each n-gram, with one row per eight languages."""
        return np.bitwise_and.reduce(
            [
                self.cells.take(indices, axis=1)
                for indices in _iter_bloom_indices(ngrams, self.cells.shape[1])
            ]
        )

    def predict(self, texts: Sequence[bytes]) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        code_points, text_ids, has_letter = _normalize_texts(texts)
        ngram_counts = np.zeros(len(texts))
        hits = np.zeros((len(texts), 8 * len(self.cells)))
        for ngrams, ngram_text_ids in _grams(code_points, text_ids):
            ngram_counts += np.bincount(ngram_text_ids, minlength=len(texts))
            for plane, masks in enumerate(self.masks(ngrams)):
                histogram = np.bincount(
                    ngram_text_ids << 8 | masks, minlength=len(texts) << 8
                ).reshape(-1, 256)
                hits[:, 8 * plane : 8 * plane + 8] += histogram @ _BITS_OF_BYTE
        fp_rates = self.false_positive_rates
        scores = (
            hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1)[:, None] - fp_rates
        ) / (1 - fp_rates)
        best_indices = np.where(has_letter, scores.argmax(axis=1), -1)
        labels = np.array([*self.languages, UNDETERMINED], object)
        return labels[best_indices].tolist(), scores.max(axis=1).clip(0, 1) * has_letter


def learn_language_filters(
    docs: DataFrame,
    label_col: str = "lang",
    min_share: float = 1e-6,
    min_dominance: float = 0.5,
    max_bytes: int = MAX_FILTER_BYTES,
) -> LanguageFilters:
    """Build a Bloom filter of characteristic n-grams for each language, from texts with a non-null `label_col`.

    An n-gram is selected if its relative frequency in the language is at least `min_share`, and at least
    `min_dominance` times its highest relative frequency in any language. With both at 0, a filter holds every n-gram
    seen in its language's texts, including quotations. The first threshold caps a filter at `1 / min_share` n-grams,
    so the model size scales with the number of languages rather than with the corpus.

    Filter size depends only on the number of selected n-grams. Raises `ValueError` if it would exceed `max_bytes`.
    """
    ship_package(docs.sparkSession)
    labelled_df = docs.select(
        col(label_col).cast("string").alias("lang"), text_or_empty().alias(TEXT)
    ).dropna()
    counts_df = labelled_df.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts_df = materialize(
        counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals_lookup = Lookup.measured(
        counts_df.groupBy("lang").agg(F.sum("n").alias("total")), "lang"
    )
    frequencies_df = join_lookups(counts_df, [totals_lookup]).withColumn(
        "share", col("n") / col("total")
    )
    frequencies_df = frequencies_df.filter(col("share") >= min_share)
    frequencies_df = frequencies_df.withColumn(
        "best", F.max("share").over(Window.partitionBy("gram"))
    )
    selected_df = materialize(
        frequencies_df.filter(col("share") >= min_dominance * col("best")).select(
            "lang", "gram"
        )
    )

    n_languages, max_ngrams = (
        selected_df.groupBy("lang").count().agg(count("*"), F.max("count")).first()
    )
    n_planes = math.ceil(n_languages / 8)
    n_cells = max(1024, CELLS_PER_GRAM * (max_ngrams or 0))
    if n_planes * n_cells > max_bytes:
        raise ValueError(
            f"The filters need {n_planes * n_cells} bytes; raise max_bytes or min_share."
        )
    filters = selected_df.groupBy("lang").applyInArrow(
        lambda group: _build_bloom_filter(group, n_cells), "lang string, bits binary"
    )
    filters = sorted(filters.collect())
    cells = np.zeros((n_planes, n_cells), np.uint8)
    for lang_idx, row in enumerate(filters):
        cells[lang_idx // 8] |= (
            np.unpackbits(np.frombuffer(row.bits, np.uint8), count=n_cells)
            << lang_idx % 8
        )
    return LanguageFilters(tuple(row.lang for row in filters), cells)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, the language with the highest n-gram hit rate for each text, and that rate as `score`.

    Hit rates are corrected for each filter's false positives. Ties go to the language that sorts first. A text that
    is null or has no letters gets `und` and score 0, as does every text if `filters` contains no languages.
    """
    broadcast_filters = share(docs.sparkSession, filters)
    return annotate(
        docs,
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )


def _normalize_texts(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts, pad them with spaces and collapse each run of separators to a single space.

    Returns the code points, the text index of each code point, and a mask of the texts that contain a letter.
    """
    characters = to_code_points([b" " + text + b" " for text in texts])
    has_letter = (
        sum_segments(
            major_unicode_categories().view(np.uint8)[characters.values] == ord("L"),
            characters.offsets,
        )
        > 0
    )
    code_points = build_case_folding_table("LM")[characters.values]
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[characters.offsets[:-1]] = True
    return (
        code_points[keep_mask].astype(np.uint64),
        offsets_to_segment_ids(characters.offsets)[keep_mask],
        has_letter,
    )


def _grams(
    code_points: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each order in `NGRAM_ORDERS`."""
    hashes = code_points
    for order in range(2, max(NGRAM_ORDERS) + 1):
        hashes = hashes[:-1] * HASH_MULTIPLIER + code_points[order - 1 :]
        if order in NGRAM_ORDERS:
            in_same_text = text_ids[: len(hashes)] == text_ids[order - 1 :]
            yield hashes[in_same_text], text_ids[: len(hashes)][in_same_text]


def _iter_bloom_indices(ngrams: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    hashes = mix_hashes(ngrams)
    for _ in range(N_HASHES):
        yield hash_to_bucket(hashes, n_cells)
        hashes = hashes * HASH_MULTIPLIER


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts by language within a task, so that only distinct n-grams are shuffled."""
    counts_by_lang: dict[str, tuple[KeyIndex, np.ndarray]] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, (index, counts) = counts_by_lang.popitem()
            ngrams = index.keys.view(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch[TEXT].filter(pc.equal(batch["lang"], lang))
            for batch_slice in iter_batch_slices(
                pc.binary_length(texts).to_numpy(), BATCH_BYTES
            ):
                index, counts = counts_by_lang.get(lang) or (
                    KeyIndex(),
                    np.zeros(0, np.int64),
                )
                for ngrams, _ in _grams(
                    *_normalize_texts(as_bytes(texts[batch_slice]))[:2]
                ):
                    ngram_ids, new_entries = index.intern(ngrams)
                    counts = np.pad(counts, (0, len(new_entries))) + np.bincount(
                        ngram_ids, minlength=len(index)
                    )
                counts_by_lang[lang] = index, counts
                if (
                    sum(len(index) for index, _ in counts_by_lang.values())
                    > MAX_COUNTED_GRAMS
                ):
                    yield from flush_counts()
    yield from flush_counts()


def _build_bloom_filter(ngrams: pa.Table, n_cells: int) -> pa.Table:
    is_set = np.zeros(n_cells, bool)
    for indices in _iter_bloom_indices(
        ngrams["gram"].to_numpy().view(np.uint64), n_cells
    ):
        is_set[indices] = True
    return pa.table(
        {"lang": ngrams["lang"][:1], "bits": [np.packbits(is_set).tobytes()]}
    )

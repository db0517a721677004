"""Synthetic texts and DataFrame helpers for tests."""

import random

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "  Two  words \n",
    "It's we'll they'RE 'tis o'clock ''s\n'd x'",
    "naïve café — 東京タワー 🙂👩‍👩‍👧 ǰ J̌ İ ΟΔΟΣ",
    "no break   wide 　 \x85 \x1c\x00 spaces   x",
    "<|endoftext|> inside <|endoftext|><|startoftext|>,  <|ENDOFTEXT|> a  <|endoftext|>",
    "12345 67.8e9 ½ ①, #$%&*<>| ...!!!",
    "b" + "a" * 3001,
    "the same words again " * 400,
]

_PARTS = [
    *"aestl'.,! \n\t1-é東🙂  ́J̌",
    "  ",
    "ll",
    "re",
    " the",
    "ing",
    "<|endoftext|>",
    "a" * 70,
]
tricky_texts = strategies.lists(
    strategies.lists(strategies.sampled_from(_PARTS), max_size=40).map("".join),
    max_size=5,
)
any_texts = strategies.lists(strategies.text(max_size=60), max_size=5)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random four-letter words from a vocabulary of `vocab_size` words."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(
        "".join(chr(97 + word_id // 26**position % 26) for position in range(4))
        for word_id in word_ids
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by `doc_id`, as tuples if multiple columns are given."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]

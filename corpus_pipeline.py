"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the documents output by the previous stage, and the input table directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.functions.columns import checksum
from riskloom.llm import byte_bpe
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from riskloom.llm.quality import drop_low_quality, plan_cascade
from riskloom.llm.queries import (
    MULTILINGUAL_RANKS,
    read_documents,
    read_benchmark_items,
)
from riskloom.llm.substrings import remove_repeats
from riskloom.llm.tokenizing import get_tokenizer_path
from riskloom.runtime import stable_digest, new_scratch_path, load_or_compute


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return drop_low_quality(docs, plan_cascade(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-word span that also occurs in an earlier document, and recompute `n_chars`.

    Documents that lose all their words are dropped. Rows with null or empty text, or with no id, are unchanged.
    """
    deduplicated = remove_repeats(docs, min_words=50)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE, returning `doc_id`, `ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the ids decode back to the original text. Null text is encoded as an empty string.
    """
    bpe = byte_bpe.ByteBpe.from_file(get_tokenizer_path(MULTILINGUAL_RANKS))
    return byte_bpe.encode(docs, bpe, ["ids", "decoded_bytes"]).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded_bytes = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, run_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet in the shared directory.

    If `run_folder` is set, a restarted run skips completed stages. Checkpoints are keyed by a checksum of the
    documents and the benchmark, so changed inputs trigger a full recompute. The checksum costs one extra scan.
    """
    docs = read_documents(spark, sf_dir)
    checkpoint_dir = new_scratch_path(spark, "corpus")
    if run_folder:
        tables = docs, read_benchmark_items(spark, sf_dir)
        fingerprints = [
            (table.dtypes, table.select(checksum(table)).first()) for table in tables
        ]
        checkpoint_dir = f"{run_folder}/inputs-{stable_digest(fingerprints)}"
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs

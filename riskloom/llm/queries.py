"""Predefined queries over a folder with the tables `documents`, `labels` and `benchmark`.

Each query applies one operator to the corpus and returns one row per document, with large outputs replaced by hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from riskloom.llm import byte_bpe, quality, token_store
from riskloom.llm.batches import ID, TEXT, text_or_empty
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.fill_in_middle import fill_in_middle
from riskloom.llm.language import identify_language, learn_language_filters
from riskloom.llm.license_rules import FAMILY_NAMES, SIGNATURES
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from riskloom.llm.periodic_runs import find_runs, most_repeated_run
from riskloom.llm.pii import find_pii
from riskloom.llm.pii_parsers import BASIC_RECOGNIZERS
from riskloom.llm.substrings import find_repeats
from riskloom.llm.text_measures import Measures, extract_words
from riskloom.llm.token_counts import TokenCounter, count_tokens
from riskloom.llm.tokenizing import FragmentEncoder, get_tokenizer_path
from riskloom.llm.toxicity import fit_toxicity_model, score_toxicity
from riskloom.runtime import new_scratch_path
from riskloom.sources.filesystem import total_bytes
from riskloom.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.7
MIN_PARTITION_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, repartitioning it across all cores if it is too small to yield one partition per core."""
    docs = read_table(spark, folder, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        total_bytes(spark, f"{folder}/documents.parquet")
        < n_cores * MIN_PARTITION_BYTES
    )
    return docs.repartition(n_cores, xxhash64(ID)) if is_small else docs


def read_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark's continuation tasks, splitting each item's words in half into a question and an answer."""
    items = read_table(spark, folder, "benchmark").select(
        "item_id", extract_words(text_or_empty()).alias("words")
    )
    half = ceil(size("words") / 2).cast("int")
    question, answer = (
        concat_ws(" ", F.slice("words", start, half)) for start in (lit(1), half + 1)
    )
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each text with the multilingual byte-level vocabulary, and hash both results."""
    bpe = byte_bpe.ByteBpe.from_file(
        get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_folder)
    )
    return byte_bpe.encode(
        read_documents(spark, folder), bpe, ["packed_ids", "decoded_bytes"]
    ).selectExpr(
        ID,
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def compressed_token_store(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write the corpus as a grammar-compressed token stream, then read it back and summarize each document."""
    encoder = FragmentEncoder(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_folder).read_text("utf-8")
    )
    store_path = new_scratch_path(spark, "tokens")
    token_store.write_token_store(
        read_documents(spark, folder), encoder, END_OF_DOCUMENT_ID, store_path
    )
    return token_store.read_documents(spark, store_path, packed=True).selectExpr(
        ID, "start", "octet_length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Train language filters on two thirds of the documents, and predict every document's language from its text."""
    docs = read_documents(spark, folder).select(
        ID, TEXT, "lang", _is_held_out().alias("held_out")
    )
    filters = learn_language_filters(docs.filter("NOT held_out"))
    return identify_language(docs, filters).select(ID, "held_out", "lang_pred", "score")


def quality_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text measures and apply the quality rules. `base_failed` flags too short or mostly repetitive texts."""
    docs = read_documents(spark, folder)
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_quality(docs, quality.plan_cascade(docs), report)
    measures = Measures(col(TEXT), {name: col(name) for name in report})
    base_failed = quality.TOO_SHORT.rejects(
        measures
    ) | quality.REPEATED_PHRASES.rejects(measures)
    return evaluated.select(ID, *report, base_failed.alias("base_failed"), "kept")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 13-word sequence that also occurs in an earlier document, and hash the remaining words."""
    with_repeats = find_repeats(
        read_documents(spark, folder).select(ID, TEXT), min_words=13
    )
    retained_words = array_join(extract_words(coalesce("kept_text", lit(""))), " ")
    return with_repeats.select(
        ID, "n_words", "n_removed", sha2(retained_words, 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each text's licenses. Plain mentions of the MIT, Apache and GPL families count even when suppressed."""
    family_rules = [SIGNATURES.index(signature) for signature in FAMILY_NAMES]
    mentions = F.filter(
        "detections", lambda detection: detection["rule"].isin(family_rules)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, folder)).select(
        ID,
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions["label"]).alias("base_labels"),
        format_labels(concat(mentions["label"], "licenses")).alias("labels"),
        "score",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the tokens in each text, and flag texts that exceed the context length."""
    counter = TokenCounter.from_file(
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_folder)
    )
    with_counts = count_tokens(read_documents(spark, folder), counter)
    return with_counts.select(
        ID,
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose four-word shingle sets have a similarity of at least 0.8."""
    return find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the labels of two thirds of the documents, and score every document's text."""
    docs = read_documents(spark, folder).select(
        ID, TEXT, _is_held_out().alias("held_out")
    )
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        ID, "held_out", "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: the matched items, their spans and the highest match scores."""
    with_leaks = find_leaks(
        read_documents(spark, folder), read_benchmark_items(spark, folder)
    )
    score_fields = ("score", "question_overlap", "answer_overlap")
    max_scores = [
        coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
        for name in score_fields
    ]
    item_ids = array_join(col("leaks.item_id").cast("array<string>"), ",").alias(
        "items"
    )
    spans = array_join(
        transform("leaks", lambda leak: concat_ws(":", leak["start"], leak["end"])), ","
    )
    n_items = size("leaks").cast("long").alias("n_items")
    return with_leaks.select(
        ID, "contaminated", n_items, item_ids, *max_scores, spans.alias("places")
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Count each text's periodic runs, report the most repeated one, and hash the runs and the remaining words."""
    with_runs = find_runs(docs.select(ID, TEXT)).withColumn(
        "strongest", most_repeated_run(col("runs"))
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return with_runs.select(
        ID,
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(array_join(extract_words(col("collapsed_text")), " "), 256).alias(
            "collapsed_sha256"
        ),
    )


def pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII spans in each text, with counts of emails, IP addresses, card numbers and phone numbers."""
    basic_kinds = [recognizer.kind for recognizer in BASIC_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_documents(spark, folder)).select(
        ID,
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ),
        sha2(format_spans(filter_spans(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fill-in-the-middle training example from each text, and hash the example and the text restored from it."""
    return fill_in_middle(
        read_documents(spark, folder), with_output=False
    ).withColumnRenamed("n_units", "n")


def _is_held_out() -> Column:
    return crc32(col(ID).cast("string")) % 3 == 1

"""Empty tables, duplicate rows, nulls and column name conflicts for operators that pass columns through."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.functions.sql import quote
from riskloom.llm.byte_bpe import decode, encode
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.language import LanguageFilters, identify_language
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.periodic_runs import find_runs
from riskloom.llm.pii import find_pii
from riskloom.llm.quality import RULES, CascadeStep, evaluate_quality
from riskloom.llm.substrings import find_repeats
from riskloom.llm.token_counts import count_tokens
from tests.llm.texts import table

RESULTS = {
    "bpe": ["ids", "decoded_bytes", "decoded_text", "decoded_pieces"],
    "counts": ["n_bytes", "n_tokens"],
    "language": ["lang_pred", "score"],
    "leaks": ["contaminated", "leaks"],
    "licenses": ["n_words", "detections", "licenses", "score"],
    "pii": ["pii"],
    "quality": ["n_words", "kept", "rejected_by"],
    "repeats": ["n_words", "n_removed", "repeats", "kept_text"],
    "runs": ["n_words", "runs", "collapsed_text"],
}
OTHER_COLUMNS = ["chunk", "others", "row", "receiver", "col", "a.b `c`"]


@pytest.fixture(scope="module")
def operators(spark, bpe, counter):
    benchmark_df = spark.createDataFrame(
        [(1, "some", "words")], "item_id long, question string, answer string"
    )
    return {
        "bpe": lambda docs: decode(encode(docs, bpe), bpe),
        "counts": lambda docs: count_tokens(docs, counter),
        "language": lambda docs: identify_language(
            docs, LanguageFilters(("xx",), np.zeros((1, 8), np.uint8))
        ),
        "leaks": lambda docs: find_leaks(docs, benchmark_df),
        "licenses": scan_licenses,
        "pii": find_pii,
        "quality": lambda docs: evaluate_quality(
            docs, [CascadeStep(rule, 1, 0) for rule in RULES]
        ),
        "repeats": find_repeats,
        "runs": find_runs,
    }


@pytest.mark.parametrize("name", RESULTS)
def test_empty_input_returns_empty_result(spark, operators, name):
    result_df = operators[name](table(spark, []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "text", *RESULTS[name]],
        [],
    )


@pytest.mark.parametrize("name", RESULTS)
def test_overwrites_conflicting_columns_and_passes_others_through(
    spark, operators, name
):
    rows = [
        (1, "some words"),
        (1, "some words"),
        (None, "some words"),
        (None, None),
        (2, ""),
    ]
    docs = table(spark, rows)
    extra_columns = dict.fromkeys(
        [*OTHER_COLUMNS, *map(str.upper, RESULTS[name])], col("doc_id").cast("string")
    )
    result_df = operators[name](docs.withColumns(extra_columns))
    assert result_df.columns == ["doc_id", "text", *OTHER_COLUMNS, *RESULTS[name]]
    passthrough_rows = result_df.select(
        "doc_id", "text", *map(quote, OTHER_COLUMNS)
    ).collect()
    expected = [(*row, *[row[0] and str(row[0])] * len(OTHER_COLUMNS)) for row in rows]
    assert Counter(map(tuple, passthrough_rows)) == Counter(expected)
    computed_rows = result_df.select("doc_id", "text", *RESULTS[name]).collect()
    assert Counter(map(repr, computed_rows)) == Counter(
        map(repr, operators[name](docs).collect())
    )

"""Fill-in-the-middle examples, checked against a reference that splits and joins whole strings."""

import hashlib
import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import col, lit, spark_partition_id

from riskloom.llm.fill_in_middle import (
    InfillSettings,
    fill_in_middle,
    restore_text,
    split_by_sentinels,
)
from riskloom.llm.queries import infill_examples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import get_physical_plan

sentinel_like_texts = strategies.text("<>PSMé", max_size=8).filter(
    lambda text: not re.search("<[PSM]>", text)
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha256(text), sha256(text), text
    split_points = [
        0,
        *sorted(draw % (len(units) + 1) for draw in draws[:2]),
        len(units),
    ]
    prefix, middle, suffix = (
        "".join(units[start:end]) for start, end in pairwise(split_points)
    )
    form = "spm" if draws[3] % 100 < 20 else "psm"
    output = {
        "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
        "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
    }[form]
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        sha256(output),
        sha256(text),
        output,
    )


@pytest.mark.parametrize("piece_units", [1, 7, 4096])
def test_examples_match_reference_across_piece_and_batch_boundaries(
    spark, configure, piece_units
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    texts = [
        *EDGE_CASE_TEXTS,
        "has <M> inside",
        "<<S<P<M",
        "P>S>M>",
        "<p>a</p>",
    ] * 6 + [generate_text(1, 20_000)]
    rows = list(enumerate(texts, start=-20))
    examples_df = fill_in_middle(
        table(spark, rows), InfillSettings(piece_units=piece_units)
    )
    restored_df = examples_df.withColumn(
        "restored", restore_text(col("output"), col("form"))
    )
    expected = [(*reference_example(*row), row[1] or "") for row in rows]
    assert sorted(map(tuple, restored_df.collect())) == expected
    assert {example[2] for example in expected} == {"plain", "psm", "spm"}


def test_handles_duplicate_rows_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c")] * 3 + [
        (1, "d e f"),
        (1, "a b c"),
        (None, "g h i"),
        (None, "g h i"),
        (None, None),
        (2, ""),
    ]
    conflicting_columns = dict.fromkeys(
        ["FORM", "position", "origin", "version", "content", "a.b `c`"], lit(None)
    )
    examples_df = fill_in_middle(
        table(spark, rows * 2).withColumns(conflicting_columns)
    )
    assert Counter(map(tuple, examples_df.collect())) == Counter(
        reference_example(*row) for row in rows * 2
    )
    empty_df = fill_in_middle(table(spark, []))
    assert (empty_df.columns, empty_df.collect()) == (examples_df.columns, [])


@pytest.mark.usefixtures("as_if_large")
def test_both_sorts_share_one_shuffle_that_spreads_duplicates_across_partitions(spark):
    docs = spark.range(0, 3200, numPartitions=16).selectExpr(
        "7L AS doc_id", "'one row again' AS text"
    )
    examples_df = fill_in_middle(docs, with_output=False)
    assert [
        get_physical_plan(examples_df).count(f") {name}")
        for name in ("Exchange", "Sort")
    ] == [1, 2]
    partition_sizes = [
        row[1] for row in examples_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 1600


@given(
    strategies.tuples(sentinel_like_texts, sentinel_like_texts, sentinel_like_texts),
    strategies.sets(strategies.integers(0, 60)),
)
def test_output_round_trips_for_any_split_points(sections, split_points):
    prefix, middle, suffix = sections
    output = f"<S>{suffix}<P>{prefix}<M>{middle}".encode()
    pieces = [
        output[start:end] for start, end in pairwise([0, *sorted(split_points), 99])
    ]
    segments = sorted(
        split_by_sentinels(pieces, "spm", InfillSettings()),
        key=lambda segment: segment[0],
    )
    assert (
        b"".join(content for _, content in segments).decode()
        == prefix + middle + suffix
    )


def test_supports_custom_sentinels_rates_and_seed(spark):
    texts = [f"<P> {generate_text(seed, 30)}" for seed in range(20)]
    settings = InfillSettings(
        seed=2,
        infill_percent=100,
        suffix_first_percent=100,
        sentinels=("<|é|>", "<|m|>", "[s]"),
    )
    examples_df = fill_in_middle(create_documents_df(spark, texts), settings)
    examples_df = examples_df.withColumn(
        "restored", restore_text(col("output"), col("form"), settings)
    )
    for text, (output, *restored) in zip(
        texts, collect_ordered(examples_df, "output", "restored", "restored_sha256")
    ):
        assert output.startswith("[s]") and restored == [text, sha256(text)]


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("|p|", "<M>", "<S>"), ("", "<M>", "<S>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillSettings(sentinels=sentinels)


def test_rejects_truncated_output():
    with pytest.raises(ValueError, match="lacks the sentinel <M>"):
        list(split_by_sentinels([b"<P>a<S>b<M"], "psm", InfillSettings()))


def test_query_matches_reference_on_sample_corpus(spark, medium_dir):
    rows = (
        pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
        .sort_by("doc_id")
        .to_pylist()
    )
    expected = [reference_example(**row)[:-1] for row in rows]
    assert sorted(map(tuple, infill_examples(spark, medium_dir).collect())) == expected

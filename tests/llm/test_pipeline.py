"""The corpus pipeline on a synthetic corpus with one test case for each stage."""

import pytest
from pyspark.sql.functions import lit, upper

import corpus_pipeline
from corpus_pipeline import STAGES, run
from riskloom.llm.byte_bpe import decode
from tests.llm.texts import replace_words, collect_ordered, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(100, 60)
ITEM = generate_text(101, 30)
TEXTS = {
    1: generate_text(1, 200),
    2: "too short",
    3: None,
    4: generate_text(1, 200),
    5: replace_words(generate_text(1, 200), 0, 2),
    6: f"{generate_text(6, 100)}\n{PASSAGE}",
    7: f"{PASSAGE}\n{generate_text(7, 100)}",
    8: f"{generate_text(8, 100)} {ITEM}",
    9: generate_text(9, 100_000),
}
CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "root",
    "hub",
    "version",
    "row",
    "place",
    "others",
    "kept_text",
    "leaks",
    "ids",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "made up", text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(0, ITEM), (1, None)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_text(spark, folder, bpe):
    result_df = decode(run(spark, folder), bpe)
    assert collect_ordered(result_df, "doc_id", "decoded_text", "round_trips") == [
        (1, TEXTS[1], True),
        (6, TEXTS[6], True),
        (7, generate_text(7, 100), True),
        (9, TEXTS[9], True),
    ]


def test_resumed_run_skips_completed_stages(spark, folder, tmp_path, monkeypatch):
    input_counts = []

    def run_fake_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 4:
            raise InterruptedError
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, run_fake_stage) for name, _ in STAGES]
    )
    with pytest.raises(InterruptedError):
        run(spark, folder, str(tmp_path))
    assert collect_ordered(run(spark, folder, str(tmp_path)), "doc_id") == [6, 7, 8, 9]
    assert input_counts == [9, 8, 7, 6, 6, 5]


@pytest.mark.parametrize("changed", ["documents", "benchmark"])
def test_checkpoints_are_not_reused_when_inputs_change(
    spark, folder, tmp_path, monkeypatch, changed
):
    for name in ("documents", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df = df.withColumn("text", upper("text")) if name == changed else df
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("only", lambda spark, docs, sf_dir: calls.append(sf_dir) or docs)],
    )
    for input_dir in (folder, str(tmp_path), folder):
        run(spark, input_dir, f"{tmp_path}/run")
    assert calls == [folder, str(tmp_path)]


def test_substring_dedup_updates_n_chars(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "doc_id IN (3, 6, 7)"
    )
    assert collect_ordered(
        dict(STAGES)["substring_dedup"](spark, docs, folder), "n_chars"
    ) == [None, len(TEXTS[6]), 499]


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(STAGES)[name](spark, spark.createDataFrame([], SCHEMA), folder).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("quality_rules", [None, 1, 1]),
        ("near_dedup", [None, 1, 2, 3]),
        ("substring_dedup", [None, 1, 1, 2, 3]),
        ("decontamination", [None, 1, 1, 2, 3]),
        ("bpe_encoding", [None, 1, 1, 2, 3]),
    ],
)
def test_stage_handles_nulls_duplicate_rows_and_conflicting_columns(
    spark, folder, name, doc_ids
):
    rows = [(1, TEXTS[1]), (1, TEXTS[1]), (None, TEXTS[1]), (2, None), (3, "")]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMA
    ).coalesce(2)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    result_df = dict(STAGES)[name](spark, docs, folder)
    output_rows = sorted(result_df.collect(), key=lambda row: row.doc_id or 0)
    assert [row.doc_id for row in output_rows] == doc_ids
    if name != STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes
        assert {
            row[column] for row in output_rows for column in CONFLICTING_COLUMNS
        } == {"extra"}

"""End-to-end tests for the CLI subcommands."""

import json
import shutil
from pathlib import Path

import pytest

from riskloom import cli
from riskloom.sources.upserts import UpsertTable
from tests.support import collect_by_key, run_sql

FAST_RUN_ARGS = ["--trees", "2", "--max-passes", "1"]
SOURCES = {
    "behavior": "person_profiles",
    "consumer": "shop_transactions",
    "inquiry": "credit_inquiries",
    "target": "(SELECT *, 'train_A' AS cohort FROM person_targets)",
}


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_features(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "rfm")
    cli.main(
        [
            "features",
            small_dir,
            output_dir,
            "--parquet",
            "--table",
            "rfm",
            "--as-of",
            "2030-01-01",
        ]
    )
    features_df = spark.read.parquet(output_dir)
    assert len(features_df.columns) == 3 + 254
    assert set(collect_by_key(features_df, "total_pay_last_36_month").values()) == {0}


def test_experiment(small_dir, capsys):
    cli.main(["experiment", small_dir, "--parquet", *FAST_RUN_ARGS])
    assert "cv_auc" in capsys.readouterr().out


def test_merge_is_idempotent(small_dir, tmp_path, capsys):
    for _ in range(2):
        cli.main(
            [
                "merge",
                f"{small_dir}/shop_transactions.parquet",
                str(tmp_path),
                "--id",
                "may",
            ]
        )
    assert capsys.readouterr().out.splitlines() == [
        "Merged may.",
        "may was already merged.",
    ]


def test_fit_model_and_score_stream(spark, small_dir, tmp_path):
    model_dir, input_dir, output_dir = (
        str(tmp_path / name) for name in ("model", "inbox", "output")
    )
    spark.read.parquet(f"{small_dir}/person_profiles.parquet").write.parquet(input_dir)
    cli.main(
        ["fit", small_dir, model_dir, "--parquet", "--profile-only", *FAST_RUN_ARGS]
    )
    cli.main(["stream", "profile-scores", input_dir, output_dir, "--model", model_dir])
    assert UpsertTable(spark, f"{output_dir}/table").read().dropna().count() == 200
    with pytest.raises(SystemExit):
        cli.main(["stream", "profile-scores", input_dir, output_dir])


def test_audit(small_dir, tmp_path, capsys):
    cli.main(["audit", small_dir, str(tmp_path), "--parquet"])
    assert "wrong_cohort" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "options", "column"),
    [("holdout", [], "auc"), ("curve", FAST_RUN_ARGS, "boost_round")],
)
def test_evaluation_commands_print_results(
    planted_dir, capsys, command, options, column
):
    cli.main([command, planted_dir, "--parquet", *options])
    assert column in capsys.readouterr().out


def test_bucketed_features_and_lookup(spark, small_dir, tmp_path):
    table_dir = str(tmp_path / "codes")
    persons_path = f"{small_dir}/person_targets.parquet"
    output_dir = str(tmp_path / "found")
    cli.main(
        [
            "features",
            small_dir,
            table_dir,
            "--parquet",
            "--table",
            "transfer-codes",
            "--buckets",
            "4",
        ]
    )
    cli.main(["lookup", table_dir, persons_path, output_dir])
    expected = run_sql(
        "SELECT person_id FROM person_profiles SEMI JOIN person_targets USING (person_id)",
        small_dir,
    )
    assert collect_by_key(spark.read.parquet(output_dir), "var4_encoded").keys() == set(
        expected["person_id"].to_pylist()
    )


def test_export_counts_and_explain(spark, small_dir, tmp_path):
    cli.main(["export-counts", small_dir, str(tmp_path), "--parquet"])
    assert spark.read.parquet(str(tmp_path / "credit_inquiries")).count() == 200
    cli.main(
        ["explain", small_dir, str(tmp_path / "reasons"), "--parquet", *FAST_RUN_ARGS]
    )
    assert spark.read.parquet(str(tmp_path / "reasons")).count() == 30 * 254

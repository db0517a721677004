"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.models.learners import logistic_regression
from riskloom.plans import (
    audit,
    deliveries,
    experiments,
    exports,
    feature_tables,
    reasons,
    rfm,
    scoring,
    selection,
    serving,
    validation,
)
from riskloom.plans.rescoring import RfmModel, build_rescoring_job
from riskloom.plans.settings import DEFAULTS, Settings
from riskloom.runtime import build_session, materialize
from riskloom.schema import (
    COHORT,
    FOLD,
    INQUIRY_SCHEMA,
    PROFILE_SCHEMA,
    SCENES,
    TRANSACTION_SCHEMA,
)
from riskloom.sources.buckets import BucketedTable
from riskloom.sources.csv_inputs import Layout, load_cohort_inputs, load_fold_inputs
from riskloom.sources.predictions import prediction_output, write_predictions
from riskloom.sources.tables import Tables, read_parquet, read_tables
from riskloom.sources.upserts import UpsertTable
from riskloom.streaming import jobs
from riskloom.streaming.sources import read_stream

Command = Callable[[SparkSession, argparse.Namespace], None]

FEATURE_TABLES = {
    "base": feature_tables.build_base_feature_table,
    "rfm": rfm.rfm_feature_table,
    "rfm-transfer": rfm.rfm_transfer_feature_table,
    "transfer-codes": lambda tables, as_of: scoring.transfer_codes(tables),
}
STREAMS = {
    "distinct-transactions": (
        TRANSACTION_SCHEMA,
        lambda options: jobs.distinct_transactions_job(),
    ),
    "cost-features": (TRANSACTION_SCHEMA, lambda options: jobs.cost_features_job()),
    "trailing-spend": (
        TRANSACTION_SCHEMA,
        lambda options: jobs.trailing_spend_job(options.as_of),
    ),
    "inquiry-spans": (INQUIRY_SCHEMA, lambda options: jobs.inquiry_window_counts_job()),
    "profile-scores": (
        PROFILE_SCHEMA,
        lambda options: jobs.profile_scoring_job(options.model),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.run is _run_stream
        and options.job == "profile-scores"
        and not options.model
    ):
        parser.error("profile-scores needs --model")
    options.run(build_session(), options)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train all models and write a prediction file per scene."""
    tables = _load_tables(spark, options)
    settings = _settings(options)
    if options.rfm_only:
        scoring.score_scenes_by_rfm(tables, options.output, settings)
    else:
        scoring.score_scenes(
            tables,
            options.output,
            settings,
            [options.scene] if options.scene else SCENES,
        )


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write and count the rows that feature generation would drop, duplicate or misattribute."""
    _show_report(
        audit.audit_delivery(
            _load_tables(spark, options), options.output, options.as_of
        )
    )


def _run_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a wide feature table as Parquet, partitioned by cohort or bucketed by person."""
    features_df = FEATURE_TABLES[options.table](
        _load_tables(spark, options), options.as_of
    )
    if options.buckets:
        BucketedTable.write(features_df, options.output, options.buckets)
    else:
        features_df.write.parquet(options.output, partitionBy=COHORT)


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the rows for the given person IDs from a bucketed feature table, using bucket pruning."""
    matched_df = BucketedTable.open(spark, options.table).rows_of(
        read_parquet(spark, options.persons)
    )
    matched_df.write.parquet(options.output)


def _run_export_counts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write unpruned transaction and inquiry category counts as wide tables, with a data dictionary."""
    exports.export_category_counts(_load_tables(spark, options), options.output)


def _run_explain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each feature's contribution to the RFM model's score for every person in test_A."""
    reasons.explain_rfm_scores(
        _load_tables(spark, options), _settings(options)
    ).write.parquet(options.output)


def _run_restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Republish the predictions from an earlier run."""
    output = prediction_output(spark, options.output, options.name)
    print(
        f"{output.path} holds the scores of version {options.version}, as version {output.restore(options.version)}."
    )


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate on predefined folds, write a prediction file per fold and print the AUCs."""
    rejects_dir = options.rejects and f"{options.rejects}/folds"
    folds = load_fold_inputs(spark, options.folds, _layout(options), rejects_dir)
    settings = _settings(options)
    if options.input:
        scores = validation.validate_with_auxiliary(
            folds, _load_tables(spark, options), options.output, settings
        )
    else:
        scores = validation.validate_baseline(folds, options.output, settings)
    _show_report(scores.select(FOLD, "fold_auc", "mean_auc"))


def _run_cross_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cross-validate learners on the same folds, print their AUCs, and score test_A with the best one."""
    scores = selection.select_best_model(
        _load_tables(spark, options), options.learners, _settings(options)
    )
    write_predictions(scores.filter(f"{FOLD} IS NULL"), options.output, "A")
    _show_report(
        scores.filter(f"{FOLD} IS NOT NULL").select("learner", "mean_auc", "chosen")
    )


def _run_holdout(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the AUC of a logistic regression with scaled features on a random holdout set."""
    _show_report(
        experiments.holdout_validate(
            _load_tables(spark, options), logistic_regression(), options.share
        ).select("auc")
    )


def _run_curve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the cross-validated AUC after each tree, with and without scene B."""
    _show_report(
        experiments.auc_curves(_load_tables(spark, options), _settings(options))
    )


def _run_experiment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the column count per feature block and the cross-validated AUC with transfer learning from scene B."""
    experiments.transfer_experiment(
        _load_tables(spark, options), _settings(options)
    ).show()


def _run_fit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a classifier and save it."""
    options.fit(_load_tables(spark, options), _settings(options)).save(options.output)


def _run_apply(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score every profile in an input batch with a saved model."""
    scores = serving.apply_full_model(
        PipelineModel.load(options.model), _load_tables(spark, options), options.as_of
    )
    write_predictions(scores, options.output, "all")


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet batch of transactions into the stored amount statistics."""
    batch_df = read_parquet(spark, options.delivery)
    is_new = deliveries.merge_delivery(
        UpsertTable(spark, options.output), batch_df, options.id
    )
    print(f"Merged {options.id}." if is_new else f"{options.id} was already merged.")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in a directory."""
    schema, job_factory = STREAMS[options.job]
    stream = _read_input_stream(spark, options.inbox, schema)
    job_factory(options).start(
        stream, options.output, options.interval, options.state_partitions
    ).awaitTermination()


def _run_rescore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update profile scores as transactions and inquiries arrive in their input directories."""
    model = RfmModel.load(options.model)
    profiles = read_parquet(spark, options.profiles)
    job = build_rescoring_job(model, profiles, options.output, options.as_of)
    streams = [
        _read_input_stream(spark, options.transactions, TRANSACTION_SCHEMA),
        _read_input_stream(spark, options.inquiries, INQUIRY_SCHEMA),
    ]
    job.start(
        streams, options.output, options.interval, options.state_partitions
    ).awaitTermination()


def _read_input_stream(
    spark: SparkSession, folder: str, columns: StructType
) -> DataFrame:
    return read_stream(
        spark, folder, StructType([*columns, StructField(COHORT, StringType())])
    )


def _show_report(report: DataFrame) -> None:
    distinct_df = materialize(report.distinct())
    distinct_df.orderBy(distinct_df.columns).show(distinct_df.count(), truncate=False)


def _load_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.parquet:
        return read_tables(spark, options.input)
    return load_cohort_inputs(spark, options.input, _layout(options), options.rejects)


def _layout(options: argparse.Namespace) -> Layout:
    return (
        Layout.from_json(options.layout.read_text("utf-8"))
        if options.layout
        else Layout()
    )


def _settings(options: argparse.Namespace) -> Settings:
    option_names = ("as_of", "max_passes", "run_folder", "transfer_categories")
    settings = replace(
        DEFAULTS, **{name: getattr(options, name) for name in option_names}
    )
    return settings.with_trees(options.trees) if options.trees else settings


def _build_parser() -> argparse.ArgumentParser:
    as_of_args = argparse.ArgumentParser(add_help=False)
    as_of_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULTS.as_of,
        help="the anchor date",
    )
    training_args = argparse.ArgumentParser(add_help=False, parents=[as_of_args])
    training_args.add_argument(
        "--trees", type=int, help="give every model this many trees, for a trial run"
    )
    training_args.add_argument(
        "--max-passes",
        type=int,
        default=DEFAULTS.max_passes,
        help="of pseudo-labelling",
    )
    training_args.add_argument(
        "--run-folder", help="a shared folder from which a stopped run resumes"
    )
    training_args.add_argument(
        "--categories",
        dest="transfer_categories",
        nargs="*",
        help="the unordered columns of scene B's model",
    )
    layout_args = argparse.ArgumentParser(add_help=False)
    layout_args.add_argument(
        "--parquet", action="store_true", help="the input holds Parquet tables, not CSV"
    )
    layout_args.add_argument(
        "--layout",
        type=Path,
        help="a JSON file with the CSV files' own names and schemas",
    )
    layout_args.add_argument(
        "--rejects",
        help="go on past damaged CSV records, and store them in this folder",
    )
    streaming_args = argparse.ArgumentParser(add_help=False, parents=[as_of_args])
    streaming_args.add_argument(
        "--interval",
        help='such as "1 minute"; without it the stream catches up and stops',
    )
    streaming_args.add_argument(
        "--state-partitions",
        type=int,
        help="how many parts the state has, fixed by the first run",
    )
    input_args = argparse.ArgumentParser(add_help=False, parents=[layout_args])
    input_args.add_argument("input", help="the folder of the main inputs")

    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk features and scores on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    score = add_command("score", _score, input_args, training_args)
    score.add_argument("output", help="the folder for the prediction files")
    score_mode = score.add_mutually_exclusive_group()
    score_mode.add_argument("--scene", choices=SCENES, help="score this scene only")
    score_mode.add_argument(
        "--rfm-only", action="store_true", help="score scene A by the RFM model alone"
    )

    add_command("audit", _run_audit, input_args, as_of_args).add_argument(
        "output", help="a new folder for the faulty rows"
    )

    features = add_command("features", _run_features, input_args, as_of_args)
    features.add_argument("output", help="a new folder for the table")
    features.add_argument("--table", choices=FEATURE_TABLES, default="base")
    features.add_argument(
        "--buckets",
        type=int,
        help="store it in this many buckets by person, for lookups and joins",
    )

    lookup = add_command("lookup", _run_lookup)
    lookup.add_argument(
        "table", help="the folder of a table that was written with --buckets"
    )
    lookup.add_argument(
        "persons", help="a Parquet file or folder with the column person_id"
    )
    lookup.add_argument("output", help="a new folder for their rows")

    add_command("export-counts", _run_export_counts, input_args).add_argument(
        "output", help="the folder for the three tables"
    )
    add_command("explain", _run_explain, input_args, training_args).add_argument(
        "output", help="a new folder for the reasons"
    )

    restore = add_command("restore", _run_restore)
    restore.add_argument("output", help="the folder of the prediction files")
    restore.add_argument("name", help="the scene or fold, such as A")
    restore.add_argument(
        "version", type=int, help="1 for the first run's scores, and so on"
    )

    validate = add_command("validate", _run_validate, layout_args, training_args)
    validate.add_argument(
        "folds", help="the folder that holds train_test_1, train_test_2, ..."
    )
    validate.add_argument("output", help="the folder for the prediction files")
    validate.add_argument(
        "--input",
        help="the main inputs, for their train_B; without it the baseline runs",
    )

    cross_validate = add_command(
        "cross-validate", _run_cross_validate, input_args, training_args
    )
    cross_validate.add_argument("output", help="the folder for predict_result_A")
    cross_validate.add_argument(
        "--learners",
        nargs="+",
        default=(),
        help="such as boosted_classifier; by default all four",
    )

    holdout = add_command("holdout", _run_holdout, input_args)
    holdout.add_argument(
        "--share",
        type=float,
        default=DEFAULTS.holdout_share,
        help="of the persons to hold out",
    )

    add_command("curve", _run_curve, input_args, training_args)
    add_command("experiment", _run_experiment, input_args, training_args)

    fit = add_command("fit", _run_fit, input_args, training_args)
    fit.add_argument("output", help="a new folder for the model")
    fit.set_defaults(fit=serving.fit_full_model)
    for flag, fit_fn, help_text in (
        (
            "--profile-only",
            serving.fit_profile_model,
            "use no logs, so that it can score a stream of profiles",
        ),
        ("--rfm", RfmModel.fit, "fit the RFM model, which the command rescore needs"),
    ):
        fit.add_argument(
            flag, dest="fit", action="store_const", const=fit_fn, help=help_text
        )

    apply = add_command("apply", _run_apply, input_args, as_of_args)
    apply.add_argument(
        "model", help="the folder of a model that was fitted on profiles and logs"
    )
    apply.add_argument("output", help="the folder for predict_result_all")

    merge = add_command("merge", _run_merge)
    merge.add_argument("delivery", help="a Parquet file or folder of transactions")
    merge.add_argument("output", help="the folder of the statistics table")
    merge.add_argument(
        "--id", required=True, help="names the delivery, so that it is merged only once"
    )

    stream = add_command("stream", _run_stream, streaming_args)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help="the folder in which files arrive")
    stream.add_argument(
        "output", help="the folder for the table and the stream's checkpoint"
    )
    stream.add_argument(
        "--model", help="for profile-scores: the folder of a profile-only model"
    )

    rescore = add_command("rescore", _run_rescore, streaming_args)
    rescore.add_argument(
        "model", help="the folder of a model that was fitted with --rfm"
    )
    rescore.add_argument("profiles", help="a Parquet file or folder of profiles")
    rescore.add_argument("transactions", help="the folder in which transactions arrive")
    rescore.add_argument("inquiries", help="the folder in which inquiries arrive")
    rescore.add_argument(
        "output", help="the folder for the scores and the stream's checkpoint"
    )
    return parser

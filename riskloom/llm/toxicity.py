"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import Ragged, iter_batch_slices
from riskloom.llm.batches import (
    BATCH_BYTES,
    ID,
    TEXT,
    as_bytes,
    columns_except,
    apply_batch_udf,
    share,
    text_or_empty,
)
from riskloom.llm.minhash import shingle_sets
from riskloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_text_terms,
    extract_toxicity_features,
)
from riskloom.llm.words import extract_normalized_words
from riskloom.runtime import materialize, ship_package

N_FOLDS = 5
CALIBRATION_FOLD = 0
# Z-score of the Wilson lower bound on a term's precision, which down-weights rare terms.
WILSON_Z_SCORE = 2.5
MIN_TERM_WEIGHT = 0.2


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for a toxicity model.

    Attributes:
        max_rows: The maximum number of labels sampled for training. The broadcast lexicon contains only
            terms that occur in at least two toxic texts of that sample.
        n_trees: The number of boosting iterations.
        depth: The maximum depth of each tree.
        rate: The learning rate.
    """

    max_rows: int = 30_000
    n_trees: int = 30
    depth: int = 3
    rate: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, gradient-boosted tree classifier and probability calibrator.

    If the training data lacks either class, `trees` is None and every text is scored with the smoothed class prior.
    """

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels_df`, ignoring the rest.

    Lexicon features are computed out of fold, and near-duplicates share a fold, so the features are as noisy during
    training as they will be on unseen texts. One fold is held out from the classifier and used to calibrate its
    output. Duplicate rows count once.
    """
    spark = docs_df.sparkSession
    ship_package(spark)
    sample_df = _sample_training_data(docs_df, labels_df, settings.max_rows)
    class_counts = np.zeros((N_FOLDS, 2), np.int64)
    for fold, label, count in sample_df.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    prior, (lexicon, *fold_lexicons) = _smoothed_prior(class_counts), _fit_lexicons(
        sample_df, class_counts
    )
    if not np.delete(class_counts, CALIBRATION_FOLD, axis=0).sum(axis=0).all():
        return ToxicityModel(lexicon, None, None, prior)

    featurize = partial(_out_of_fold_features, share(spark, fold_lexicons))
    features_df = sample_df.mapInArrow(
        featurize, "fold int, label int, features array<double>"
    )
    features_df = features_df.coalesce(N_FOLDS).withColumn(
        "features", array_to_vector(col("features"))
    )
    features_df = materialize(features_df)
    classifier = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.depth,
        stepSize=settings.rate,
        seed=0,
    )
    gbt_model = classifier.fit(features_df.filter(col("fold") != CALIBRATION_FOLD))
    holdout_df = gbt_model.transform(
        features_df.filter(col("fold") == CALIBRATION_FOLD)
    ).select(_raw_score(), "label")
    # Anchor points (0, 0) and (1, 1) keep the calibration curve increasing when the fold is small or lacks a class.
    anchors_df = spark.range(2, numPartitions=1).select(
        col("id").cast("double"), col("id").cast("int")
    )
    calibrator = IsotonicRegression(featuresCol="raw_score", predictionCol="score").fit(
        holdout_df.union(anchors_df)
    )
    return ToxicityModel(lexicon, gbt_model, calibrator, prior)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic. A null or empty text is scored as having no words."""
    passthrough_cols = columns_except(docs_df, ["score"])
    if model.trees is None:
        return docs_df.select(*passthrough_cols, lit(model.prior).alias("score"))
    lexicon = share(docs_df.sparkSession, model.lexicon)
    features = apply_batch_udf(
        lambda texts: [_to_list_array(extract_toxicity_features(texts, lexicon.value))],
        "features array<double>",
    )
    features_df = docs_df.select(
        struct(*passthrough_cols).alias("row"),
        array_to_vector(features["features"]).alias("features"),
    )
    raw_scores_df = model.trees.transform(features_df).select("row", _raw_score())
    return model.calibration.transform(raw_scores_df).select("row.*", "score")


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labels by hash and materialize their deduplicated texts, assigning folds by minimum shingle hash."""
    valid_labels_df = labels_df.filter(
        col(ID).isNotNull() & col("toxic").cast("double").isin(0, 1)
    )
    valid_labels_df = valid_labels_df.select(
        ID, col("toxic").cast("int").alias("label")
    ).distinct()
    sampled_labels_df = broadcast(
        valid_labels_df.orderBy(xxhash64(ID, "label")).limit(max_rows)
    )
    sample_df = (
        docs_df.select(ID, text_or_empty().alias(TEXT))
        .join(sampled_labels_df, ID)
        .drop(ID)
        .distinct()
    )

    def assign_folds(texts: list[bytes]) -> list[np.ndarray]:
        shingles = shingle_sets(texts, 3)
        min_hashes = np.append(shingles.values, np.uint64(0))[
            np.where(np.diff(shingles.offsets) > 0, shingles.offsets[:-1], -1)
        ]
        return [(min_hashes % N_FOLDS).astype(np.int32)]

    return materialize(
        sample_df.withColumn("fold", apply_batch_udf(assign_folds, "fold int")["fold"])
    )


def _smoothed_prior(class_counts: np.ndarray) -> float:
    return float((class_counts[:, 1].sum() + 1) / (class_counts.sum() + 2))


def _fit_lexicons(sample_df: DataFrame, class_counts: np.ndarray) -> list[Lexicon]:
    """Return a lexicon fitted on the full sample, followed by one per fold fitted with that fold held out.

    Each contains every term with a weight of at least `MIN_TERM_WEIGHT`. Only those terms are collected to the driver.
    """
    count_cols = [f"n_{fold}_{label}" for fold in range(N_FOLDS) for label in (0, 1)]
    counts_df = sample_df.mapInArrow(
        partial(_count_terms, count_cols),
        ", ".join(["term long", *(f"{name} long" for name in count_cols)]),
    )
    counts_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )

    def compute_weight(holdout_fold: int | None) -> Column:
        train_folds = [fold for fold in range(N_FOLDS) if fold != holdout_fold]
        n_clean, n_toxic = (
            sum(col(f"n_{fold}_{label}") for fold in train_folds) for label in (0, 1)
        )
        prior = _smoothed_prior(class_counts[train_folds])
        return (_wilson_lower_bound(n_toxic, n_clean + n_toxic) - prior) / (1 - prior)

    weights_df = counts_df.select(
        "term", array(*map(compute_weight, [None, *range(N_FOLDS)])).alias("weights")
    )
    terms_table = weights_df.filter(array_max("weights") >= MIN_TERM_WEIGHT).toArrow()
    terms = terms_table["term"].to_numpy().view(np.uint64)
    weight_matrix = (
        pc.list_flatten(terms_table["weights"])
        .to_numpy()
        .reshape(len(terms), N_FOLDS + 1)
    )
    return [
        Lexicon(terms[weights >= MIN_TERM_WEIGHT], weights[weights >= MIN_TERM_WEIGHT])
        for weights in weight_matrix.T
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = WILSON_Z_SCORE * sqrt(
        successes * (trials - successes) / greatest(trials, lit(1))
        + WILSON_Z_SCORE**2 / 4
    )
    return (successes + WILSON_Z_SCORE**2 / 2 - margin) / (trials + WILSON_Z_SCORE**2)


def _count_terms(
    cells: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each term's document frequency by fold and label within each batch."""
    for batch in _split_batches_by_bytes(batches, 4 * BATCH_BYTES):
        terms, text_indices, term_indices = extract_text_terms(
            extract_normalized_words(as_bytes(batch[TEXT]))
        )
        cell_indices = (
            2 * batch["fold"].to_numpy().astype(np.int64) + batch["label"].to_numpy()
        )
        counts = np.bincount(
            cell_indices[text_indices] * len(terms) + term_indices,
            minlength=len(cells) * len(terms),
        )
        yield pa.record_batch(
            [terms.view(np.int64), *counts.reshape(len(cells), len(terms))],
            ["term", *cells],
        )


def _out_of_fold_features(
    lexicons: Broadcast[list[Lexicon]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches_by_bytes(batches, N_FOLDS * BATCH_BYTES):
        for fold, lexicon in enumerate(lexicons.value):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            features = _to_list_array(
                extract_toxicity_features(as_bytes(fold_batch[TEXT]), lexicon)
            )
            yield fold_batch.select(["fold", "label"]).append_column(
                "features", features
            )


def _split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_batch_slices(
                pc.binary_length(batch[TEXT]).to_numpy(), target_bytes
            )
        )


def _to_list_array(features: np.ndarray) -> pa.ListArray:
    return Ragged(
        features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
    ).to_arrow()


def _raw_score() -> Column:
    return vector_to_array(col("probability"))[1].alias("raw_score")

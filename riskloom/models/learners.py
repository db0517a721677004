"""Estimator settings and factories used by the jobs."""

from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Predictor
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import GBTRegressor

from riskloom.models.boosting import Loss, PipelinedBooster
from riskloom.models.factorization import FactorizationMachine

MAX_TRIAL_RATE = 0.5


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees.

    Attributes:
        n_trees: The number of boosting iterations.
        depth: The depth of each tree, which has at most `2 ** depth` leaves.
        rate: The learning rate.
        sample: The fraction of rows sampled per tree, and of features sampled per split.
        loss: `logistic` gives probabilities; `squared` gives an unclipped estimate of the label.
        min_leaf_rows: The minimum number of rows per leaf.
        seed: The random seed for sampling.
        trees_per_pass: If set, `PipelinedBooster` starts this many trees in each pass over the data.
            Otherwise `pyspark.ml` grows one level of one tree per pass.
    """

    n_trees: int
    depth: int
    rate: float
    sample: float = 1.0
    loss: Loss = "logistic"
    min_leaf_rows: int = 20
    seed: int = 0
    trees_per_pass: int | None = None

    def with_trees(self, n_trees: int) -> "Boosting":
        """Return settings for a trial run with `n_trees` trees, raising the learning rate to offset fewer trees."""
        tree_ratio = n_trees / self.n_trees
        trees_per_pass = self.trees_per_pass and max(
            1, round(self.trees_per_pass * min(tree_ratio, 1))
        )
        learning_rate = max(self.rate, min(self.rate / tree_ratio, MAX_TRIAL_RATE))
        return replace(
            self, n_trees=n_trees, rate=learning_rate, trees_per_pass=trees_per_pass
        )

    def learner(self) -> Estimator:
        """Return an estimator with these settings."""
        if self.trees_per_pass:
            return PipelinedBooster(**vars(self))
        estimator_cls = GBTClassifier if self.loss == "logistic" else GBTRegressor
        return estimator_cls(
            lossType=self.loss,
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.rate,
            subsamplingRate=self.sample,
            featureSubsetStrategy=str(self.sample) if self.sample < 1 else "all",
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


def logistic_regression(reg_param: float = 0.02) -> Predictor:
    """Return a logistic regression with L2 regularization."""
    return LogisticRegression(family="binomial", regParam=reg_param, maxIter=100)


def factorization_machine(
    n_factors: int = 10, n_iterations: int = 100, learning_rate: float = 0.001
) -> Estimator:
    """Return a second-order factorization machine with squared loss (Rendle, 2010)."""
    return FactorizationMachine(n_factors, n_iterations, learning_rate)

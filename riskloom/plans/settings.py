"""Tunable job settings, with the production values as defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import date

from riskloom.models.learners import Boosting
from riskloom.models.self_training import ConfidenceThresholds
from riskloom.operators.cohorts import AUXILIARY_WEIGHT

ANCHOR_DATE = date(2017, 6, 1)


@dataclass(frozen=True)
class Settings:
    """Settings for the scoring and validation jobs.

    Attributes:
        as_of: The reference date for computing event ages.
        main: The classifier on profile and log counts, also used for pseudo-labelling.
        shallow: The classifier on recency, frequency and amount features.
        transfer: The regressor that is fitted on scene A and scores scene B.
        transfer_categories: The transfer model's unordered categorical columns. Defaults to the profile's
            string columns and its integer columns without nulls.
        clip_transfer: Whether the transfer model's predictions are clipped to [0, 1] before they are written.
        least_squares: A simple baseline for comparisons.
        long_logistic: A classifier with many trees and heavy subsampling, for comparisons.
        confidence: The score thresholds for accepting pseudo-labels.
        max_passes: The maximum number of models fitted during pseudo-labelling.
        run_folder: A shared checkpoint folder for completed feature blocks, passes and models. An interrupted run
            resumes from it when restarted with the same inputs. By default every run starts from scratch.
        rejects_folder: Where malformed CSV records are quarantined so the run can continue. By default they fail it.
        auxiliary_weight: The sample weight of a pseudo-labelled person in the final fit.
        blend_weights: The weight of each scene-A model in the blended score.
        n_folds: The number of folds in cross-validation.
        holdout_share: The fraction of labelled persons in a random hold-out set.
    """

    as_of: date = ANCHOR_DATE
    main: Boosting = Boosting(
        n_trees=150, depth=5, rate=0.05, sample=0.8, trees_per_pass=8
    )
    shallow: Boosting = Boosting(n_trees=100, depth=3, rate=0.05, trees_per_pass=1)
    transfer: Boosting = Boosting(
        n_trees=150, depth=3, rate=0.1, loss="squared", seed=2018, trees_per_pass=1
    )
    transfer_categories: Sequence[str] | None = None
    clip_transfer: bool = False
    least_squares: Boosting = Boosting(
        n_trees=100, depth=3, rate=0.1, loss="squared", trees_per_pass=1
    )
    long_logistic: Boosting = Boosting(
        n_trees=500, depth=5, rate=0.05, sample=0.7, trees_per_pass=8
    )
    confidence: ConfidenceThresholds = ConfidenceThresholds()
    max_passes: int = 10
    run_folder: str | None = None
    rejects_folder: str | None = None
    auxiliary_weight: float = AUXILIARY_WEIGHT
    blend_weights: Mapping[str, float] = field(
        default_factory=lambda: {"base": 0.2, "augmented": 0.3, "rfm": 0.5}
    )
    n_folds: int = 5
    holdout_share: float = 0.35

    def with_trees(self, n_trees: int) -> "Settings":
        """Return a copy with every boosted model set to `n_trees` trees, for quick trial runs."""
        values = {setting.name: getattr(self, setting.name) for setting in fields(self)}
        boosting_configs = {
            name: value for name, value in values.items() if isinstance(value, Boosting)
        }
        return replace(
            self,
            **{
                name: value.with_trees(n_trees)
                for name, value in boosting_configs.items()
            }
        )


DEFAULTS = Settings()

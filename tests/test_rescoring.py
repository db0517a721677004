"""Tests for the data materialized when fitting the rescoring model."""

from riskloom.models.training import filter_labelled, with_true_labels
from riskloom.operators.joins import join_labels
from riskloom.plans import rescoring


def test_fit_materializes_features_only_for_labelled_rows(tables, quick, monkeypatch):
    monkeypatch.setattr(rescoring, "fit_model", lambda df, *_: df.count())
    n_labelled = filter_labelled(
        with_true_labels(join_labels(tables.profiles, tables.targets))
    ).count()
    assert (
        rescoring.RfmModel.fit(tables, quick).scorer
        == n_labelled
        < tables.profiles.count()
    )

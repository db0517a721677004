"""Tests for ordered target encoding against a sequential reference implementation."""

from collections import defaultdict

import numpy as np
import pytest
from riskloom.queries.encodings import ordered_target_encode
from riskloom.queries.profiles_sql import INFER_COLUMN_ROLES_SQL
from tests.support import run_sql

PERSONS_QUERY = """
    SELECT p.*, if(cohort = 'train_A' AND outcome IN (0, 1), outcome, NULL) AS label
    FROM person_profiles p LEFT JOIN person_targets USING (person_id)"""


@pytest.fixture(scope="module")
def persons(spark):
    """Return a skewed DataFrame in which two thirds of the rows share one category."""
    return spark.range(6000).selectExpr(
        "id AS person_id",
        "IF(id % 3 = 0, string(id % 50), 'common') AS kind",
        "IF(id < 5900, double(pmod(hash(id), 4) = 0), NULL) AS train_label",
    )


@pytest.mark.parametrize(
    ("folder", "is_large"),
    [("awkward_dir", False), ("small_dir", True), ("medium_dir", False)],
)
def test_ordered_target_encoding_matches_sequential_reference(
    spark, request, folder, is_large
):
    data_dir = request.getfixturevalue(folder)
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = ordered_target_encode(spark, data_dir).collect()
    draws = {row.person_id: row.draw for row in rows}
    all_rows = run_sql(PERSONS_QUERY, data_dir).to_pylist()
    train_rows = sorted(
        (row for row in all_rows if row["label"] is not None),
        key=lambda row: draws[row["person_id"]],
    )

    expected = []
    for role in run_sql(
        f"FROM ({INFER_COLUMN_ROLES_SQL}) WHERE categorical", data_dir
    ).to_pylist():
        column, labels_by_category, train_encodings = (
            role["column_name"],
            defaultdict(list),
            {},
        )
        category_by_id = {
            row["person_id"]: "-1" if row[column] is None else str(row[column])
            for row in all_rows
        }
        for person in train_rows:
            labels = labels_by_category[category_by_id[person["person_id"]]]
            train_encodings[person["person_id"]] = draws[person["person_id"]], (
                sum(labels) + 0.5
            ) / (len(labels) + 1)
            labels.append(person["label"])
        for person_id, category in category_by_id.items():
            smoothed_mean = (sum(labels_by_category[category]) + 0.5) / (
                len(labels_by_category[category]) + 1
            )
            expected.append(
                (
                    person_id,
                    column,
                    category,
                    *train_encodings.get(person_id, (None, smoothed_mean)),
                    smoothed_mean,
                )
            )
    assert sorted(map(tuple, rows)) == sorted(expected)
    ranks = np.argsort([person["person_id"] for person in train_rows])
    assert (
        abs(np.corrcoef(ranks, np.arange(len(train_rows)))[0, 1])
        < 4 / len(train_rows) ** 0.5
    )

"""Generate fully synthetic input tables for tests, with outcomes driven by a latent risk variable."""

import math
import random
from pathlib import Path

from riskloom.schema import PROFILE_SCHEMA, SCENE_A
from tests.awkward import TEXTS, TIMES
from tests.support import write_tables

COHORT_SIZES = {"train_A": 1000, "test_A": 300, "train_B": 500, "test_B": 200}
# Keep the key, the named columns, and the first two of the trailing numeric columns.
NARROW_PROFILE = PROFILE_SCHEMA[:22]


def write_synthetic_tables(output_dir: Path) -> None:
    """Write the five input tables to `output_dir`."""
    rng = random.Random(11)
    cohorts = [cohort for cohort, size in COHORT_SIZES.items() for _ in range(size)]
    person_ids = rng.sample(range(-(2**40), 2**40), len(cohorts))
    profiles = []
    transactions = []
    inquiries = []
    targets = []

    for person_id, cohort in zip(person_ids, cohorts, strict=True):
        person, risk = {"person_id": person_id, "cohort": cohort}, rng.random()
        profiles.append(person | _generate_profile(rng, risk, cohort))
        transactions += [
            person | _generate_transaction(rng, risk) for _ in range(rng.randrange(5))
        ]
        if cohort in SCENE_A:
            inquiries += [
                person | _generate_inquiry(rng)
                for _ in range(int(rng.uniform(0, 5 * risk)))
            ]
        if cohort == "train_A" and rng.random() < 0.98:
            outcome = (
                int(rng.random() < risk**3)
                if rng.random() < 0.98
                else rng.choice([None, 2])
            )
            targets.append({"person_id": person_id, "outcome": outcome})

    fold_members = [
        {
            "person_id": target["person_id"],
            "fold": fold,
            "side": "test" if index % 5 + 1 == fold else "train",
        }
        for index, target in enumerate(targets)
        for fold in range(1, 6)
    ]
    # Make a third of the transactions duplicates of one row. Person 0 has a label and a transaction but no profile.
    transactions += [transactions[0]] * (len(transactions) // 2) + [
        transactions[1] | {"person_id": 0}
    ]
    targets.append({"person_id": 0, "outcome": 1})
    write_tables(
        output_dir,
        NARROW_PROFILE,
        profiles,
        transactions,
        inquiries,
        targets,
        fold_members,
    )


def _generate_profile(rng: random.Random, risk: float, cohort: str) -> dict:
    return {
        "var1": rng.choice([None, math.nan, 20.0, 35.0, 60.0]),
        "var3": rng.choice(
            ["a", "A", None, "" if cohort in SCENE_A else "only in scene B"]
        ),
        "var7": (
            risk + rng.gauss(0, 0.1)
            if rng.random() < 0.95
            else rng.choice([None, math.nan])
        ),
        "var8": risk + rng.gauss(0, 0.3),
        "var14": rng.choice([rng.choice(TEXTS), f"branch {rng.randrange(400)}"]),
        "var19": 1 + int(rng.uniform(0, 7 * risk)),
        "var20": rng.choice([None, 0.0, -1.0, rng.random()]),
    }


def _generate_transaction(rng: random.Random, risk: float) -> dict:
    price = rng.choice([None, math.nan, -5.0, 0.0, 19.9, 100 * risk])
    payment_method = "PL1" if rng.random() < risk else rng.choice(["pl1", "PL2", None])
    return {
        "v_1": "W1",
        "v_6": price,
        "v_7": rng.choice(TIMES),
        "v_8": payment_method,
        "v_12": price,
        "v_13": 1.0,
    }


def _generate_inquiry(rng: random.Random) -> dict:
    inquiry_type = rng.choice(["C2", "C3", None])
    code = rng.choice(["n1", "N1"])
    return {"var_01": inquiry_type, "var_04": code, "var_06": rng.choice(TIMES)}

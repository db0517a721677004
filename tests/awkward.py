"""Builds input tables full of edge cases. All values, including the corrupted ones, are synthetic test data."""

import math
import random
from pathlib import Path

from pyspark.sql.types import StructType

from riskloom.schema import COHORTS, INQUIRY_SCHEMA, PROFILE_SCHEMA, TRANSACTION_SCHEMA
from tests.support import write_tables

CODES = [
    "C2",
    "c2",
    "C3",
    "T1",
    "C60",
    "C60 ",
    "C31",
    "a4",
    "A4",
    "R0",
    "PL1",
    "ＰＬ１",
    "10",
    "2",
    "02",
]
NULL_LOOKALIKES = [None, "", " ", "na", "-1", "0", "null", "None", "NaN", "\\N"]
PUNCTUATION_TEXTS = [
    "a.b",
    "a`b",
    "a,b",
    "it's",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "#",
    "${env:HOME}",
    "{0}",
]
MULTILINE = ["two\nlines", "cr\rhere", "crlf\r\nhere", "\n", "\r", "end\r\n", "\ttab"]
UNICODE = ["é", "é", "杂项", "￮", "\U0001f600", "﻿mark", "nul\x00", "long" * 1500]
TEXTS = CODES + NULL_LOOKALIKES + PUNCTUATION_TEXTS + MULTILINE + UNICODE

VALID_TIMES = [
    "2017-05-03 09:05:00",
    "2017/5/3 9:05",
    " 2017/05/03 ",
    "2017-5-3 0:0:0",
    "2017-03-12 02:30:00",
]
BOUNDARY_TIMES = [
    "2017-06-01",
    "2017-05-31 23:59:59",
    "2017-07-09",
    "2017-01-01",
    "2016-02-29",
    "2014-06-01",
]
DISTANT_TIMES = ["2014-05-31", "2013-07-01", "2016-07-01", "1999-12-31", "2099-1-1"]
INVALID_TIMES = [
    None,
    "",
    "soon",
    "2017",
    "2017-02-30",
    "2017-05-03 24:00",
    "2017-05-03T09:05",
    "17-5-3",
]
TIMES = VALID_TIMES + BOUNDARY_TIMES + DISTANT_TIMES + INVALID_TIMES

NUMBERS = [
    None,
    math.nan,
    0.0,
    -0.0,
    1.0,
    -1.0,
    0.1,
    0.7,
    0.25,
    -12.5,
    2000.0,
    2000.5,
    4e9,
]
KEYS = [0, -7, 2**63 - 1, 2**63 - 2, -(2**63), *range(1, 46)]


def write_edge_case_tables(folder: Path) -> None:
    """Write the five input tables to `folder`."""
    rng = random.Random(7)
    profile_keys = KEYS[:40]
    target_keys = KEYS[:30] + KEYS[45:]
    # One hot key accounts for a third of each event log, and some keys in the logs have no matching profile.
    event_keys = KEYS[:25] + KEYS[38:47] + [KEYS[2]] * 17

    choices = {
        "var10": [1999, 2001, 2002],
        "var19": [1, 2, None],
        "var7": NUMBERS,
        "var9": NUMBERS,
    }
    choices |= {
        "var4": TEXTS,
        "var14": TEXTS,
        "var15": [None],
        "var18": MULTILINE + UNICODE,
    }
    for field in PROFILE_SCHEMA.fields[1:]:
        values = TEXTS if field.dataType.simpleString() == "string" else NUMBERS
        choices.setdefault(field.name, rng.sample(values, rng.choice([1, 2, 3, 12])))
    profiles = [
        _generate_row(rng, PROFILE_SCHEMA, key, choices) for key in profile_keys
    ]

    recording_times = [None, "0000-00-00 00:00:00", "0000-00-00", "2017-05-03 09:06:00"]
    choices = {
        "v_1": CODES[:3] + [None, ""],
        "v_8": CODES[9:12],
        "v_7": TIMES,
        "v_11": recording_times,
    }
    transactions = [
        _generate_row(rng, TRANSACTION_SCHEMA, rng.choice(event_keys), choices)
        for _ in range(300)
    ]
    transactions += [
        row | {"v_11": rng.choice(recording_times)}
        for row in rng.choices(transactions, k=60)
    ]
    transactions += [
        transactions[0] | {"v_4": value} for value in (0.0, -0.0, None, math.nan)
    ]
    transactions += [
        transactions[1] | {"person_id": KEYS[26], "v_7": text} for text in INVALID_TIMES
    ]

    choices = {"var_01": CODES[:3] + [None, ""], "var_02": CODES[:5], "var_06": TIMES}
    inquiries = [
        _generate_row(rng, INQUIRY_SCHEMA, rng.choice(event_keys), choices)
        for _ in range(30)
    ] * 2

    targets = [
        {"person_id": key, "outcome": rng.choice([0, 0, 0, 1, 1, 1, None, 2])}
        for key in target_keys
    ]
    # Fold 4 has an empty test set.
    members = [
        {
            "person_id": key,
            "fold": fold,
            "side": "test" if index % 3 + 1 == fold else "train",
        }
        for index, key in enumerate(target_keys)
        for fold in (1, 2, 3, 4)
    ]

    write_tables(
        folder, PROFILE_SCHEMA, profiles, transactions, inquiries, targets, members
    )


def _generate_row(
    rng: random.Random, schema: StructType, key: int, choices: dict[str, list]
) -> dict:
    row = {"person_id": key, "cohort": rng.choice(["train_A", *COHORTS])}
    for field in schema.fields[1:]:
        default_choices = (
            TEXTS if field.dataType.simpleString() == "string" else NUMBERS
        )
        row[field.name] = rng.choice(choices.get(field.name, default_choices))
    return row

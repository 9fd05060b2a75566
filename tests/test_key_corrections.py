"""Test fuzzy matching of mistyped keys to master keys against a brute-force comparison."""

import random
from functools import cache

import pyarrow as pa
import pytest

from dispense_recon.analytics.audit.master_key_corrections import master_key_corrections
from dispense_recon.operators.spelling import find_fuzzy_matches
from tests.building import at, cancellation, issue, make_records
from tests.comparing import assert_same_rows, to_sorted_rows, run_spec

TIME = "2024-03-10 08:00"


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_fuzzy_matches_equal_brute_force_without_cross_join(
    spark, final_plan, max_distance
):
    rng = random.Random(max_distance)

    def generate_keys() -> list[tuple[int, str]]:
        texts = (
            "".join(rng.choices("ab\U0001f9e4", k=rng.randrange(7))) for _ in range(150)
        )
        return [(rng.randrange(2), text) for text in texts]

    def create_df(rows: list[tuple]):
        return spark.createDataFrame(
            pa.table(list(zip(*rows, (0, None))), ["kind", "text"])
        )

    input_keys = generate_keys()
    master_keys = generate_keys()
    pairs = {
        (kind, a, b, edits(a, b))
        for kind, a in input_keys
        for master_kind, b in master_keys
        if kind == master_kind
    }
    matches_df = find_fuzzy_matches(
        create_df([*input_keys, (0, "a" * 10**6)]),
        create_df(master_keys),
        ["kind"],
        max_distance,
    )
    assert to_sorted_rows(matches_df) == sorted(
        pair for pair in pairs if pair[3] <= max_distance
    )
    assert (
        "Cartesian" not in (plan := final_plan(matches_df)) and "NestedLoop" not in plan
    )


def test_suggests_correction_only_when_nearest_match_is_unique(spark, tables):
    badges = ["E10", "E10", "E20", "AB 7", "ab7", "É", "JOSÉ1"]
    source = tables(
        employees=make_records("employees", *((badge, None, None) for badge in badges)),
        crib_transactions=[
            issue(1, TIME, " e 10", quantity=2),
            cancellation(2, TIME, " e 10", quantity=-3),
            issue(3, TIME, "E30", quantity=None),
            issue(4, TIME, "AB7"),
            issue(5, TIME, "josé1"),
            issue(6, TIME, ""),
            issue(7, TIME, None, "99-99", item="gl01"),
            # Both are excluded: 8 is not an issue, and 9 is corrected by a later version.
            issue(8, TIME, "E11", trans_type="REFILL"),
            issue(9, TIME, "E12"),
            issue(9, TIME, "E10", received_ts=at("2024-03-11")),
        ],
    )
    corrections = master_key_corrections(spark, source.folder).toArrow()
    assert to_sorted_rows(corrections) == [
        ("employee", "", 1, 1, 1, 1, "É"),
        ("employee", " e 10", 2, 5, 0, 1, "E10"),
        ("employee", "AB7", 1, 1, 0, 2, None),
        ("employee", "E30", 1, 0, 1, 2, None),
        ("employee", "josé1", 1, 1, 1, 1, "JOSÉ1"),
        ("item", "gl01", 1, 1, 0, 1, "GL 01"),
        ("station", "99-99", 1, 1, None, 0, None),
    ]
    assert_same_rows(corrections, run_spec("master_key_corrections", source.folder))

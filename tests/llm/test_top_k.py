"""Tests that tiled top-k search matches brute-force search for any tiling configuration."""

import math
import random

import pytest

from dispense_recon.llm.queries import nearest_embeddings
from dispense_recon.llm.top_k import TilingConfig, top_k_search
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    get_physical_plan,
    run_corpus_spec,
    table,
    with_conflicting_columns,
)

WHOLE = "vec_id long, embedding array<long>"
FRACTIONAL = "vec_id long, embedding array<float>"


def reference_top_k(
    queries: list, vectors: list, k: int, skip_own: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = (row for row in vectors if row[0] != query_id or not skip_own)
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, row[1])), row[0]) for row in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(40, 50, fan_in=3)], ids=["one tile", "tree"]
)
@pytest.mark.parametrize(("k", "skip_own"), [(5, True), (400, False)])
def test_results_match_brute_force_search(spark, tiling, k, skip_own):
    rng = random.Random(7)
    lengths = rng.choices([0, 3, 4, 4, 4], k=200)
    rows = [
        (n - 20, rng.choices(range(-2, 3), k=size)) for n, size in enumerate(lengths)
    ]
    rows += [
        *((n, [2, 2, 2, 2]) for n in range(300, 400)),
        (2**63 - 1, [9]),
        (-(2**63), [9]),
    ]
    queries = rows[::9]
    queries_df, vectors_df = (
        with_conflicting_columns(table(spark, WHOLE, data * 2))
        for data in (queries, rows)
    )
    result_df = top_k_search(queries_df, vectors_df, k, skip_own, tiling)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)
    assert to_sorted_rows(result_df) == reference_top_k(queries, rows * 2, k, skip_own)


def test_integer_scores_are_exact_beyond_double_precision_and_clamp_to_long_range(
    spark,
):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3]), (4, [-(2**62), 0])]
    vectors_df = table(spark, WHOLE, rows)
    assert to_sorted_rows(
        top_k_search(vectors_df.where("vec_id = 1"), vectors_df, 3), "vec_id", "score"
    ) == [
        (2, 2**62 + 2),
        (3, 2**62 + 3),
        (4, -(2**63)),
    ]


def test_float_embeddings_are_scored_as_doubles(spark):
    vectors_df = table(spark, FRACTIONAL, [(1, [0.5]), (2, [0.25]), (None, [1.0])])
    assert to_sorted_rows(top_k_search(vectors_df, vectors_df, 2)) == [
        (1, 1, 2, 0.125),
        (2, 1, 1, 0.125),
    ]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = table(spark, WHOLE, [(1, [1])])
    empty_df = table(spark, WHOLE, [])
    for queries, vectors in [
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_k_search(queries, vectors, 5).collect() == []


def test_nearest_embeddings_rounds_down_and_drops_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.003, 1.0]), (-50, [0.5, 0.5])]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    table(spark, FRACTIONAL, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert to_sorted_rows(nearest_embeddings(spark, str(tmp_path))) == [
        (-50, 1, 1, 128 * 256),
        (-50, 2, 0, 128 * 255),
        (0, 1, -50, 128 * 255),
        (0, 2, 1, -256),
    ]


def test_nearest_embeddings_matches_sql_spec(spark, medium_sample):
    expected = run_corpus_spec("nearest_embeddings", medium_sample)
    assert_same_rows(nearest_embeddings(spark, medium_sample), expected)

"""Test that the operators for large or skewed groups match naive reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dispense_recon.operators.baskets import count_co_occurrences
from dispense_recon.operators.bloom import BloomFilter
from dispense_recon.operators.graphs import connected_components, trace_to_roots
from dispense_recon.operators.ordered import (
    SLICE_COLUMN,
    burst_cuts,
    partition_into_slices,
    with_row_numbers,
    with_running_aggregates,
    choose_slice_width,
    time_slices,
    with_neighbours,
    with_previous,
)
from dispense_recon.operators.ranges import CribRangeIndex, expand_ranges
from tests.building import at
from tests.comparing import assert_same_rows, to_sorted_rows

ORDER = ["trans_ts", "trans_number"]


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), list(columns))
    )


@pytest.fixture(scope="module")
def events(spark):
    """Return events with one hot key and two hot timestamps (a reset clock and a stuck clock)."""
    rng = random.Random(3)
    seconds = [0, 1312.5] * 20 + [step * 187.5 for step in range(40)]
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", "b", f"lone {number}"]),
            str(at("2000-01-01") + timedelta(seconds=rng.choice(seconds))),
            number,
            rng.randrange(4),
        )
        for number in rng.sample(range(-(10**6), 10**6), 600)
    ]
    df = make_df(spark, rows, "key", *ORDER, "amount")
    return df.withColumn("trans_ts", F.to_timestamp_ntz("trans_ts")).repartition(5)


def unsalted_window():
    return Window.partitionBy("key").orderBy(*ORDER)


@pytest.fixture
def many_ranges(spark_settings):
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("cut", ["by the clock", "also within bursts", "into ranges"])
def test_running_aggregates_match_unsalted_window(events, many_ranges, cut):
    cuts = burst_cuts(events, ["key"], 5) if cut == "also within bursts" else []
    slices = None if cut == "into ranges" else time_slices(events, cuts=cuts)
    sparse_col = F.expr("IF(amount = 3, struct(trans_ts, trans_number), NULL)")
    aggregates = {"sums": {"total": "amount"}, "maxima": {"latest": sparse_col}}
    actual_df = with_running_aggregates(events, ["key"], ORDER, slices, **aggregates)
    expected_df = events.withColumns(
        {
            "total": F.sum("amount").over(unsalted_window()),
            "latest": F.max(sparse_col).over(unsalted_window()),
        }
    )
    columns = ("trans_number", "total", "latest.trans_number AS latest")
    assert_same_rows(actual_df.selectExpr(*columns), expected_df.selectExpr(*columns))


def test_with_previous_matches_unsalted_lag(events, many_ranges):
    actual_df = with_previous(events, ["key"], ORDER, F.col("trans_number"))
    expected_df = events.withColumn(
        "previous", F.lag("trans_number").over(unsalted_window())
    )
    assert_same_rows(actual_df, expected_df)


def test_with_neighbours_matches_unsalted_lag_and_lead(events, many_ranges):
    actual_df = with_neighbours(events, ["key"], ORDER, F.col("trans_number"))
    window_funcs = {
        "place": F.count("*"),
        "previous": F.lag(ORDER[1]),
        "next": F.lead(ORDER[1]),
    }
    window_cols = {
        name: func.over(unsalted_window()) for name, func in window_funcs.items()
    }
    assert_same_rows(actual_df, events.withColumns(window_cols))


def test_row_numbers_match_unsalted_window_across_sampled_slices(events, many_ranges):
    actual_df = with_row_numbers(events, ["key"], ORDER, "place")
    assert_same_rows(
        actual_df, events.withColumn("place", F.count("*").over(unsalted_window()))
    )


def test_slice_count_is_bounded_by_shuffle_partitions_for_long_history(
    spark, many_ranges
):
    ts_expr = "TIMESTAMP_NTZ'2000-01-01' + make_dt_interval(0, id) AS trans_ts"
    history_df = spark.range(50_000).selectExpr(
        "'hot' AS key", ts_expr, "id AS trans_number"
    )
    sizes = to_sorted_rows(
        partition_into_slices(history_df, ["key"], ORDER)[0]
        .groupBy(SLICE_COLUMN)
        .count(),
        "count",
    )
    assert len(sizes) == 8 and max(sizes) < (12_000,)


def test_reset_or_stuck_clock_does_not_skew_slices(events):
    cuts = burst_cuts(events, ["key"], 50)
    sizes_df = (
        events.where("key = 'hot'").groupBy(time_slices(events, cuts=cuts)).count()
    )
    assert sizes_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.15


def test_burst_of_distinct_timestamps_is_split_evenly_only_for_hot_key(spark):
    ts_expr = (
        "TIMESTAMP_NTZ'2024-03-10 08:00' + make_dt_interval(0, 0, 0, id * id / 1e10)"
    )
    burst_df = spark.range(100_000).selectExpr(
        "id AS trans_number", f"{ts_expr} AS trans_ts"
    )
    assert (
        burst_cuts(
            burst_df.withColumn("key", F.col("trans_number") % 5000), ["key"], 1000
        )
        == []
    )

    hot_key_df = burst_df.withColumn("key", F.lit(0))
    cuts = burst_cuts(hot_key_df, ["key"], 1000)
    sizes = to_sorted_rows(
        hot_key_df.groupBy(time_slices(hot_key_df, cuts=cuts)).count(), "count"
    )
    assert len(cuts) < 40 and max(sizes) < (6000,)


@pytest.mark.parametrize(("partitions", "seconds"), [(8, 900), (200, 60), (50_000, 1)])
def test_slice_width_decreases_with_more_shuffle_partitions(
    spark, spark_settings, partitions, seconds
):
    with spark_settings({"spark.sql.shuffle.partitions": str(partitions)}):
        assert choose_slice_width(spark) == timedelta(seconds=seconds)


@pytest.mark.parametrize("max_broadcast_cells", [0, 10**6])
def test_range_index_matches_cribs_for_any_range_width(spark, max_broadcast_cells):
    rng = random.Random(5)
    ranges = [(0, 0, 10**18 - 1), (1, 255, 510), (2, 255, 511), (3, 7, 7)]
    for name in range(4, 40):
        first = rng.randrange(10 ** rng.randint(1, 17))
        ranges.append((name, first, first + rng.randrange(10 ** rng.randint(0, 17))))
    boundary_values = {
        bound + offset
        for _, *bounds in ranges
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    cribs = [*boundary_values, -(2**63), 2**63 - 1]

    index = CribRangeIndex(
        make_df(spark, ranges, "name", "first_crib", "last_crib"), max_broadcast_cells
    )
    matched_df = index.covering(make_df(spark, zip([*cribs, None]), "crib"))
    expected = [
        (crib, name)
        for crib in cribs
        for name, low, high in ranges
        if low <= crib <= high
    ]
    assert to_sorted_rows(matched_df, "crib", "name") == sorted(expected)


@pytest.mark.parametrize(("max_blocks", "most_let_through"), [(10**6, 20), (100, 1500)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_blocks, most_let_through
):
    members_df = spark.range(4800)
    non_members_df = spark.range(4800, 104_800)
    bloom = BloomFilter(members_df, "id", 4800, max_blocks)
    assert bloom.failing(members_df).isEmpty()
    false_positives = bloom.passing(non_members_df).count()
    assert false_positives <= most_let_through
    assert false_positives + bloom.failing(non_members_df).count() == 100_000


def test_wide_ranges_expand_without_gaps_or_duplicates(spark):
    ranges = [(5, 5), (10, 10_009), (100_000, 125_000)]
    expanded_df = expand_ranges(
        make_df(spark, ranges, "low", "high"), "low", "high", "n"
    )
    assert to_sorted_rows(expanded_df, "n") == [
        (n,) for low, high in ranges for n in range(low, high + 1)
    ]


def test_trace_to_roots_resolves_long_chains_and_detects_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 70))]
    dangling = [(100, 999), (101, 100)]
    cycles = [
        (200, 200),
        (201, 200),
        *((300 + step, 300 + (step + 1) % 6) for step in range(6)),
    ]
    paths_df = trace_to_roots(
        make_df(spark, chain + dangling + cycles, "node", "parent")
    )
    assert to_sorted_rows(paths_df) == [
        *((node, "root", 0, node) for node in range(1, 70)),
        (100, "dangling", 100, 0),
        (101, "dangling", 100, 1),
        *((node, "cycle", None, None) for node, _ in cycles),
    ]


def test_connected_components_of_path_star_and_isolated_nodes(spark):
    edges = [
        *((n, n + 1) for n in range(59)),
        *((100, n) for n in range(100, 140)),
        (200, 200),
    ]
    components = [set(range(60)), set(range(100, 140)), {200}, {201}]
    nodes_df = make_df(spark, zip(set().union(*components)), "node")
    labels = dict(
        to_sorted_rows(connected_components(nodes_df, make_df(spark, edges, "a", "b")))
    )
    for component in components:
        (label,) = {labels[node] for node in component}
        assert label in component


@pytest.mark.parametrize(("small_basket", "tile_side"), [(64, 2048), (4, 2048), (0, 9)])
def test_co_occurrence_counts_are_independent_of_basket_splitting(
    spark, small_basket, tile_side
):
    rng = random.Random(9)
    catalogue = [f"I{number}" for number in range(28)] + ["\U0001f9e4", "Ｇ"]
    baskets = [rng.sample(catalogue, rng.choice([1, 2, 4, 5, 25])) for _ in range(40)]
    baskets.append([f"rare {number}" for number in range(20)])
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]

    counts_df = count_co_occurrences(
        make_df(spark, rows, "id", "item"), ["id"], 7, small_basket, tile_side
    )
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 7
    )
    assert expected
    assert to_sorted_rows(counts_df, "item_a", "item_b", "baskets_both") == expected

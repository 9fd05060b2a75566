"""Tests that approximate queries stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from dispense_recon.analytics.feeds.approx_arrival_delay_quantiles import (
    approx_arrival_delay_quantiles,
)
from dispense_recon.analytics.reliability.approx_heavy_alarm_keys import (
    approx_heavy_alarm_keys,
)
from tests.building import alarm, at, issue, write_source
from tests.comparing import to_sorted_rows, run_spec, run_sql
from tests.worked_example import TABLES


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a source with enough employees at one crib to force sketches and summaries to approximate."""
    rng = random.Random(2)
    start = at("2024-03-01")
    timestamps = [start + timedelta(days=10 * rng.random()) for _ in range(60_000)]
    tables = {
        "employees": [{"employee_id": f"E{number}"} for number in range(40_000)],
        "crib_transactions": [
            issue(
                number,
                ts,
                f"E{rng.randrange(40_000)}",
                received_ts=ts + timedelta(seconds=rng.lognormvariate(4, 2) - 20),
            )
            for number, ts in enumerate(timestamps)
        ],
        "event_log": [
            alarm(ts, f"E{int(rng.paretovariate(0.2))}") for ts in timestamps
        ],
    }
    return write_source(tmp_path_factory.mktemp("crowded"), **{**TABLES, **tables})


@pytest.fixture(params=["awkward", "medium_sample", "crowded"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, source):
    first_versions_sql = """
        SELECT crib, (epoch_us(received_ts) - epoch_us(trans_ts)) / 1e6 AS delay
        FROM crib_transactions
        QUALIFY row_number() OVER (PARTITION BY trans_number ORDER BY received_ts) = 1
            AND crib IS NOT NULL AND delay IS NOT NULL
    """
    delays = defaultdict(list)
    for crib, delay in to_sorted_rows(run_sql(first_versions_sql, source)):
        delays[crib].append(delay)

    estimates = to_sorted_rows(approx_arrival_delay_quantiles(spark, source))
    assert {row[0]: row[1] for row in estimates} == {
        crib: len(d) for crib, d in delays.items()
    }
    for crib, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(delays[crib], estimate)
            upper_rank = bisect_right(delays[crib], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.002) * count
                and upper_rank >= (probability - 0.002) * count
            )


def test_heavy_alarm_keys_match_exact_heavy_hitters(spark, source):
    key_counts = Counter(
        to_sorted_rows(run_spec("alarm_extract", source), "employee_id", "crib_bin")
    )
    total = key_counts.total()
    expected = [
        (*key, count, total)
        for key, count in key_counts.items()
        if count * 1000 >= total
    ]
    assert to_sorted_rows(approx_heavy_alarm_keys(spark, source)) == expected

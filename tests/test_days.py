"""Tests that `Days` follows set semantics."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dispense_recon import ALL_DAYS, Days

CALENDAR = [date(2024, 2, 10) + timedelta(days=offset) for offset in range(40)]
day_sets = st.sets(st.sampled_from(CALENDAR[5:-5]))


def members(days: Days) -> set[date]:
    return {day for day in CALENDAR if day in days}


@given(day_sets, day_sets)
def test_union_and_subset(left, right):
    assert members(Days.of(left) | Days.of(right)) == left | right
    assert (Days.of(left) <= Days.of(right)) == (left <= right)
    assert bool(Days.of(left)) == bool(left)


@given(day_sets, st.integers(0, 5), st.integers(0, 5))
def test_widened_adds_days_before_and_after(days, before, after):
    expected = {
        day + timedelta(days=offset)
        for day in days
        for offset in range(-before, after + 1)
    }
    assert members(Days.of(days).widened(before, after)) == expected


@given(day_sets, st.sampled_from(CALENDAR), st.integers(0, 5))
def test_meets_detects_overlap_with_date_range(days, start, length):
    end = start + timedelta(days=length)
    assert Days.of(days).meets(start, end) == any(start <= day <= end for day in days)


def test_widened_supports_unbounded_ranges():
    assert ALL_DAYS.widened(3, 3) == ALL_DAYS
    assert Days.of([CALENDAR[1]]).widened(1, None) == Days.between(CALENDAR[0])


def test_widened_handles_min_and_max_dates():
    assert Days.of([date.min]).widened(1, 1) == Days.between(last=date(1, 1, 2))
    assert Days.of([date.max]).widened(1, 1) == Days.between(first=date(9999, 12, 30))


def test_reversed_date_range_raises():
    with pytest.raises(ValueError, match="lies after"):
        Days.between(CALENDAR[1], CALENDAR[0])


def test_has_time_covers_midnight_through_last_microsecond(spark):
    timestamps = [
        "2024-03-09 23:59:59.999999",
        "2024-03-10",
        "2024-03-10 23:59:59.999999",
        "2024-03-11",
    ]
    df = spark.sql(
        "VALUES " + ", ".join(f"TIMESTAMP_NTZ'{ts}'" for ts in timestamps)
    ).toDF("ts")
    result_df = df.select(Days.of([date(2024, 3, 10)]).has_time("ts"))
    assert [is_on_day for (is_on_day,) in result_df.collect()] == [
        False,
        True,
        True,
        False,
    ]
    assert df.where(Days.of([]).has_time("ts")).isEmpty()

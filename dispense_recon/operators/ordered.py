"""Skew-resistant window operations for groups that are too large for one task.

A window partitioned by bin sends all rows of the busiest bin to one task. These operators split
each group into *slices* along its sort order, process each slice independently, and then propagate
one summary row per slice across the group. The result is identical to that of a plain window.

A slice key is any non-null value that is non-decreasing in the sort order. The largest task then
holds one slice's rows or one group's summaries. Groups that span a day or two are sliced by time
bucket, at no extra cost. Other groups are range-partitioned into slices of equal size, so they have
at most one summary per shuffle partition. Rows with a null in any group column are dropped.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dispense_recon.functions.times import time_bucket
from dispense_recon.sources.workspace import materialize

SLICE_COLUMN = "_slice"
# Sentinel transaction number that sorts a row after all transactions with the same timestamp.
MAX_TRANS_NUMBER = 2**63 - 1

_SLICE_SECONDS = (3600, 900, 300, 60, 15, 5, 1)
_SLICES_PER_PARTITION = 4
_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
_BURST_ROWS = 10_000
_SAMPLES_PER_BURST = 10
_MAX_SPLIT_POINTS = 16_384

# A position in the transaction sort order: (timestamp in microseconds, transaction number).
SplitPoint = tuple[int, int]
# An aggregate function that can merge its own partial results (e.g. sum, min), and its SQL input.
AggregateSpec = tuple[Callable[[str], Column], str]


class TransactionStats(NamedTuple):
    """Split points and aggregate values collected in a single scan of the transactions."""

    cuts: list[SplitPoint]
    figures: list


def choose_slice_width(spark: SparkSession) -> timedelta:
    """Return the widest time slice that spreads one day of a group across all shuffle partitions.

    Narrower slices would add summary rows without improving the balance.
    """
    target_count = _target_slice_count(spark)
    widths = [timedelta(seconds=seconds) for seconds in _SLICE_SECONDS]
    return next(
        (width for width in widths if timedelta(days=1) / width >= target_count),
        widths[-1],
    )


def burst_cuts(
    rows: DataFrame, group: Sequence[str], min_rows: int = _BURST_ROWS
) -> list[SplitPoint]:
    """Return split points for *bursts*: time slices in which a group has at least `min_rows` rows.

    Bursts come from traffic spikes or from a stuck, coarse or reset clock. The split points are
    quantiles of a random sample of burst rows only, so there are usually none, and at most a few
    per shuffle partition. Triggers one Spark job, whose result affects only how work is partitioned.
    """
    return collect_transaction_stats(rows, group, (), min_rows).cuts


def collect_transaction_stats(
    rows: DataFrame,
    group: Sequence[str],
    aggregates: Sequence[AggregateSpec],
    min_rows: int = _BURST_ROWS,
) -> TransactionStats:
    """Compute `aggregates` over all rows and the `burst_cuts` split points in a single scan.

    Each task pre-aggregates its unsampled rows into one row. The points sampled from bursts are
    then hashed into a fixed number of buckets, and only one point per bucket is collected.
    """
    spark = rows.sparkSession
    sample_interval = max(min_rows // _SAMPLES_PER_BURST, 1)
    specs_by_alias = {f"_figure{index}": spec for index, spec in enumerate(aggregates)}
    agg_inputs = (
        F.expr(sql_expr).alias(name) for name, (_, sql_expr) in specs_by_alias.items()
    )
    agg_exprs = [
        agg_func(name).alias(name) for name, (agg_func, _) in specs_by_alias.items()
    ]

    is_sampled = F.expr(
        f"trans_ts IS NOT NULL AND xxhash64(trans_number) % {sample_interval} = 0"
    )
    point_exprs = {
        "burst": F.xxhash64(*group, time_bucket("trans_ts", choose_slice_width(spark))),
        "instant": time_bucket("trans_ts", _TIMESTAMP_RESOLUTION),
        "number": F.col("trans_number"),
    }
    sample_keys = (
        F.when(is_sampled, expr).alias(name) for name, expr in point_exprs.items()
    )
    grouped_sample = rows.select(*sample_keys, *agg_inputs).groupBy(*point_exprs)
    in_burst = (
        F.count("burst").over(Window.partitionBy("burst")) * sample_interval >= min_rows
    )
    sampled_points, *agg_values = (
        grouped_sample.agg(F.xxhash64("instant", "number").alias("draw"), *agg_exprs)
        .withColumn("lot", F.when(in_burst, F.pmod("draw", F.lit(_MAX_SPLIT_POINTS))))
        .groupBy("lot")
        .agg(F.min_by(F.struct("instant", "number"), "draw").alias("cut"), *agg_exprs)
        .agg(F.expr("collect_list(cut) FILTER (WHERE lot IS NOT NULL)"), *agg_exprs)
        .first()
    )
    return TransactionStats(downsample_split_points(spark, sampled_points), agg_values)


def downsample_split_points(
    spark: SparkSession, points: Iterable[Sequence[int]]
) -> list[SplitPoint]:
    """Return a sorted, evenly spaced subset of the points, with a few per shuffle partition."""
    sorted_points = sorted(set(map(tuple, points)))
    return sorted_points[:: max(len(sorted_points) // _target_slice_count(spark), 1)]


def split_points_literal(cuts: Sequence[SplitPoint]) -> Column:
    """Return the split points as an array literal of `[timestamp, trans_number]` pairs."""
    pairs_sql = ", ".join(
        f"array({micros}L, {trans_number}L)" for micros, trans_number in cuts
    )
    return F.expr(f"CAST(array({pairs_sql}) AS array<array<bigint>>)")


def time_slices(
    rows: DataFrame, timestamp_col: str = "trans_ts", cuts: Sequence[SplitPoint] = ()
) -> Column:
    """Return the slice key for rows ordered by a timestamp and then by `trans_number`.

    Slices end at time bucket boundaries and at the split points in `cuts`, which are looked up by
    binary search and must be in ascending order.
    """
    bucket = time_bucket(timestamp_col, choose_slice_width(rows.sparkSession))
    if not cuts:
        return bucket
    sort_key = F.array(
        time_bucket(timestamp_col, _TIMESTAMP_RESOLUTION), "trans_number"
    )
    split_points = split_points_literal(cuts)
    strides = F.lit([1 << bit for bit in reversed(range(len(cuts).bit_length()))])

    def search_step(offset: Column, stride: Column) -> Column:
        return offset + F.when(
            F.get(split_points, offset + stride - 1) <= sort_key, stride
        ).otherwise(0)

    return F.struct(
        bucket.alias("cell"),
        F.aggregate(strides, F.lit(0), search_step).alias("passed"),
    )


def partition_into_slices(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    slice_key: Column | None = None,
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows with `SLICE_COLUMN` added, and the window that orders them within a slice.

    Without `slice_key`, Spark samples the rows and range-partitions them into slices of equal size.
    The result is materialized because resampling could produce different boundaries.

    All remaining columns act as tiebreakers, which keeps task retries deterministic. It also makes
    the slice summaries depend on the same columns as the rows, so Spark reuses one shuffle for both
    instead of computing the input twice. Select only the columns you need before calling this.
    """
    tiebreakers = [column for column in rows.columns if column not in (*group, *order)]
    non_null_df = rows.where(" AND ".join(f"{column} IS NOT NULL" for column in group))
    window = Window.partitionBy(*group, SLICE_COLUMN).orderBy(*order, *tiebreakers)
    if slice_key is not None:
        return non_null_df.withColumn(SLICE_COLUMN, slice_key), window
    sliced_df = non_null_df.repartitionByRange(*group, *order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    return materialize(sliced_df, "slices"), window


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    slice_key: Column | None = None,
    *,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates over each group, up to and including the current row.

    Args:
        sums: Running sums, keyed by output column. Input values must be non-null and non-negative.
        maxima: Running maxima, keyed by output column. Nulls are ignored. For a struct whose
            leading fields are the order columns, the maximum is the latest value.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    agg_inputs = {**sums, **maxima}

    sliced_df, slice_window = partition_into_slices(rows, group, order, slice_key)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = sliced_df.withColumns(
        {
            name: agg_func(agg_inputs[name]).over(running_window)
            for name, agg_func in agg_funcs.items()
        }
    )

    prior_window = (
        Window.partitionBy(*group)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = {name: f"_before_{name}" for name in agg_funcs}
    prefix_df = (
        partial_df.groupBy(*group, SLICE_COLUMN)
        .agg(*(F.max(name).alias(name) for name in agg_funcs))
        .withColumns(
            {
                prefix_cols[name]: agg_func(name).over(prior_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .drop(*agg_funcs)
        .dropna(how="all", subset=list(prefix_cols.values()))
    )
    merge_exprs = {
        name: F.expr(f"{name} + coalesce({prefix_cols[name]}, 0)") for name in sums
    }
    merge_exprs |= {name: F.greatest(name, prefix_cols[name]) for name in maxima}
    joined_df = partial_df.join(prefix_df, [*group, SLICE_COLUMN], "left")
    return joined_df.withColumns(merge_exprs).drop(SLICE_COLUMN, *prefix_cols.values())


def with_previous(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add a `previous` column with the preceding row's `value`, or null for a group's first row.

    A value is carried between slices only when a group crosses a range partition boundary, so
    there are fewer carried values in total than there are partitions.
    """
    sliced_df, slice_window = partition_into_slices(rows, group, order)
    group_window = Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    boundary_df = (
        sliced_df.groupBy(*group, SLICE_COLUMN)
        .agg(F.max(F.struct(*order, value.alias("value"))).alias("_last"))
        .withColumn("_last", F.lag("_last").over(group_window))
        .where("_last IS NOT NULL")
    )
    previous_in_slice = F.lag(F.struct(*order, value.alias("value"))).over(slice_window)
    return (
        sliced_df.join(boundary_df, [*group, SLICE_COLUMN], "left")
        .withColumn("previous", F.coalesce(previous_in_slice, "_last").value)
        .select(*rows.columns, "previous")
    )


def with_neighbours(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    gathered: bool = False,
) -> DataFrame:
    """Add `place` (1-based row number per group), `previous` and `next` (lag and lead of `value`).

    `value` must not be null. Only the first and last group of a range partition can cross into
    another partition, so only those groups are summarized and carry values between slices.

    Args:
        gathered: Whether each group is already co-located in one partition and fits in one task,
            in which case slicing is skipped.
    """
    if gathered:
        window = Window.partitionBy(*group).orderBy(*order)
        return rows.dropna(subset=list(group)).select(
            "*",
            F.row_number().over(window).cast("bigint").alias("place"),
            F.lag(value).over(window).alias("previous"),
            F.lead(value).over(window).alias("next"),
        )
    sliced_df, slice_window = partition_into_slices(rows, group, order)
    keyed_value = F.struct(*order, value.alias("value"))
    bounds_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.array(F.min(F.struct(*group)), F.max(F.struct(*group)))
    )
    boundary_groups_df = bounds_df.toDF(SLICE_COLUMN, "ends").select(
        SLICE_COLUMN, F.inline("ends")
    )
    group_window = Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    boundary_df = (
        sliced_df.join(boundary_groups_df, [*group, SLICE_COLUMN], "left_semi")
        .groupBy(*group, SLICE_COLUMN)
        .agg(
            F.count("*").alias("size"),
            F.min(keyed_value).alias("first"),
            F.max(keyed_value).alias("last"),
        )
        .select(
            *group,
            SLICE_COLUMN,
            (F.sum("size").over(group_window) - F.col("size")).alias("_before"),
            F.lag("last.value").over(group_window).alias("_previous"),
            F.lead("first.value").over(group_window).alias("_next"),
        )
    )
    return sliced_df.join(boundary_df, [*group, SLICE_COLUMN], "left").select(
        *rows.columns,
        (F.row_number().over(slice_window) + F.coalesce("_before", F.lit(0))).alias(
            "place"
        ),
        F.coalesce(F.lag(value).over(slice_window), "_previous").alias("previous"),
        F.coalesce(F.lead(value).over(slice_window), "_next").alias("next"),
    )


def first_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in the `rank` column.

    For counts up to 1000, Spark applies the per-group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank, row_number).where(f"{rank} <= {count}")


def with_row_numbers(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    number: str,
    sums: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as `number`, and `sums` as in `with_running_aggregates`."""
    sums = {number: F.lit(1), **(sums or {})}
    return with_running_aggregates(rows, group, order, sums=sums).selectExpr(
        *rows.columns, *sums
    )


def _target_slice_count(spark: SparkSession) -> int:
    return _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Test the physical plan properties that performance at scale depends on."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon import Days, Reconciliation, SourceTables
from dispense_recon.catalog import all_queries
from dispense_recon.operators import ordered
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.operators.versions import filter_versions
from dispense_recon.sources.store import StoredTable
from dispense_recon.sources.workspace import materialize
from tests.building import at, issue, write_source
from tests.comparing import to_sorted_rows

# Simulate a cluster, where only the calendar table is small enough to broadcast.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    "name",
    ["all_tenant_reports", "outcome_totals", "incident_balance", "stockout_intervals"],
)
def test_large_tables_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, small_sample, spark_settings, final_plan, name, settings
):
    plans = []

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        plans.append(final_plan(df))
        return materialize(df, purpose)

    with spark_settings(settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "materialize", materialize_spy)
        plans.append(final_plan(all_queries()[name](spark, small_sample)))
    plan = "\n".join(plans)
    assert (
        len(find_file_scans(plan, "crib_transactions"))
        == len(find_file_scans(plan, "event_log"))
        == 1
    )
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_report_joins_each_master_table_once(
    spark, small_sample, spark_settings, final_plan
):
    with spark_settings(NO_BROADCAST_CONF):
        plan = final_plan(Reconciliation.read(spark, small_sample).report())
    assert all(
        len(find_file_scans(plan, table)) == 1
        for table in ("employees", "inventory", "stations")
    )
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*)", plan)
    assert len(shuffles) <= 19
    # Three shuffles use the incident key: alarms, slice sizes and (only once) candidate matches.
    assert (
        sum(bool(re.match(r"(if \(isnull\()?report_date", keys)) for keys in shuffles)
        == 3
    )


def test_date_and_alarm_prefix_filters_are_pushed_down(spark, small_sample, final_plan):
    recon = Reconciliation.read(spark, small_sample, days=Days.of([date(2024, 3, 12)]))
    plan = final_plan(recon.report())
    (log_scan,) = find_file_scans(plan, "event_log")
    assert "StringStartsWith(message,No Drop detected )" in log_scan
    assert "LessThan(event_ts,2024-03-13T00:00)" in log_scan
    (full_row_scan,) = (
        scan
        for scan in find_file_scans(plan, "crib_transactions")
        if "issued_to" in scan
    )
    assert "GreaterThanOrEqual(trans_ts,2024-03-11T00:00)" in full_row_scan


@pytest.mark.parametrize(
    "name", ["notification_outbox", "report_restatements", "approx_affected_employees"]
)
def test_scheduled_day_queries_push_down_date_filters(spark, example, final_plan, name):
    captured_dfs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            StoredTable, "replace", lambda table, rows, days: captured_dfs.append(rows)
        )
        result_df = all_queries()[name](spark, example)
    plan = final_plan(captured_dfs[0] if captured_dfs else result_df)
    full_row_scans = [
        scan
        for scan in find_file_scans(plan, "crib_transactions")
        if "issued_to" in scan
    ]
    for column, scans in (
        ("event_ts", find_file_scans(plan, "event_log")),
        ("trans_ts", full_row_scans),
    ):
        assert scans and all(
            f"GreaterThanOrEqual({column},2024-03-" in scan for scan in scans
        )


@pytest.mark.parametrize(
    ("max_broadcast", "most_stubs"), [(1000, 2005), (50, 2100), (1, 20_000)]
)
def test_filter_versions_emits_stubs_for_selected_keys_with_bounded_false_positives(
    spark, tmp_path, final_plan, max_broadcast, most_stubs
):
    selected_numbers = range(0, 20_000, 10)
    versions = [issue(number, "2024-03-10") for number in selected_numbers]
    versions += [issue(number, "2024-03-20") for number in range(30_000)]
    source = SourceTables(spark, write_source(tmp_path, crib_transactions=versions))
    predicate = Days.of([at("2024-03-10").date()]).has_time("trans_ts")
    filtered_df = filter_versions(source["crib_transactions"], predicate, max_broadcast)
    stubs = to_sorted_rows(filtered_df.where("trans_ts IS NULL"), "trans_number")
    assert set(zip(selected_numbers)) <= set(stubs) and len(stubs) <= most_stubs
    assert "Exchange hashpartitioning(trans_number" not in final_plan(filtered_df)


def test_daily_run_reuses_version_bounds_scan_for_burst_detection(spark, tmp_path):
    start = at("2024-03-10 08:00")
    burst = [issue(n, start + timedelta(microseconds=n)) for n in range(30_000)]
    source_dir = write_source(
        tmp_path, crib_transactions=[*burst, issue(7, "2024-03-20")]
    )
    recon = Reconciliation.read(spark, source_dir, days=Days.of([start.date()]))
    assert recon.transactions.where("trans_ts IS NOT NULL").count() == len(burst) - 1

    spark.sparkContext.setJobGroup("finding cuts", "")
    try:
        assert len(recon.burst_cuts) > 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("finding cuts") == []


def test_totals_prune_detail_columns(spark, small_sample, final_plan):
    plan = final_plan(Reconciliation.read(spark, small_sample).totals())
    assert not re.search("bin_qty|related_key|cost_center|tenant_name", plan)


def test_transactions_are_partially_deduplicated_before_shuffle(
    spark, small_sample, final_plan
):
    plan = final_plan(Reconciliation.read(spark, small_sample).transactions)
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_lookup_join_splits_skewed_key_between_aggregations(
    spark, spark_settings, final_plan
):
    skewed_df = spark.range(60_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("nullif(id, 1) AS key")).count()
    nullable_df = skewed_df.selectExpr(
        "nullif(key, 1) AS key", "md5(CAST(id AS STRING)) AS payload"
    )
    with spark_settings(NO_BROADCAST_CONF | FORCE_SKEW_JOIN_CONF):
        plan = final_plan(
            lookup_join(nullable_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max("payload"))
        )
    assert "skew=true" in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_range_index_is_broadcast_only_within_size_limit(
    spark, final_plan, limit, join
):
    ranges_df = spark.range(10).selectExpr(
        "id * 10 AS first_crib", "id * 10 + 9 AS last_crib"
    )
    assert join in final_plan(
        CribRangeIndex(ranges_df, limit).covering(spark.range(100), "id")
    )

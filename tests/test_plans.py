"""Physical plans of the reports stay on the JVM and scale out.

No Python UDF in any report, no Cartesian product or nested-loop join, and no
window that moves a fact table into one partition.  Only two reports window
over everything, and both do it after aggregating to at most one row per
place type or calendar day.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from fitledger import jobs, schema

REPORTS = [
    "payment_amounts", "discount_impact", "revenue_by_country", "payment_history", "session_info",
    "session_type_summary", "session_location", "location_distribution", "next_session",
    "trainer_revenue", "monthly_revenue", "daily_revenue_running_total", "discount_usage",
    "discount_out_of_window", "client_lifetime_value", "top_clients_by_revenue",
    "repeat_package_payments", "retention_cohorts", "approx_unique_payers_by_country",
    "package_usage", "expiring_packages", "sessions_beyond_package", "unpaid_packages",
    "time_to_first_session", "package_sales_by_size", "trainer_workload", "slot_utilization",
    "slot_headcount", "overlapping_trainer_slots", "session_slot_mismatch",
    "cancellation_rate_by_client", "approx_top_booked_clients", "approx_duration_quantiles",
    "client_inactivity", "session_streaks", "progress_trend", "weight_trend", "progress_monthly",
    "review_summary_by_trainer", "trainer_rating_trend", "trainer_retention", "news_activity", "check_primary_key",
    "check_unique", "check_not_null", "check_foreign_key", "integrity_report", "delete_blockers",
]
GLOBAL_WINDOW_OK = {"location_distribution", "daily_revenue_running_total"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def unpartitioned_windows(plan: str) -> int:
    """Window operators fed by a single-partition exchange (ignoring sorts in between)."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = 0
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        j = i
        while True:
            parents = [k for k in range(j - 1, -1, -1) if depth[k] < depth[j]]
            if not parents:
                break
            j = parents[0]
            if "Sort [" in lines[j]:
                continue
            found += "Window [" in lines[j]
            break
    return found


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_distributed_and_jvm_only(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    if name in GLOBAL_WINDOW_OK:
        assert unpartitioned_windows(plan) >= 1  # the detector does see them
    else:
        assert unpartitioned_windows(plan) == 0


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = plan_text(jobs.payment_amounts(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed), IsNotNull(package_id)]" in plan
    scan = next(line for line in plan.splitlines() if "payment.parquet" in line)
    read = scan.split("ReadSchema: ")[1]
    assert read.startswith("struct<payment_id:bigint,client_phone:string,package_id:bigint")
    assert "method" not in read and "date_payment" not in read


def test_payments_shuffle_once_for_dedup_and_package_join(spark, data_dir):
    # With broadcasts off, as for tables too large to broadcast, payments are
    # hash-partitioned on package_id once; de-duplication and the join reuse it.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(jobs.payment_amounts(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    on_package = [line for line in exchanges if "hashpartitioning(package_id" in line]
    assert "SortMergeJoin" in plan
    assert not any("payment_id" in line.split("hashpartitioning(")[1].split(")")[0] for line in exchanges)
    assert len(on_package) == 2  # payments once, packages once


def final_plan(df) -> str:
    """The plan that adaptive execution ended with, where shuffles used twice are listed once."""
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


def test_integrity_report_counts_each_table_once(spark, data_dir):
    plan = final_plan(jobs.integrity_report(spark, f"{data_dir}/sf0.001"))
    # All twelve for their counts; then those with references, for the rows behind missing keys.
    assert plan.count("FileScan parquet") == 12 + len({fk.child for fk in schema.FOREIGN_KEYS})


def test_next_session_joins_once(spark, data_dir):
    plan = final_plan(jobs.next_session(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 4 and "ReusedExchange" in plan

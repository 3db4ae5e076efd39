"""Job entry points: each takes a SparkSession and the folder holding the
`<table>.parquet` files and returns the job's result DataFrame.

These are the functions to schedule or call from `spark-submit` scripts; the
report logic itself lives in `fitledger.plans` and works on a `Tables`
mapping, so the same code runs over files, generated data or test frames.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fitledger.plans import (clients, generate, ingest, matching, models, packages, payments, places, planning, prepaid,
                             quality, reconcile, revenue, schedule, sessions, training, upkeep)
from fitledger.sources.snapshots import SnapshotStore, TableSet
from fitledger.sources.tables import Tables, conform
from fitledger.sources.workdir import ensure_checkpoint_dir, job_dir
from fitledger.streaming import io as stream_io
from fitledger.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]


def _job(plan: Callable[[Tables], DataFrame]) -> Job:
    """Turn a plan over `Tables` into a job over a folder of Parquet tables."""

    @functools.wraps(plan)
    def run(spark: SparkSession, root: str) -> DataFrame:
        return plan(Tables(spark, root))

    return run


# The six business reports and the per-row tables they are built from.
payment_amounts = _job(payments.payment_amounts)
discount_impact = _job(payments.discount_impact)
revenue_by_country = _job(payments.revenue_by_country)
payment_history = _job(payments.payment_history)
session_info = _job(sessions.session_info)
session_type_summary = _job(sessions.session_type_summary)
trainer_revenue = _job(sessions.trainer_revenue)
session_location = _job(sessions.session_location)
location_distribution = _job(sessions.location_distribution)
next_session = _job(sessions.next_session)
approx_duration_quantiles = _job(sessions.approx_duration_quantiles)

# Revenue over time, per discount and per payer.
monthly_revenue = _job(revenue.monthly_revenue)
daily_revenue_running_total = _job(revenue.daily_revenue_running_total)
discount_usage = _job(revenue.discount_usage)
discount_out_of_window = _job(revenue.discount_out_of_window)
client_lifetime_value = _job(revenue.client_lifetime_value)
top_clients_by_revenue = _job(revenue.top_clients_by_revenue)
repeat_package_payments = _job(revenue.repeat_package_payments)
retention_cohorts = _job(revenue.retention_cohorts)
approx_unique_payers_by_country = _job(revenue.approx_unique_payers_by_country)
payer_groups = _job(revenue.payer_groups)

# Package usage.
package_usage = _job(packages.package_usage)
expiring_packages = _job(packages.expiring_packages)
sessions_beyond_package = _job(packages.sessions_beyond_package)
unpaid_packages = _job(packages.unpaid_packages)
time_to_first_session = _job(packages.time_to_first_session)
package_sales_by_size = _job(packages.package_sales_by_size)
deferred_revenue = _job(prepaid.deferred_revenue)
client_package_renewal = _job(prepaid.client_package_renewal)
allocate_sessions = _job(prepaid.allocate_sessions)

# Schedules and bookings.
trainer_workload = _job(schedule.trainer_workload)
slot_utilization = _job(schedule.slot_utilization)
slot_headcount = _job(schedule.slot_headcount)
overlapping_trainer_slots = _job(schedule.overlapping_trainer_slots)
session_slot_mismatch = _job(schedule.session_slot_mismatch)
cancellation_rate_by_client = _job(schedule.cancellation_rate_by_client)
approx_top_booked_clients = _job(schedule.approx_top_booked_clients)
offer_free_places = _job(matching.offer_free_places)
place_occupancy = _job(places.place_occupancy)
conflict_free_timetable = _job(planning.conflict_free_timetable)
booking_forecast = _job(planning.booking_forecast)

# Clients and progress.
client_inactivity = _job(clients.client_inactivity)
session_streaks = _job(clients.session_streaks)
progress_trend = _job(clients.progress_trend)
weight_trend = _job(clients.weight_trend)
progress_monthly = _job(clients.progress_monthly)
review_summary_by_trainer = _job(clients.review_summary_by_trainer)
news_activity = _job(clients.news_activity)
trainer_rating_trend = _job(clients.trainer_rating_trend)
trainer_retention = _job(clients.trainer_retention)
training_effect = _job(training.training_effect)
body_measurements = _job(training.body_measurements)

# Learned scores.
payment_failure_model = _job(models.payment_failure_model)
session_cancellation_model = _job(models.session_cancellation_model)
client_churn_model = _job(models.client_churn_model)
client_segments = _job(models.client_segments)

# Data quality over the declared rules.
check_primary_key = _job(quality.check_primary_key)
check_unique = _job(quality.check_unique)
check_not_null = _job(quality.check_not_null)
check_foreign_key = _job(quality.check_foreign_key)
integrity_report = _job(quality.integrity_report)


def conform_schema(spark: SparkSession, root: str, table: str = "payment") -> DataFrame:
    """A raw table in its declared schema; fails naming the column if a value does not fit."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet"), table)


def delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Sessions blocking the delete of future closed slots (see `quality.future_closed_slots`)."""
    t = Tables(spark, root)
    return quality.delete_blockers(t, quality.future_closed_slots(t))


def delete_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete future closed slots that no session blocks, with their bookings.

    Writes new schedule_trainer and schedule_client snapshots under `out`
    (default: a folder of this input under spark.checkpoint.dir) and returns
    the deleted bookings, read back from the written report.
    """
    t = Tables(spark, root)
    store = SnapshotStore(spark, out or job_dir(spark, "delete_cascade", root))
    deleted, slots, booked = quality.delete_cascade(t, quality.future_closed_slots(t))
    quality.publish(store, deleted_bookings=deleted, schedule_trainer=slots, schedule_client=booked)
    return store.read("deleted_bookings")


def delete_set_null(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete trainers with no posts and no slots; their clients' trainer_id becomes NULL.

    Writes new trainer and client snapshots and returns the changed clients.
    """
    t = Tables(spark, root)
    store = SnapshotStore(spark, out or job_dir(spark, "delete_set_null", root))
    changed, trainers, clients_ = quality.delete_set_null(t, quality.removable_trainers(t))
    quality.publish(store, unassigned_clients=changed, trainer=trainers, client=clients_)
    return store.read("unassigned_clients")


def reassign_clients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give clients without a working trainer a new one, spreading them evenly.

    Writes a new client snapshot and returns the reassigned phones with their new trainers.
    """
    t = Tables(spark, root)
    store = SnapshotStore(spark, out or job_dir(spark, "reassign_clients", root))
    store.write(matching.reassign_clients(t), "reassigned_clients")
    assigned = store.read("reassigned_clients")
    store.write(matching.with_new_trainers(t, assigned), "client")
    return assigned


def erase_clients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Erase inactive clients from every table; returns the rows deleted and unlinked in each."""
    ensure_checkpoint_dir(spark)
    return upkeep.erase_clients(Tables(spark, root), TableSet(spark, out or job_dir(spark, "erase_clients", root)))


def repair_references(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair country names and phones that miss their parent row by case or white space only; returns the repairs."""
    ensure_checkpoint_dir(spark)
    return upkeep.repair_references(Tables(spark, root), TableSet(spark, out or job_dir(spark, "repair_references", root)))


def reconcile_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each payment should bring beside the money that moved; entries that fit none are written apart."""
    # Money entries are no part of the input's id, so each run without `out` has a folder of its own.
    folder = out or f"{job_dir(spark, 'reconcile_payments', root)}/{uuid.uuid4().hex}"
    return reconcile.reconcile_payments(Tables(spark, root), SnapshotStore(spark, folder))


def ingest_raw_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curate the twelve raw tables with quarantine; returns rows read, accepted and quarantined."""
    return ingest.ingest(spark, root, out or job_dir(spark, "ingest_raw_tables", root))


def run_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the six business reports; returns each report's row count."""
    return ingest.run_reports(Tables(spark, root), out or job_dir(spark, "run_reports", root))

# Seeded stand-in data.  Each generator reads the existing tables and returns new rows.
gen_clients = _job(generate.gen_clients)
gen_progress = _job(generate.gen_progress)
gen_schedule = _job(generate.gen_schedule)
gen_slot_bookings = _job(generate.gen_slot_bookings)
gen_pair_bookings = _job(generate.gen_pair_bookings)
gen_packages = _job(generate.gen_packages)
backfill_packages = _job(generate.backfill_packages)
gen_sessions = _job(generate.gen_sessions)
gen_news = _job(generate.gen_news)
gen_reviews = _job(generate.gen_reviews)
gen_payments = _job(generate.gen_payments)
sample_rows = _job(generate.sample_rows)


def load_seed_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Generate, validate and write a complete seeded dataset; returns rows per table."""
    store = SnapshotStore(spark, out or job_dir(spark, "load_seed_dataset", root) + "/" + uuid.uuid4().hex)
    return generate.load_seed_dataset(Tables(spark, root), store)


# Streams over a table's Parquet files.  Without `out`, results and checkpoints
# live in a folder of this input under spark.checkpoint.dir, so calling a job
# again resumes from its checkpoint instead of counting rows twice.
def _stream_out(spark: SparkSession, name: str, root: str, out: str | None) -> str:
    return out or job_dir(spark, name, root, stream=True)


def stream_discount_impact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running gross, discounts, net and discount share of the payment stream."""
    src = stream_io.stream_table(spark, root, "payment")
    return stream_jobs.stream_discount_impact(Tables(spark, root), src,
                                          _stream_out(spark, "stream_discount_impact", root, out))


def stream_daily_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Net revenue per payment day from the payment stream, accepting rows up to 45 days late."""
    src = stream_io.stream_table(spark, root, "payment")
    return stream_jobs.stream_daily_revenue(Tables(spark, root), src,
                                        _stream_out(spark, "stream_daily_revenue", root, out))


def stream_session_status_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running sessions per type and status; each session counted once."""
    src = stream_io.stream_table(spark, root, "training_session")
    return stream_jobs.stream_session_status_counts(
        spark, src, _stream_out(spark, "stream_session_status_counts", root, out))


def stream_latest_progress(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each client's latest measurement, whatever order measurements arrive in."""
    src = stream_io.stream_table(spark, root, "progress")
    return stream_jobs.stream_latest_progress(spark, src, _stream_out(spark, "stream_latest_progress", root, out))


def stream_dedup_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each payment passed on once from a stream that redelivers copies."""
    src = stream_io.stream_table(spark, root, "payment")
    return stream_jobs.stream_dedup_payments(spark, src, _stream_out(spark, "stream_dedup_payments", root, out))


def stream_full_class_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One alert per slot when its live bookings reach ten."""
    src = stream_io.stream_table(spark, root, "schedule_client")
    return stream_jobs.stream_full_class_alerts(spark, src,
                                            _stream_out(spark, "stream_full_class_alerts", root, out))

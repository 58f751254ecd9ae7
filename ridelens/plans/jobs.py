"""Runnable jobs: each reads the tables in a data folder and returns one result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``bookings``, ``booking_updates``, ``feed_lines``, ``zones``
and ``category_codes``. Jobs that write tables put them in a new folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import (
    approximate, cancellations, changes, cleaning, customers, dedupe, demand, drivers, fleet, history,
    idle_drivers, locations, models, outlook, payouts, profiling, quality, shared_riders, statistics, timeseries, track_record,
)
from ridelens.plans import published
from ridelens.plans.rides import load_clean, load_deduped, load_rides, rides_of
from ridelens.session import checkpoint_root, scratch_path, written
from ridelens.sources import batches, csv_files, feed, tables

# ---- sources, cleaning and merges -------------------------------------------------


def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per booking."""
    return load_deduped(spark, data_dir)


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bookings and write them as a Parquet table; return the written table."""
    path = scratch_path(spark, "clean_bookings")
    load_clean(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def ride_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides table that every report reads."""
    return load_rides(spark, data_dir)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six label codes per booking."""
    filled = cleaning.fill_and_parse(load_deduped(spark, data_dir), ["payment_method"])
    return cleaning.encode_categories(filled, tables.category_codes(spark, data_dir)).select(
        "booking_id", *[f"{c}_code" for c in cleaning.CATEGORICAL_COLUMNS]
    )


def imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill values fitted by the cleaning job."""
    return cleaning.imputation_statistics(load_deduped(spark, data_dir))


def _write_cleaned_csv(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the cleaned table as indexed CSV; return the written rows.

    The raw records are put in order before repeats are dropped, so one shuffle does for both.
    """
    ordered = dedupe.dedupe_bookings(tables.bookings(spark, data_dir).repartitionByRange("booking_id"))
    checkpoint_root(spark)
    clean = cleaning.clean_rides(csv_files.numbered(ordered), tables.category_codes(spark, data_dir), csv_files.INDEX_COLUMN)
    return csv_files.save_indexed_csv(clean, path)


def export_indexed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as headed CSV with a dense row index; return the written rows.

    The files are read back and compared with what was written.
    """
    path = scratch_path(spark, "cleaned_csv")
    indexed = _write_cleaned_csv(spark, data_dir, path)
    back = csv_files.read_indexed_csv(spark, path)
    if not csv_files.same_rows(indexed, back):
        raise ValueError(f"the CSV files in {path} do not give back every row that was written")
    return back


def cleaned_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned table to CSV and read it back with its types."""
    path = scratch_path(spark, "cleaned_csv")
    _write_cleaned_csv(spark, data_dir, path)
    return csv_files.read_cleaned_csv(spark, path)


def parse_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw records from the dropped CSV files; malformed lines are written with file and line."""
    lines = tables.feed_lines(spark, data_dir)
    feed.malformed_lines(lines).write.parquet(scratch_path(spark, "malformed_feed_lines"))
    return feed.parse_feed_files(lines)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each dropped CSV file."""
    return feed.feed_file_audit(tables.feed_lines(spark, data_dir))


def ingest_feed_into_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parsed feed records into the bookings table and write it; return the table."""
    records = feed.parse_feed_files(tables.feed_lines(spark, data_dir))
    merged = changes.ingest_feed_into_bookings(load_deduped(spark, data_dir), records)
    path = scratch_path(spark, "bookings_with_feed")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def apply_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the bookings table and write it; unknown changes set aside."""
    bookings = tables.bookings(spark, data_dir)
    updates = tables.booking_updates(spark, data_dir)
    path = scratch_path(spark, "bookings_changed")
    changes.unknown_booking_changes(bookings, updates).write.parquet(f"{path}/set_aside")
    changes.apply_booking_changes(load_deduped(spark, data_dir), updates).write.parquet(f"{path}/bookings")
    return spark.read.parquet(f"{path}/bookings")


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each booking with the time in which it held; return the table."""
    found = history.booking_history(tables.bookings(spark, data_dir), tables.booking_updates(spark, data_dir))
    return written(found, scratch_path(spark, "booking_history"))


def restate_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily figures, apply the change feed, and publish anew only the days that it changes; return these."""
    table, deduped = scratch_path(spark, "daily_figures"), load_deduped(spark, data_dir)
    published.restate(history.daily_figures(deduped), table)
    changed = changes.apply_booking_changes(deduped, tables.booking_updates(spark, data_dir))
    return published.restate(history.daily_figures(changed), table)


def driver_weekly_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle what drivers are owed for every week up to the last event; return the settled weeks."""
    bookings, updates = tables.bookings(spark, data_dir), tables.booking_updates(spark, data_dir)
    table = scratch_path(spark, "driver_payouts")
    events = bookings.select(F.col("received_at").alias("at")).union(updates.select("updated_at"))
    last = events.agg(F.max("at").cast("date").alias("last")).first()["last"]
    if last is not None:
        monday = last + dt.timedelta(days=7 - last.weekday())
        published.settle_weeks(payouts.weekly_payouts(history.booking_history(bookings, updates)), table, monday)
    return batches.read_batches(spark, table, payouts.PAYOUTS_SCHEMA)


def validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per data rule in the raw bookings."""
    return quality.validate_bookings(tables.bookings(spark, data_dir),
                                     tables.category_codes(spark, data_dir))


def quarantine_bad_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined bookings; return the quarantine's ids and reasons."""
    accepted, quarantined = quality.quarantine_bad_bookings(
        load_deduped(spark, data_dir), tables.category_codes(spark, data_dir)
    )
    path = scratch_path(spark, "quarantine")
    accepted.write.parquet(f"{path}/accepted")
    quarantined.write.parquet(f"{path}/quarantined")
    return spark.read.parquet(f"{path}/quarantined").select("booking_id", "reasons")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delays per booking day."""
    return quality.late_arrival_profile(tables.bookings(spark, data_dir))


def change_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that only the source sequence can order."""
    return quality.change_conflicts(tables.booking_updates(spark, data_dir))


def orphan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes for bookings known nowhere."""
    records = feed.parse_feed_files(tables.feed_lines(spark, data_dir))
    return quality.orphan_changes(tables.booking_updates(spark, data_dir),
                                  tables.bookings(spark, data_dir), records)


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location values that match no zone."""
    return locations.unmatched_locations(load_deduped(spark, data_dir), tables.zones(spark, data_dir))


# ---- profiles ---------------------------------------------------------------------


def preview_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_bookings(tables.bookings(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_schema(tables.bookings(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_describe(tables.bookings(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_nulls(tables.bookings(spark, data_dir))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.select_numeric(tables.bookings(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(tables.bookings(spark, data_dir))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.flag_counts(cleaning.fill_flags(load_deduped(spark, data_dir)))


def corr_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.corr_raw(tables.bookings(spark, data_dir))


# ---- reports over rides -----------------------------------------------------------


def _over_rides(report, *columns: str):
    """A job that runs a report on the rides; they have only ``columns``, or all if none are named."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(load_rides(spark, data_dir, *columns))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


status_distribution = _over_rides(fleet.status_distribution, "booking_status")
vehicle_stats = _over_rides(
    fleet.vehicle_stats,
    "vehicle_type", "booking_id", "booking_value", "ride_distance", "driver_rating", "wait_ratio",
)
vehicle_profitability = _over_rides(
    fleet.vehicle_profitability,
    "vehicle_type", "commission", "booking_value", "speed_efficiency", "ride_distance", "booking_id",
)
vehicle_class_yield = _over_rides(
    fleet.vehicle_class_yield,
    "vehicle_type", "booking_value", "ride_distance", "commission", "booking_id",
)

daily_volume = _over_rides(timeseries.daily_volume, "booking_date", "booking_id", "booking_status")
monthly_avg_fare = _over_rides(timeseries.monthly_avg_fare, "booking_date", "booking_value")
hourly_demand = _over_rides(timeseries.hourly_demand, "pickup_hour")
hourly_efficiency = _over_rides(timeseries.hourly_efficiency, "pickup_hour", "speed_efficiency")
daily_kpis = _over_rides(
    timeseries.daily_kpis,
    "booking_date", "booking_status", "booking_value", "avg_ctat", "driver_rating",
)
seasonal_revenue = _over_rides(
    timeseries.seasonal_revenue,
    "booking_date", "booking_id", "booking_status", "booking_value",
)
peak_demand_lift = _over_rides(timeseries.peak_demand_lift, "pickup_hour")

cancellation_impact = _over_rides(
    cancellations.cancellation_impact,
    "booking_status", "booking_value", "commission",
)
median_cancelled_wait = _over_rides(cancellations.median_cancelled_wait, "booking_status", "avg_ctat")
cancel_rate_by_wait = _over_rides(cancellations.cancel_rate_by_wait, "avg_ctat", "booking_status")
wait_category_impact = _over_rides(
    cancellations.wait_category_impact,
    "avg_ctat", "booking_id", "cancelled_by_customer", "customer_rating",
)
journey_funnel = _over_rides(
    cancellations.journey_funnel,
    "booking_status", "cancelled_by_customer", "cancelled_by_driver", "incomplete_ride",
)
cancellation_loss_share = _over_rides(
    cancellations.cancellation_loss_share,
    "booking_status", "booking_value",
)
wait_threshold_effect = _over_rides(
    cancellations.wait_threshold_effect,
    "avg_ctat", "booking_status", "driver_rating", "customer_rating",
)
top_customer_cancel_reasons = _over_rides(cancellations.top_customer_cancel_reasons, "customer_cancel_reason")
top_driver_cancel_reasons = _over_rides(cancellations.top_driver_cancel_reasons, "driver_cancel_reason")

driver_efficiency = _over_rides(
    drivers.driver_efficiency,
    "driver_id", "speed_efficiency", "driver_rating", "booking_id", "booking_value",
)
top_bottom_drivers = _over_rides(
    drivers.top_bottom_drivers,
    "driver_id", "speed_efficiency", "driver_rating", "booking_id", "booking_value",
)
top_performing_drivers = _over_rides(
    drivers.top_performing_drivers,
    "driver_id", "speed_efficiency", "driver_rating", "booking_id", "booking_value",
)
driver_cancellations_by_hour = _over_rides(
    drivers.driver_cancellations_by_hour,
    "driver_id", "pickup_hour", "booking_status",
)
driver_churn_risk = _over_rides(drivers.driver_churn_risk, "driver_id", "booking_date", "booking_status")

customer_value = _over_rides(
    customers.customer_value,
    "customer_id", "booking_id", "booking_value", "cancelled_by_customer", "customer_rating",
)
spend_segment_counts = _over_rides(
    customers.spend_segment_counts,
    "customer_id", "booking_id", "booking_value", "cancelled_by_customer", "customer_rating",
)
customer_lifetime_value = _over_rides(
    customers.customer_lifetime_value,
    "customer_id", "booking_id", "booking_value", "cancelled_by_customer", "customer_rating",
    "payment_method",
)
customer_tiers = _over_rides(
    customers.customer_tiers,
    "customer_id", "booking_id", "booking_value", "cancelled_by_customer", "customer_rating",
    "payment_method",
)
tier_crosstab = _over_rides(
    customers.tier_crosstab,
    "customer_id", "booking_id", "booking_value", "cancelled_by_customer", "customer_rating",
    "payment_method",
)
high_value_rides = _over_rides(customers.high_value_rides)
high_value_vehicle_share = _over_rides(
    customers.high_value_vehicle_share,
    "customer_id", "booking_id", "booking_value", "cancelled_by_customer", "customer_rating",
    "vehicle_type", "booking_status",
)
payment_preferences = _over_rides(
    customers.payment_preferences,
    "customer_id", "booking_id", "booking_value", "cancelled_by_customer", "customer_rating",
    "payment_method",
)
tier_revenue_share = _over_rides(
    customers.tier_revenue_share,
    "customer_id", "booking_id", "booking_value", "cancelled_by_customer", "customer_rating",
    "payment_method",
)
declining_high_value_customers = _over_rides(
    customers.declining_high_value_customers,
    "booking_date", "customer_id", "booking_id", "booking_value", "cancelled_by_customer",
    "customer_rating",
)

top_pickup_locations = _over_rides(
    locations.top_pickup_locations,
    "pickup_location", "booking_id", "customer_id", "booking_value", "wait_ratio",
)
top_drop_locations = _over_rides(
    locations.top_drop_locations,
    "drop_location", "booking_id", "customer_id", "booking_value", "wait_ratio",
)
top_routes = _over_rides(
    locations.top_routes,
    "pickup_location", "drop_location", "booking_id", "booking_value", "commission", "ride_distance",
)
top_wait_locations = _over_rides(locations.top_wait_locations, "pickup_location", "avg_ctat", "booking_id")
zone_wait_gap = _over_rides(locations.zone_wait_gap, "avg_ctat", "pickup_location")
route_revenue_share = _over_rides(
    locations.route_revenue_share,
    "booking_status", "booking_value", "pickup_location", "drop_location",
)
airport_route_earnings = _over_rides(
    locations.airport_route_earnings,
    "booking_status", "pickup_location", "drop_location", "booking_value", "commission", "ride_distance",
)

corr_features = _over_rides(
    statistics.corr_features,
    "avg_vtat", "avg_ctat", "booking_value", "ride_distance", "driver_rating", "customer_rating",
    "commission", "fare_per_km", "speed_efficiency", "wait_ratio",
)
corr_efficiency = _over_rides(
    statistics.corr_efficiency,
    "speed_efficiency", "avg_vtat", "avg_ctat", "wait_ratio", "ride_distance", "driver_rating",
)
fare_distance_regression = _over_rides(
    statistics.fare_distance_regression,
    "booking_status", "vehicle_type", "booking_value", "ride_distance",
)
wait_box_by_status = _over_rides(statistics.wait_box_by_status, "booking_status", "avg_ctat")
efficiency_box_by_vehicle = _over_rides(
    statistics.efficiency_box_by_vehicle,
    "vehicle_type", "speed_efficiency",
)
rating_histograms = _over_rides(statistics.rating_histograms, "driver_rating", "customer_rating")
rating_hexbin = _over_rides(statistics.rating_hexbin, "driver_rating", "customer_rating")
efficiency_rating_density = _over_rides(
    statistics.efficiency_rating_density,
    "speed_efficiency", "driver_rating",
)
clip_outliers = _over_rides(
    statistics.clip_outliers,
    "booking_value", "ride_distance", "avg_vtat", "avg_ctat", "booking_id",
)

approx_distinct_riders_by_zone = _over_rides(
    approximate.approx_distinct_riders_by_zone,
    "pickup_location", "customer_id",
)
approx_fare_quantiles_by_vehicle = _over_rides(
    approximate.approx_fare_quantiles_by_vehicle,
    "booking_status", "vehicle_type", "booking_value",
)
frequent_routes_approx = _over_rides(approximate.frequent_routes, "pickup_location", "drop_location")

fare_model = _over_rides(
    models.fare_model,
    "booking_status", "booking_value", "ride_distance", "avg_vtat", "avg_ctat", "driver_rating",
    "customer_rating",
)

customer_retention_cohorts = _over_rides(outlook.customer_retention_cohorts, "customer_id", "booking_date")
surge_pricing_effect = _over_rides(
    outlook.surge_pricing_effect,
    "pickup_hour", "vehicle_type", "booking_status", "booking_value", "ride_distance",
)
cancellation_recovery = _over_rides(
    outlook.cancellation_recovery,
    "booking_status", "booking_ts", "booking_value", "customer_id", "booking_id",
)
customer_return_forecast = _over_rides(outlook.customer_return_forecast, "customer_id", "booking_date")
wait_reduction_what_if = _over_rides(outlook.wait_reduction_what_if, "avg_ctat", "booking_status")


def _over_rides_and_zones(report, *columns: str):
    """A job that runs a report on the rides, which have only ``columns``, and the zone list."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(load_rides(spark, data_dir, *columns), tables.zones(spark, data_dir))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


peak_waiting_riders = _over_rides_and_zones(
    demand.peak_waiting_riders,
    "pickup_location", "booking_ts", "avg_ctat",
)
minutes_since_zone_completion = _over_rides_and_zones(
    demand.minutes_since_zone_completion,
    "booking_id", "pickup_location", "booking_ts", "booking_status",
)
zone_demand_forecast = _over_rides_and_zones(demand.zone_demand_forecast, "pickup_location", "booking_date")
idle_driver_what_if = _over_rides_and_zones(
    idle_drivers.idle_driver_what_if,
    "booking_id", "driver_id", "booking_ts", "booking_status", "pickup_location", "drop_location",
)


def booking_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 30-day record behind each booking as a table; return the table."""
    rides = load_rides(spark, data_dir, "booking_id", "booking_ts", "booking_status", "customer_id", "driver_id", "pickup_location")
    return written(track_record.booking_risk_features(rides), scratch_path(spark, "booking_risk_features"))


def riders_shared_by_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of riders per zone and month, and estimate from these the riders that zones share."""
    zones = tables.zones(spark, data_dir)
    summaries = shared_riders.rider_summaries(load_rides(spark, data_dir, "pickup_location", "customer_id", "booking_date"), zones)
    return shared_riders.shared_riders_by_period(written(summaries, scratch_path(spark, "rider_summaries")), zones)


def booking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's sessions and the share of them that ends in a ride; return the sessions."""
    rides = load_rides(spark, data_dir, "customer_id", "booking_ts", "booking_id", "booking_status")
    path = scratch_path(spark, "sessions")
    sessions = written(demand.booking_sessions(rides), f"{path}/sessions")
    demand.sessions_with_ride(sessions).write.parquet(f"{path}/summary")
    return sessions


REPORTS_AT_ONCE = 8
REPORTS_SCHEMA = "report string, rows long, path string"
#: The reports that the daily run rewrites, each a function of the rides.
DAILY_REPORTS = [
    fleet.status_distribution, fleet.vehicle_stats, fleet.vehicle_profitability, fleet.vehicle_class_yield,
    timeseries.daily_volume, timeseries.monthly_avg_fare, timeseries.hourly_demand, timeseries.hourly_efficiency,
    timeseries.daily_kpis, timeseries.seasonal_revenue, timeseries.peak_demand_lift,
    cancellations.cancellation_impact, cancellations.median_cancelled_wait, cancellations.cancel_rate_by_wait,
    cancellations.wait_category_impact, cancellations.journey_funnel, cancellations.cancellation_loss_share,
    cancellations.wait_threshold_effect, cancellations.top_customer_cancel_reasons,
    cancellations.top_driver_cancel_reasons,
    drivers.driver_efficiency, drivers.top_bottom_drivers, drivers.top_performing_drivers,
    drivers.driver_cancellations_by_hour, drivers.driver_churn_risk,
    customers.customer_value, customers.spend_segment_counts, customers.customer_lifetime_value,
    customers.customer_tiers, customers.tier_crosstab, customers.high_value_rides, customers.high_value_vehicle_share,
    customers.payment_preferences, customers.tier_revenue_share, customers.declining_high_value_customers,
    locations.top_pickup_locations, locations.top_drop_locations, locations.top_routes, locations.top_wait_locations,
    locations.zone_wait_gap, locations.route_revenue_share, locations.airport_route_earnings,
    statistics.corr_features, statistics.corr_efficiency, statistics.fare_distance_regression,
    statistics.wait_box_by_status, statistics.efficiency_box_by_vehicle, statistics.rating_histograms,
    statistics.rating_hexbin, statistics.efficiency_rating_density,
    outlook.customer_retention_cohorts, outlook.surge_pricing_effect, outlook.cancellation_recovery,
    outlook.wait_reduction_what_if, statistics.clip_outliers, models.fare_model,
    approximate.approx_distinct_riders_by_zone, approximate.approx_fare_quantiles_by_vehicle, approximate.frequent_routes,
]


def refresh_reports(rides: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Write every report on the rides under ``root``; one row per report with its rows and path.

    The new reports become the current ones together, once all are written; see ``current_reports``.
    """
    spark, folder = rides.sparkSession, f"{root}/{uuid.uuid4().hex}"
    reports = {report.__name__: report for report in DAILY_REPORTS}
    reports["zone_area_revenue"] = lambda rides: locations.zone_area_revenue(rides, zones)

    def refresh(name: str) -> tuple[str, int, str]:
        path = f"{folder}/{name}"
        return name, written(reports[name](rides), path).count(), path

    # Reports don't depend on each other, so Spark gets several at a time.
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        rows = spark.createDataFrame(list(pool.map(refresh, reports)), REPORTS_SCHEMA)
    batches.add_batch(rows, f"{root}/current", max(batches.live_folders(spark, f"{root}/current"), default=-1) + 1)
    return rows


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports of the last refresh under ``root`` that was completed."""
    folders = batches.live_folders(spark, f"{root}/current")
    return spark.read.schema(REPORTS_SCHEMA).parquet(folders[max(folders)])


def daily_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bookings once and refresh every report on them; return the list of current reports."""
    root = f"{checkpoint_root(spark)}/daily_reports"
    bookings = written(load_deduped(spark, data_dir), scratch_path(spark, "bookings"))
    rides = written(rides_of(bookings, tables.category_codes(spark, data_dir)), scratch_path(spark, "rides"))
    return refresh_reports(rides, tables.zones(spark, data_dir), root)


def zone_area_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per district of the pickup zone."""
    rides = load_rides(spark, data_dir, "booking_status", "booking_value", "pickup_location")
    return locations.zone_area_revenue(rides, tables.zones(spark, data_dir))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of every booking from a model fitted on earlier bookings."""
    rides = load_rides(spark, data_dir, "booking_id", "booking_date", "booking_status", "avg_ctat", "avg_vtat", "pickup_hour",
                       "vehicle_type", "pickup_location")
    # Fitting and scoring read the rides about ten times.
    return models.cancellation_risk_model(written(rides, scratch_path(spark, "risk_rides")), tables.zones(spark, data_dir))

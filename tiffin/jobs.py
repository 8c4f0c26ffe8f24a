"""Every named job, for running by name from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import (
    analytics, audits, competitors, customers, drift, extract, forecast, history, incremental, models, refresh, reports,
    source_gate, warehouse,
)
from tiffin.streaming import events, landing, matching

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    f.__name__: f
    for f in (
        reports.discount_by_category_report, reports.orders_by_cooking_bin_report,
        warehouse.source_extract_landing, warehouse.order_detail_build, warehouse.restaurant_detail_build,
        warehouse.order_detail_new_build, warehouse.restaurant_detail_new_build, warehouse.partition_audit,
        warehouse.discount_null_counts, warehouse.null_discount_orders, warehouse.table_preview,
        refresh.warehouse_count_gate, refresh.warehouse_catalog_publish, refresh.catalog_sql_scan,
        refresh.daily_full_refresh, source_gate.source_quality_gate, incremental.daily_incremental_refresh,
        drift.report_drift_check,
        history.late_order_backfill_audit, history.restaurant_scd_history, history.order_restaurant_as_of,
        forecast.order_demand_forecast, forecast.category_order_breaks, competitors.nearest_competitors,
        customers.rolling_active_customers, customers.restaurants_ordered_together,
        audits.primary_key_check, audits.order_exact_duplicates, audits.order_conflicting_versions,
        audits.order_dedup_clean, audits.restaurants_without_orders, audits.orphan_orders_audit,
        audits.order_restaurant_enriched, audits.column_profile, audits.cooking_bin_gap_audit,
        audits.order_validation_quarantine, audits.restaurant_validation_quarantine,
        extract.schema_contract_check, extract.order_lines_parse, extract.restaurant_lines_parse,
        extract.incremental_day_append, extract.restaurant_snapshot_merge,
        analytics.discount_by_category_day, analytics.null_discount_share_by_category,
        analytics.orders_by_category_cooking_bin, analytics.order_count_rollup,
        analytics.top_restaurants_per_category, analytics.price_percentiles_by_category,
        analytics.approx_price_quantiles_by_category, analytics.cancellation_rate_by_category_hour,
        analytics.restaurant_daily_stats, analytics.hourly_order_volume, analytics.status_by_day,
        analytics.user_order_summary, analytics.driver_daily_workload, analytics.reorder_rate_by_restaurant,
        analytics.user_cohort_retention, analytics.user_order_gaps, analytics.daily_gap_check,
        analytics.restaurant_grid_density, analytics.approx_distinct_users_by_day,
        analytics.heavy_hitter_restaurants, analytics.stratified_order_sample,
        models.delivery_zone_kmeans, models.user_restaurant_components, models.restaurant_transition_rank,
        models.prep_time_vs_estimate, models.cancellation_classifier, models.delivery_time_regression,
        landing.order_stream_landing,
        events.status_event_dedup, events.order_status_upsert, events.delivery_duration_stream,
        events.status_counts_by_window, events.windowed_counts_with_watermark, events.restaurant_hourly_activity,
        events.late_event_report, events.driver_activity_sessions, events.event_order_reconciliation,
        matching.order_event_match_stream,
    )
}

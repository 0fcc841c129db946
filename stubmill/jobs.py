"""Every job that needs only a session and the folder of the raw tables, by name.

Those that publish also take ``warehouse_dir``. The first line of a job's docstring says what it is for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stubmill.feed import archive
from stubmill.history import reports as history_reports
from stubmill.history import users as user_history
from stubmill.incremental import category_mart, diagnostics, fact
from stubmill.learning import clusters, forecast, listing_sale, repeat_purchase
from stubmill.models import intermediate, marts
from stubmill.networks import accounts, influence, resale
from stubmill.plans import backfill, daily
from stubmill.quality import findings, freshness, listings, quarantine, volume
from stubmill.recommendations import peers, personal
from stubmill.reports import buyers, events, operations, revenue
from stubmill.sketches import estimates
from stubmill.streaming import (
    buyer_totals,
    fact_upserts,
    hourly_revenue,
    quick_sales,
    sale_checks,
    user_versions,
)

_JOBS = (
    daily.daily_run,
    daily.daily_run_next_day,
    backfill.daily_run_backfill,
    daily.daily_build,
    daily.daily_build_with_quarantine,
    daily.daily_test,
    daily.staging_layer_build,
    daily.intermediate_layer_build,
    daily.marts_layer_build,
    daily.adhoc_selected_run,
    intermediate.int_sales_enriched,
    intermediate.int_user_stats,
    marts.fct_sales,
    marts.dim_users,
    marts.mart_sales_by_category,
    marts.mart_top_events,
    marts.mart_venue_performance,
    marts.mart_user_segments,
    fact.fct_sales_incremental,
    fact.fct_sales_backfill,
    fact.fct_sales_new_column,
    fact.fct_sales_full_refresh,
    fact.fct_sales_repair,
    fact.fct_sales_merge_changes,
    diagnostics.fct_sales_drift_report,
    category_mart.mart_sales_by_category_refresh,
    diagnostics.late_arrival_profile,
    archive.sales_feed_file_audit,
    archive.sales_feed_daily_loads,
    archive.sales_feed_resent_files,
    archive.sales_feed_newest_rows,
    archive.sales_feed_reconcile,
    user_history.users_snapshot,
    user_history.users_snapshot_next_run,
    user_history.users_as_of,
    history_reports.sales_by_buyer_history,
    history_reports.interest_segment_transitions,
    freshness.source_freshness,
    volume.source_daily_volume,
    findings.check_null_rows,
    findings.check_duplicate_keys,
    findings.check_accepted_values,
    findings.check_relationships,
    findings.check_revenue_rules,
    listings.check_sales_against_listings,
    quarantine.sales_quarantine,
    operations.recent_queries,
    events.top_events_ranked,
    revenue.revenue_rollup,
    revenue.revenue_trend_daily,
    buyers.segment_revenue_matrix,
    events.event_seat_fill,
    events.listing_sell_through,
    events.event_booking_curve,
    revenue.holiday_revenue_lift,
    buyers.buyer_cohort_retention,
    buyers.buyer_segment_migration,
    fact_upserts.stream_fct_sales_upsert,
    user_versions.stream_users_snapshot,
    hourly_revenue.stream_category_revenue,
    buyer_totals.stream_buyer_segments,
    quick_sales.stream_listing_sales,
    sale_checks.stream_sale_checks,
    estimates.approx_venue_reach,
    estimates.approx_buyers_by_period,
    estimates.approx_ticket_price_quantiles,
    estimates.approx_dominant_keys,
    accounts.linked_user_accounts,
    resale.resale_chains,
    influence.seller_influence_rank,
    peers.segment_event_recommendations,
    peers.event_co_purchases,
    personal.personal_event_recommendations,
    clusters.buyer_clusters,
    repeat_purchase.repeat_purchase_model,
    listing_sale.listing_sale_model,
    forecast.category_revenue_forecast,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}

_STREAMS = (
    fact_upserts.FactUpserts,
    hourly_revenue.HourlyCategoryRevenue,
    buyer_totals.BuyerTotals,
    sale_checks.HourlySaleChecks,
    quick_sales.QuickSales,
    user_versions.UserHistory,
)

STREAMS = {stream.name: stream for stream in _STREAMS}

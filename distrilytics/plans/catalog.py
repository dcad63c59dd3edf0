"""Every named query, by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from distrilytics.plans import (adoption, anomalies, communities, customers, distributors, estimates, feed, forecast,
                                level_shifts, loading, name_slips, quality, reach, reports, repurchase, restatements, segments, sellers,
                                )

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "load_sale_files": loading.load_sale_files,
    "load_distributor_file": loading.load_distributor_file,
    "new_customers_by_month": reports.new_customers_by_month,
    "new_customers": reports.new_customers,
    "selling_days": reports.selling_days,
    "top_sellers_monthly": reports.top_sellers_monthly,
    "top_sellers_quarterly": reports.top_sellers_quarterly,
    "top_sellers_yearly": reports.top_sellers_yearly,
    "selling_days_calendar": reports.selling_days_calendar,
    "new_customers_per_distributor": reports.new_customers_per_distributor,
    "top_sellers_with_position": reports.top_sellers_with_position,
    "seller_period_totals": reports.seller_period_totals,
    "sales_with_distributor": reports.sales_with_distributor,
    "sale_periods": reports.sale_periods,
    "first_purchase_rows": reports.first_purchase_rows,
    "distributor_daily_activity": reports.distributor_daily_activity,
    "distributor_month_active_days": reports.distributor_month_active_days,
    "ordered_preview": reports.ordered_preview,
    "unmatched_sales": quality.unmatched_sales,
    "distributor_code_audit": quality.distributor_code_audit,
    "duplicate_sale_rows": quality.duplicate_sale_rows,
    "sale_column_profile": quality.sale_column_profile,
    "seller_name_variants": quality.seller_name_variants,
    "names_with_several_codes": quality.names_with_several_codes,
    "sale_csv_bad_records": loading.sale_csv_bad_records,
    "amount_outliers": quality.amount_outliers,
    "orphan_and_null_share_by_month": quality.orphan_and_null_share_by_month,
    "new_customer_counts": customers.new_customer_counts,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "distributor_monthly_revenue": distributors.distributor_monthly_revenue,
    "distributor_revenue_growth": distributors.distributor_revenue_growth,
    "seller_share_of_distributor": sellers.seller_share_of_distributor,
    "seller_rank_changes": sellers.seller_rank_changes,
    "top_customers_yearly": customers.top_customers_yearly,
    "new_customer_first_month_revenue": customers.new_customer_first_month_revenue,
    "returning_customer_share": customers.returning_customer_share,
    "distributor_customer_overlap": distributors.distributor_customer_overlap,
    "distributor_year_summary": distributors.distributor_year_summary,
    "idle_day_streaks": distributors.idle_day_streaks,
    "customer_purchase_gaps": customers.customer_purchase_gaps,
    "weekday_sales_profile": distributors.weekday_sales_profile,
    "seller_year_over_year": sellers.seller_year_over_year,
    "seller_activity_span": sellers.seller_activity_span,
    "customer_lifetime_summary": customers.customer_lifetime_summary,
    "monthly_rollup_by_grain": distributors.monthly_rollup_by_grain,
    "return_rate_by_distributor": distributors.return_rate_by_distributor,
    "hot_customer_share": customers.hot_customer_share,
    "second_purchase_timing": customers.second_purchase_timing,
    "customer_reach_any_period": reach.customer_reach_any_period,
    "customer_abc_classes": customers.customer_abc_classes,
    "active_customers_trailing_year": customers.active_customers_trailing_year,
    "month_end_completeness": quality.month_end_completeness,
    "month_end_restatements_job": restatements.month_end_restatements_job,
    "revenue_bridge_yearly": distributors.revenue_bridge_yearly,
    "revenue_level_shifts": level_shifts.revenue_level_shifts,
    "distributor_adoption_paths": adoption.distributor_adoption_paths,
    "misspelt_seller_names": name_slips.misspelt_seller_names,
    "feed_to_sale_table": feed.feed_to_sale_table,
    "streaming_selling_days": feed.streaming_selling_days,
    "streaming_seller_month_totals": feed.streaming_seller_month_totals,
    "streaming_top_sellers_monthly": feed.streaming_top_sellers_monthly,
    "streaming_new_customers": feed.streaming_new_customers,
    "feed_late_lines": feed.feed_late_lines,
    "feed_redeliveries": feed.feed_redeliveries,
    "feed_hourly_arrivals": feed.feed_hourly_arrivals,
    "streaming_daily_revenue_with_cutoff": feed.streaming_daily_revenue_with_cutoff,
    "closed_daily_revenue": feed.closed_daily_revenue,
    "live_reports_job": feed.live_reports_job,
    "streaming_unmatched_codes": feed.streaming_unmatched_codes,
    "approx_distinct_customers": estimates.approx_distinct_customers,
    "approx_amount_quantiles": estimates.approx_amount_quantiles,
    "approx_frequent_customers": estimates.approx_frequent_customers,
    "sampled_monthly_revenue": estimates.sampled_monthly_revenue,
    "customer_segments": segments.customer_segments,
    "monthly_revenue_forecast": forecast.monthly_revenue_forecast,
    "seller_amount_anomaly_model": anomalies.seller_amount_anomaly_model,
    "customer_distributor_communities": communities.customer_distributor_communities,
    "customer_repurchase_model": repurchase.customer_repurchase_model,
}

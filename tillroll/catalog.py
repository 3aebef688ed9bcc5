"""Every analysis by name, for the command line and for callers that pick one at run time."""

from __future__ import annotations

from tillroll.plans import (
    approximate,
    baskets,
    comparisons,
    daily,
    deliveries,
    demand,
    departments,
    items,
    loading,
    margins,
    models,
    pricing,
    quality,
    ranges,
    replenishment,
    seasonality,
    stock,
    store_months,
    store_revenue,
    warehouse,
)
from tillroll.streaming import dedup, store_days, tracker
from tillroll.streaming import store_months as streaming_store_months

_NAMES = {
    loading: ["ingest_txn_lines", "quarantine_txn_lines", "upsert_txn_lines", "load_sku_info", "store_dimension"],
    quality: ["data_quality_report", "orphan_reference_report", "duplicate_line_report", "late_arrival_report"],
    store_months: [
        "store_month_activity",
        "clean_store_months",
        "short_store_months",
        "store_month_gap_days",
        "store_return_rate",
        "basket_stats_by_store_month",
        "store_month_revenue_series",
        "store_month_anomalies",
        "new_store_ramp",
        "holiday_peak_index",
        "clean_month_coverage",
    ],
    store_revenue: [
        "store_daily_revenue",
        "store_revenue_by_income",
        "store_income_bands",
        "revenue_by_income_band",
        "revenue_by_population_band",
        "band_revenue_per_store",
        "income_extreme_stores",
        "state_daily_revenue",
        "msa_market_summary",
        "store_rank_within_state",
        "top_growth_store",
        "store_growth_ranking",
    ],
    items: [
        "catalog_item_count",
        "item_revenue_change",
        "unsold_items_by_vendor",
        "unstocked_items_by_vendor",
        "volatile_item_lines",
        "volatile_item_brand",
        "sku_return_rate",
        "brand_revenue_change",
        "markdown_events",
        "sku_sales_lifecycle",
        "top_skus_per_store",
        "vendor_revenue_change",
        "markdown_sell_through",
    ],
    departments: [
        "department_growth",
        "department_growth_inclusive",
        "department_decline",
        "department_line_drop",
        "department_unit_drop",
        "department_month_revenue",
        "vendor_department_share",
        "markdown_depth_by_department",
        "top_departments_per_state",
        "department_share_shift",
        "department_return_rate",
    ],
    seasonality: ["weakest_month_counts", "common_weakest_months", "peak_return_month_counts", "peak_return_unit_counts"],
    stock: ["stock_coverage_by_store", "dead_stock", "inventory_value_by_department"],
    daily: [
        "daily_store_revenue",
        "weekday_revenue_profile",
        "rolling_7day_store_revenue",
        "month_to_date_store_revenue",
        "register_activity",
        "store_week_revenue",
        "register_utilisation",
    ],
    deliveries: ["revenue_restatement", "excess_return_audit"],
    ranges: ["sku_abc_classes", "sales_cube"],
    demand: ["demand_forecast"],
    warehouse: ["warehouse_load"],
    comparisons: ["period_comparison"],
    margins: ["department_gross_margin", "vendor_scorecard"],
    baskets: ["department_affinity_pairs", "frequent_sku_itemsets", "sku_association_rules", "sku_co_purchase_components"],
    approximate: ["approx_distinct_skus_by_store_month", "approx_basket_value_quantiles", "approx_heavy_hitter_skus"],
    models: ["store_similarity", "store_clustering", "store_revenue_forecast", "return_propensity_model", "sku_demand_segments", "store_market_potential"],
    pricing: ["markdown_response", "revenue_change_drivers"],
    replenishment: ["stock_transfer_plan", "suspected_stockouts"],
    streaming_store_months: ["incremental_store_month_activity"],
    store_days: ["streaming_store_day_revenue", "streaming_return_alerts"],
    dedup: ["streaming_line_dedup"],
    tracker: ["streaming_clean_month_tracker"],
}

ANALYSES = {name: getattr(module, name) for module, names in _NAMES.items() for name in names}

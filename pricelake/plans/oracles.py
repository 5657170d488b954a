"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

The SQL runs over views named after the landed tables (``price_history``,
``price_monthly``, ``price_releases``, ``inflation_rates``).  Each constant
sits beside the code it checks; this module only gathers them by query name.
Queries whose output carries run-specific values (audit timestamps) or whose
rule is iterative (the decomposition tree, release catch-up, the landing
stream) have no entry and are checked by the test suite instead.
"""

from __future__ import annotations
from pricelake.operators import measures as M
from pricelake.operators import profiling as P
from pricelake.operators import quality as Q
from pricelake.operators import releases as REL
from pricelake.operators import reports as RP
from pricelake.operators import silver as S
from pricelake.operators import star as ST
from pricelake.operators import views as V
from pricelake.plans import jobs as J


def oracle_queries() -> dict[str, str]:
    return {
        "dq_report": Q.DQ_REPORT_SQL,
        "dq_gate": Q.DQ_GATE_SQL,
        "quarantine_reasons": Q.QUARANTINE_REASONS_SQL,
        "bronze_to_silver": S.BRONZE_TO_SILVER_SQL,
        "dim_date": ST.DIM_DATE_SQL,
        "dim_vehicle": ST.DIM_VEHICLE_SQL,
        "fact_prices": ST.FACT_PRICES_SQL,
        "period_continuity": ST.PERIOD_CONTINUITY_SQL,
        "fact_grain_check": ST.FACT_GRAIN_CHECK_SQL,
        "dataset_overview": V.DATASET_OVERVIEW_SQL,
        "coverage_counts": M.COVERAGE_COUNTS_SQL,
        "median_price": M.MEDIAN_PRICE_SQL,
        "period_end_coverage": M.PERIOD_END_COVERAGE_SQL,
        "period_end_median": M.PERIOD_END_MEDIAN_SQL,
        "period_end_spread": M.PERIOD_END_SPREAD_SQL,
        "snapshot_count": M.SNAPSHOT_COUNT_SQL,
        "snapshot_distribution": M.SNAPSHOT_DISTRIBUTION_SQL,
        "config_growth_pct": M.CONFIG_GROWTH_PCT_SQL,
        "code_growth_pct": M.CODE_GROWTH_PCT_SQL,
        "config_growth_abs": M.CONFIG_GROWTH_ABS_SQL,
        "log_median_price": M.LOG_MEDIAN_PRICE_SQL,
        "like_for_like_price_change": M.LIKE_FOR_LIKE_PRICE_CHANGE_SQL,
        "price_bands": M.PRICE_BANDS_SQL,
        "calendar_attributes": M.CALENDAR_ATTRIBUTES_SQL,
        "vehicle_attributes": M.VEHICLE_ATTRIBUTES_SQL,
        "market_kpis": RP.MARKET_KPIS_SQL,
        "type_mix": RP.TYPE_MIX_SQL,
        "median_by_type": RP.MEDIAN_BY_TYPE_SQL,
        "top_brands_by_variety": RP.TOP_BRANDS_BY_VARIETY_SQL,
        "price_band_distribution": RP.PRICE_BAND_DISTRIBUTION_SQL,
        "median_price_trend": RP.MEDIAN_PRICE_TREND_SQL,
        "type_composition_trend": RP.TYPE_COMPOSITION_TREND_SQL,
        "brand_positioning": RP.BRAND_POSITIONING_SQL,
        "brand_price_distribution": RP.BRAND_PRICE_DISTRIBUTION_SQL,
        "brand_model_fuel_drilldown": RP.BRAND_MODEL_FUEL_DRILLDOWN_SQL,
        "price_by_model_year": RP.PRICE_BY_MODEL_YEAR_SQL,
        "fuel_mix_by_type": RP.FUEL_MIX_BY_TYPE_SQL,
        "price_heatmap": RP.PRICE_HEATMAP_SQL,
        "slice_selection": RP.SLICE_SELECTION_SQL,
        "null_profile": P.NULL_PROFILE_SQL,
        "null_crosstab": P.NULL_CROSSTAB_SQL,
        "monthly_volume": P.MONTHLY_VOLUME_SQL,
        "volume_stats": P.VOLUME_STATS_SQL,
        "domain_profile": P.DOMAIN_PROFILE_SQL,
        "code_profile": P.CODE_PROFILE_SQL,
        "model_year_gap": P.MODEL_YEAR_GAP_SQL,
        "price_anomalies": P.PRICE_ANOMALIES_SQL,
        "grain_profile": P.GRAIN_PROFILE_SQL,
        "duplicate_profile": P.DUPLICATE_PROFILE_SQL,
        "collision_attribution": P.COLLISION_ATTRIBUTION_SQL,
        "attribute_cardinality": P.ATTRIBUTE_CARDINALITY_SQL,
        "brand_drift": P.BRAND_DRIFT_SQL,
        "model_name_drift": P.MODEL_NAME_DRIFT_SQL,
        "fuel_drift": P.FUEL_DRIFT_SQL,
        "period_watermark": REL.PERIOD_WATERMARK_SQL,
        "period_inventory": REL.PERIOD_INVENTORY_SQL,
        "latest_release": REL.LATEST_RELEASE_SQL,
        "missing_periods": REL.MISSING_PERIODS_SQL,
        "release_gaps": REL.RELEASE_GAPS_SQL,
        "coverage_trend": RP.COVERAGE_TREND_SQL,
        "extract_period": J.EXTRACT_PERIOD_SQL,
        "land_snapshot": J.LAND_SNAPSHOT_SQL,
        "load_history": J.LOAD_HISTORY_SQL,
        "bootstrap_history": J.BOOTSTRAP_HISTORY_SQL,
        "process_month": J.PROCESS_MONTH_SQL,
        "load_period": J.LOAD_PERIOD_SQL,
        "pending_periods": J.PENDING_PERIODS_SQL,
    }

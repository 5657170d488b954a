"""Query entry points over a folder of landed tables.

Each function takes ``(spark, root)``: ``root`` holds ``price_history``,
``price_monthly``, ``price_releases`` and ``inflation_rates`` as Parquet.
Star queries run on the split and star of the history, materialised once per
session (see ``layers``).  Jobs that write use a fresh folder under the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.operators import drift, forecast, price_index, revisions
from pricelake.operators import measures as M
from pricelake.operators import profiling as P
from pricelake.operators import quality as Q
from pricelake.operators import releases as REL
from pricelake.operators import reports as RP
from pricelake.operators import star as ST
from pricelake.operators import views as V
from pricelake.operators.silver import split_large
from pricelake.plans import jobs, storage
from pricelake.plans.layers import fingerprint, history_layers, history_star, table_path
from pricelake.session import new_run_dir
from pricelake.sources.bronze import read_bronze, with_source_index


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, table_path(root, "price_history"))


def _raw_history(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, table_path(root, "price_history"), with_index=False)


def _landings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "price_monthly"))


def _releases(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "price_releases"))


# Quality and the split -------------------------------------------------------

def dq_report(spark, root):
    return Q.dq_report(read_bronze(spark, table_path(root, "price_history"), check=False))


def dq_gate(spark, root):
    return Q.dq_gate(dq_report(spark, root))


def quarantine_reasons(spark, root):
    return Q.quarantine_reasons(_history(spark, root))


def bronze_to_silver(spark, root):
    return history_layers(spark, root).silver


def quarantine_rows(spark, root):
    return history_layers(spark, root).quarantine


def duplicate_rows(spark, root):
    return history_layers(spark, root).duplicates


# Star and its checks -----------------------------------------------------------

def dim_date(spark, root):
    return history_star(spark, root).dim_date


def dim_vehicle(spark, root):
    return history_star(spark, root).dim_vehicle


def fact_prices(spark, root):
    return history_star(spark, root).fact


def period_continuity(spark, root):
    return ST.period_continuity(history_layers(spark, root).silver)


def fact_grain_check(spark, root):
    return ST.fact_grain_check(history_layers(spark, root).silver)


# Views -------------------------------------------------------------------------

def prices_enriched(spark, root):
    return V.prices_enriched(history_star(spark, root))


def monthly_market_summary(spark, root):
    return V.monthly_market_summary(history_star(spark, root))


def latest_brand_summary(spark, root):
    return V.latest_brand_summary(history_star(spark, root))


def latest_fuel_mix(spark, root):
    return V.latest_fuel_mix(history_star(spark, root))


def vehicle_type_summary(spark, root):
    return V.vehicle_type_summary(history_star(spark, root))


def dataset_overview(spark, root):
    return V.dataset_overview(history_star(spark, root))


def top_brands_by_median(spark, root):
    return V.top_brands_by_median(history_star(spark, root))


# Measures ----------------------------------------------------------------------

def coverage_counts(spark, root):
    return M.coverage_counts(history_star(spark, root))


def median_price(spark, root):
    return M.median_price(history_star(spark, root))


def period_end_coverage(spark, root):
    return M.period_end_coverage(history_star(spark, root))


def period_end_median(spark, root):
    return M.period_end_median(history_star(spark, root))


def period_end_spread(spark, root):
    return M.period_end_spread(history_star(spark, root))


def period_end_by_type(spark, root, grain="quarter"):
    return M.period_end_by_type(history_star(spark, root), grain)


def snapshot_count(spark, root):
    return M.snapshot_count(history_star(spark, root))


def snapshot_distribution(spark, root):
    return M.snapshot_distribution(history_star(spark, root))


def config_growth_pct(spark, root, grain="year"):
    return M.config_growth_pct(history_star(spark, root), grain)


def code_growth_pct(spark, root, grain="year"):
    return M.code_growth_pct(history_star(spark, root), grain)


def config_growth_abs(spark, root, grain="year"):
    return M.config_growth_abs(history_star(spark, root), grain)


def like_for_like_price_change(spark, root):
    return M.like_for_like_price_change(history_star(spark, root))


def depreciation_curve(spark, root):
    return M.depreciation_curve(history_star(spark, root))


def log_median_price(spark, root):
    return M.log_median_price(history_star(spark, root))


def price_bands(spark, root):
    return M.price_bands(history_star(spark, root))


def calendar_attributes(spark, root):
    return M.calendar_attributes(history_star(spark, root))


def vehicle_attributes(spark, root):
    return M.vehicle_attributes(history_star(spark, root))


# Reports -----------------------------------------------------------------------

def market_kpis(spark, root):
    return RP.market_kpis(history_star(spark, root))


def type_mix(spark, root):
    return RP.type_mix(history_star(spark, root))


def median_by_type(spark, root):
    return RP.median_by_type(history_star(spark, root))


def top_brands_by_variety(spark, root):
    return RP.top_brands_by_variety(history_star(spark, root))


def price_band_distribution(spark, root):
    return RP.price_band_distribution(history_star(spark, root))


def median_price_trend(spark, root, grain="year"):
    return RP.median_price_trend(history_star(spark, root), grain)


def coverage_trend(spark, root, grain="year"):
    return RP.coverage_trend(history_star(spark, root), grain)


def coverage_trend_by_month(spark, root):
    return RP.coverage_trend_by_month(history_star(spark, root))


def type_composition_trend(spark, root, grain="year"):
    return RP.type_composition_trend(history_star(spark, root), grain)


def brand_positioning(spark, root):
    return RP.brand_positioning(history_star(spark, root))


def brand_model_positioning(spark, root):
    return RP.brand_positioning(history_star(spark, root), by=[C.BRAND, C.MODEL])


def brand_price_distribution(spark, root):
    return RP.brand_price_distribution(history_star(spark, root))


def brand_model_fuel_drilldown(spark, root):
    return RP.brand_model_fuel_drilldown(history_star(spark, root))


def price_by_model_year(spark, root):
    return RP.price_by_model_year(history_star(spark, root))


def fuel_mix_by_type(spark, root):
    return RP.fuel_mix_by_type(history_star(spark, root))


def price_heatmap(spark, root):
    return RP.price_heatmap(history_star(spark, root))


def price_decomposition(spark, root):
    return RP.price_decomposition(history_star(spark, root))


def slice_selection(spark, root):
    return RP.slice_selection(history_star(spark, root))


# Profiles ----------------------------------------------------------------------

def null_profile(spark, root):
    return P.null_profile(_raw_history(spark, root))


def null_crosstab(spark, root):
    return P.null_crosstab(_raw_history(spark, root))


def monthly_volume(spark, root):
    return P.monthly_volume(_raw_history(spark, root))


def volume_stats(spark, root):
    return P.volume_stats(_raw_history(spark, root))


def domain_profile(spark, root):
    return P.domain_profile(_raw_history(spark, root))


def code_profile(spark, root):
    return P.code_profile(_raw_history(spark, root))


def model_year_gap(spark, root):
    return P.model_year_gap(_raw_history(spark, root))


def price_anomalies(spark, root):
    return P.price_anomalies(_raw_history(spark, root))


def grain_profile(spark, root):
    return P.grain_profile(_raw_history(spark, root))


def duplicate_profile(spark, root):
    return P.duplicate_profile(_history(spark, root))


def collision_attribution(spark, root):
    return P.collision_attribution(_history(spark, root))


def attribute_cardinality(spark, root):
    return P.attribute_cardinality(_raw_history(spark, root))


def brand_drift(spark, root):
    return P.brand_drift(_raw_history(spark, root))


def model_name_drift(spark, root):
    return P.model_name_drift(_raw_history(spark, root))


def fuel_drift(spark, root):
    return P.fuel_drift(_raw_history(spark, root))


# Labels and forecasts -------------------------------------------------------------


def residual_value_forecast(spark, root):
    return forecast.residual_value_forecast(history_star(spark, root))


def constant_quality_index(spark, root):
    return price_index.constant_quality_index(history_star(spark, root))


def price_revision_history(spark, root):
    return revisions.price_revision_history(
        history_layers(spark, root).silver, with_source_index(_landings(spark, root)), _releases(spark, root))


# Ingest and increments -----------------------------------------------------------

def period_watermark(spark, root):
    return REL.period_watermark(_raw_history(spark, root))


def period_inventory(spark, root):
    return REL.period_inventory(_landings(spark, root))


def latest_release(spark, root):
    return REL.latest_release(_releases(spark, root))


def missing_periods(spark, root):
    return REL.missing_periods(_raw_history(spark, root), _landings(spark, root), _releases(spark, root))


def release_gaps(spark, root):
    return REL.release_gaps(_raw_history(spark, root), _releases(spark, root))


def pending_periods(spark, root):
    return REL.pending_periods(_landings(spark, root), history_layers(spark, root).silver)


def landing_drift_report(spark, root):
    return drift.landing_drift_report(_raw_history(spark, root), _landings(spark, root))


def land_snapshot(spark, root, release_tag="v2026.06.0"):
    lake = new_run_dir(spark, "lake")
    return jobs.land_snapshot(spark, table_path(root, "price_history"), release_tag, lake)


def extract_period(spark, root, year=2026, month=6):
    lake = new_run_dir(spark, "lake")
    return jobs.extract_period(spark, _raw_history(spark, root), year, month, lake)


# Sinks, catalog and jobs ---------------------------------------------------------

def _landing_batch(spark, root, release_tag):
    indexed = with_source_index(_landings(spark, root))
    return indexed.where(F.col("release_tag") == release_tag).drop("release_tag", "landed_at")


def process_month(spark, root, release_tag="v2026.09.0"):
    lake = new_run_dir(spark, "lake")
    return jobs.process_month(spark, _landing_batch(spark, root, release_tag), lake)


def load_period(spark, root, release_tag="v2026.07.0"):
    lake = new_run_dir(spark, "lake")
    summary = jobs.process_month(spark, _landing_batch(spark, root, release_tag), lake).first()
    return storage.read_back_month(spark, lake, summary[C.YEAR], summary[C.MONTH])


def load_history(spark, root):
    lake = new_run_dir(spark, "lake")
    return storage.load_history(spark, split_large(_history(spark, root)), lake)


_lakes: dict[tuple, tuple[str, DataFrame]] = {}


def _bootstrapped_lake(spark, root, fresh=True):
    """A lake after bootstrapping ``root``'s history.

    Read-only callers (``fresh=False``) share one lake per session and input;
    jobs that change the lake get their own.
    """
    key = (spark.sparkContext.applicationId, fingerprint(table_path(root, "price_history")))
    if not fresh and key in _lakes:
        return _lakes[key]
    lake = new_run_dir(spark, "lake")
    result = jobs.bootstrap_history(spark, table_path(root, "price_history"), lake)
    result = spark.createDataFrame(result.collect(), result.schema)
    if not fresh:
        _lakes[key] = (lake, result)
    return lake, result


def bootstrap_history(spark, root):
    return _bootstrapped_lake(spark, root)[1]


def build_gold(spark, root):
    lake = new_run_dir(spark, "lake")
    storage.load_history(spark, split_large(_history(spark, root)), lake)
    b = jobs.build_gold(spark, lake)
    return spark.createDataFrame(
        [(b.silver_rows, b.fact_rows, b.vehicle_rows, b.date_rows, b.first_date_key, b.last_date_key)],
        "silver_rows bigint, fact_rows bigint, vehicle_rows bigint, date_rows bigint, "
        "first_date_key int, last_date_key int")


def publish_gold(spark, root):
    lake = new_run_dir(spark, "lake")
    storage.publish_gold(spark, history_star(spark, root), lake)
    return storage.gold_table_rows(spark, lake)


def incremental_run(spark, root):
    lake, _ = _bootstrapped_lake(spark, root)
    return jobs.incremental_run(spark, lake, _raw_history(spark, root), _landings(spark, root),
                                _releases(spark, root))


def extend_star(spark, root):
    """Bootstrap the history, then add the monthly landings to its star."""
    lake, _ = _bootstrapped_lake(spark, root)
    return jobs.extend_star(spark, lake, _raw_history(spark, root), _landings(spark, root), _releases(spark, root))


def rebuild_from_bronze(spark, root, release_tag="v2026.06.0"):
    """Store the history and the later months as Bronze, then rebuild everything else from the stored copies."""
    lake = new_run_dir(spark, "lake")
    jobs.store_bronze(spark, lake, _raw_history(spark, root), _landings(spark, root), _releases(spark, root), release_tag)
    return jobs.rebuild_from_bronze(spark, lake)

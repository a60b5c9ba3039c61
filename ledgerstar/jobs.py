"""Runnable jobs: each reads the tables it needs from a folder of Parquet
tables and returns the job's result DataFrame.

Every job has the signature ``job(spark, folder)``, where ``folder`` holds
``order_lines.parquet`` and, where needed, ``raw_lines.parquet``,
``order_returns.parquet`` and ``region_managers.parquet``. Jobs that store
tables write below the store root (``spark.ledgerstar.store.dir``, else beside
the checkpoints). Streams, loads and merges keep one folder for each source, so
a later run resumes or replaces; plain exports get a folder for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import compare, delivery, history, load, matching, merge, quality, star, storage
from .plans import (approx, baskets, catalog, concentration, customers, growth, identity, misspellings, models, pricing,
                    reports, restatement, sales, tallies)
from .plans.reconciliation import report_reconciliation as _reconcile
from .schema import LINE_COLUMNS, ORDER_LINES, ORDER_RETURNS
from .session import fresh_store_path, source_store_path
from .sources import raw as raw_sources
from .sources.tables import read_table
from .streaming import lines as streams


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_returns")


def _managers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_managers")


# --- the eight reports, returns and managers -------------------------------

def subcategory_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return reports.subcategory_profitability(_lines(spark, folder))


def top_subcategories_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_subcategories_by_region(_lines(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_growth(_lines(spark, folder))


def discount_band_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_band_impact(_lines(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_lines(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_revenue(_lines(spark, folder))


def repeat_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_rate_by_segment(_lines(spark, folder))


def shipping_speed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shipping_speed(_lines(spark, folder))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.return_rate_by_category(_lines(spark, folder), _returns(spark, folder))


def losses_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    return reports.losses_by_manager(_lines(spark, folder), _managers(spark, folder))


# --- customers ---------------------------------------------------------------

def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm(_lines(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime_value(_lines(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(_lines(spark, folder))


def churned_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.churned_customers(_lines(spark, folder))


def customer_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_namesakes(_lines(spark, folder))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_revenue(_lines(spark, folder))


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return customers.order_value_bands(_lines(spark, folder))


def hot_key_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    return customers.hot_key_revenue_split(_lines(spark, folder))


def segment_region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return customers.segment_region_matrix(_lines(spark, folder))


def pareto_customers(spark: SparkSession, folder: str) -> DataFrame:
    return concentration.pareto_customers(_lines(spark, folder))


def revenue_gini(spark: SparkSession, folder: str) -> DataFrame:
    return concentration.revenue_gini(_lines(spark, folder))


def inter_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    return concentration.inter_order_gap(_lines(spark, folder))


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return identity.customer_identity_resolution(_lines(spark, folder))


def misspelt_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    return misspellings.misspelt_customer_names(_lines(spark, folder))


def product_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return identity.product_identity_resolution(_lines(spark, folder))


def customer_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_history_versions(_lines(spark, folder))


# --- sales -------------------------------------------------------------------

def yearly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.yearly_category_growth(_lines(spark, folder))


def growth_price_volume_mix(spark: SparkSession, folder: str) -> DataFrame:
    return growth.growth_price_volume_mix(_lines(spark, folder))


def rolling_quarter_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.rolling_quarter_revenue(_lines(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_cube(_lines(spark, folder))


def region_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return sales.region_year_pivot(_lines(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products_per_category(_lines(spark, folder))


def product_sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_sales_by_segment(_lines(spark, folder))


def basket_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sales.basket_size_stats(_lines(spark, folder))


def ship_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.ship_mode_mix(_lines(spark, folder))


def shipping_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sales.shipping_days_histogram(_lines(spark, folder))


def state_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.state_city_revenue(_lines(spark, folder))


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_revenue_anomalies(_lines(spark, folder))


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekday_revenue_profile(_lines(spark, folder))


def discount_band_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.discount_band_by_category(_lines(spark, folder))


def monthly_seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_seasonality_index(_lines(spark, folder))


def product_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_lifecycle(_lines(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales.late_arrival_report(_lines(spark, folder))


def manager_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return sales.manager_scorecard(_lines(spark, folder), _returns(spark, folder),
                                   _managers(spark, folder))


def returned_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return sales.returned_revenue_by_region(_lines(spark, folder), _returns(spark, folder))


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return concentration.unit_price_outliers(_lines(spark, folder))


def subcategory_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.subcategory_affinity(_lines(spark, folder))


def top_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.top_product_pairs(_lines(spark, folder))


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _reconcile(_lines(spark, folder))


# --- approximate, sampled and learned views ----------------------------------

def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(_lines(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_lines(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_lines(spark, folder))


def stratified_line_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_line_sample(_lines(spark, folder))


def discount_margin_slope(spark: SparkSession, folder: str) -> DataFrame:
    return approx.discount_margin_slope(_lines(spark, folder))


def return_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.return_propensity(_lines(spark, folder), _returns(spark, folder))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_clusters(_lines(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.revenue_forecast(_lines(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(_lines(spark, folder))


# --- normalisation and integrity ---------------------------------------------

def extract_customers(spark: SparkSession, folder: str) -> DataFrame:
    return star.extract_customers(_lines(spark, folder))


def extract_products(spark: SparkSession, folder: str) -> DataFrame:
    return star.extract_products(_lines(spark, folder))


def extract_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star.extract_orders(_lines(spark, folder))


def extract_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return star.extract_order_items(_lines(spark, folder))


def _checked_star(spark: SparkSession, folder: str) -> star.Star:
    # The integrity checks see order items with every input row, copies included.
    return star.build_star(_lines(spark, folder), collapse_copies=False)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(_checked_star(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_checked_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_checked_star(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_audit(_lines(spark, folder))


def attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.attribute_conflicts(_lines(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_lines(_lines(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(_lines(spark, folder))


def ship_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ship_date_anomalies(_lines(spark, folder))


def region_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_drift(_lines(spark, folder))


def returns_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.returns_reference_check(_returns(spark, folder), _lines(spark, folder))


def region_manager_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_manager_coverage(_lines(spark, folder), _managers(spark, folder))


# --- typing the text delivery ------------------------------------------------

def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return raw_sources.coerce_types(_raw(spark, folder))


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return raw_sources.parse_mixed_dates(_raw(spark, folder))


def ingest_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Type the delivery, quarantine rows that fail with their reason, print
    the accepted and rejected counts, and return the accepted lines."""
    accepted, rejected = raw_sources.ingest_raw_lines(_raw(spark, folder))
    quarantine = fresh_store_path(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(quarantine)
    stored = spark.read.parquet(quarantine)
    counts = _raw(spark, folder).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    rejected_n = stored.count()
    print(f"ingest_raw_lines: accepted {counts - rejected_n}, rejected {rejected_n}, "
          f"quarantine {quarantine}")
    return accepted


# --- prices --------------------------------------------------------------------

def discount_volume_test(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.discount_volume_test(_lines(spark, folder))


def price_and_cost_audit(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.price_and_cost_audit(_lines(spark, folder), read_table(spark, folder, "product_prices"))


# --- storing -----------------------------------------------------------------

def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Full-refresh load of the star, replacing the last one from this folder."""
    return load.load_star(_lines(spark, folder), source_store_path(spark, "star", folder))


def write_star(spark: SparkSession, folder: str) -> DataFrame:
    built = star.build_star(_lines(spark, folder))
    path = fresh_store_path(spark, "write_star")
    storage.write_star(built, path)
    return storage.star_row_counts(storage.read_star(spark, path))


def _last_load(spark: SparkSession, folder: str) -> star.Star:
    """What the last load or merge of this folder committed; fails if there is none."""
    return storage.read_current(spark, source_store_path(spark, "star", folder))


def run_named_report(spark: SparkSession, folder: str,
                     name_or_sql: str = "top_customers") -> DataFrame:
    """Answer a report, or SQL text, from the last committed load."""
    return catalog.run_query(_last_load(spark, folder), name_or_sql)


def reports_from_last_load(spark: SparkSession, folder: str) -> DataFrame:
    """Answer and publish all eight reports from the last committed load."""
    return catalog.publish_reports(_last_load(spark, folder), fresh_store_path(spark, "published_reports"))


def export_report_csv(spark: SparkSession, folder: str,
                      report: str = "subcategory_profitability") -> DataFrame:
    result = catalog.NAMED_REPORTS[report](_lines(spark, folder))
    path = storage.export_csv(result, fresh_store_path(spark, "exports"), report,
                              single_file=True)
    return storage.read_exported_csv(spark, path)


def partitioned_line_archive(spark: SparkSession, folder: str) -> DataFrame:
    lines = matching.without_copies(_lines(spark, folder), "row_id")
    path = source_store_path(spark, "line_archive", folder)
    storage.write_line_archive(lines, path)
    archived = storage.read_line_archive(spark, path)
    return archived.groupBy(F.col("order_year").cast("int").alias("order_year"),
                            F.col("order_month").cast("int").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("sales").cast("decimal(38,4)").alias("revenue"))


def deduplicated_extract(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_store_path(spark, "deduplicated_extract")
    matching.without_copies(_lines(spark, folder), "row_id").write.mode("errorifexists").parquet(path)
    published = spark.read.schema(ORDER_LINES).parquet(path)
    return published.select("row_id", "order_id", "order_date", "customer_id", "product_id",
                            "sales", "profit", "extracted_at")


def upsert_corrected_lines(spark: SparkSession, folder: str) -> DataFrame:
    merged, rejected = delivery.upsert_corrected_lines(_lines(spark, folder), _raw(spark, folder))
    root = source_store_path(spark, "line_store", folder)
    version = storage.new_version_path(root)
    merged.write.mode("errorifexists").parquet(version)
    rejected.write.mode("errorifexists").parquet(f"{root}/quarantine/{version.rsplit('/', 1)[1]}")
    storage.commit_version(spark, version)
    return spark.read.parquet(storage.latest_version(spark, root)).select(
        *LINE_COLUMNS, "change")


def merge_dimensions_from_delivery(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = raw_sources.ingest_raw_lines(_raw(spark, folder))
    merged = delivery.merge_dimensions(_lines(spark, folder), accepted)
    root = source_store_path(spark, "dimensions", folder)
    version = storage.new_version_path(root)
    merged.write.mode("errorifexists").partitionBy("entity").parquet(version)
    storage.commit_version(spark, version)
    stored = spark.read.parquet(storage.latest_version(spark, root))
    return stored.select("entity", "key", "name", "class", "source")


def incremental_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later delivery into the stored tables by key, and list the merged lines."""
    root = source_store_path(spark, "star", folder)
    return star.joined_lines(merge.merge_delivery(_lines(spark, folder), _raw(spark, folder), root))


def load_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later delivery into a store that holds the extract's load, and list what the merge changed."""
    root = fresh_store_path(spark, "compared_loads")
    merge.merge_delivery(_lines(spark, folder), _raw(spark, folder), root)
    return compare.load_differences(spark, *storage.committed_versions(spark, root))


def reports_after_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later delivery into the store, bring all eight reports up to date and publish them."""
    root = source_store_path(spark, "star", folder)
    merged = merge.merge_delivery(_lines(spark, folder), _raw(spark, folder), root, derive=tallies.keep_tallies)
    folders = storage.current_folders(spark, root)
    return catalog.publish_reports(merged, fresh_store_path(spark, "published_reports"),
                                   {name: spark.read.parquet(folders[name]) for name in tallies.TALLIES})


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """What each month's revenue was believed to be at the end of every later month."""
    return restatement.revenue_as_known(_lines(spark, folder), _raw(spark, folder))


def correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.correction_diff(_lines(spark, folder), _raw(spark, folder))


# --- streaming -----------------------------------------------------------------

def restartable_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = source_store_path(spark, "line_ingest", folder)
    source = streams.stream_table(spark, folder, "order_lines", ORDER_LINES)
    streams.ingest_lines(source, f"{root}/lines", f"{root}/checkpoint")
    return spark.read.schema(ORDER_LINES).parquet(f"{root}/lines")


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    root = source_store_path(spark, "monthly_revenue", folder)
    source = streams.stream_table(spark, folder, "order_lines", ORDER_LINES)
    streams.publish_stream(streams.monthly_revenue_stream(source), f"{root}/table",
                           f"{root}/checkpoint")
    return streams.read_published(spark, f"{root}/table", streams.MONTHLY_REVENUE)


def streaming_daily_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    root = source_store_path(spark, "daily_region_revenue", folder)
    source = streams.stream_table(spark, folder, "order_lines", ORDER_LINES)
    streams.publish_stream(streams.daily_region_revenue_stream(source), f"{root}/table",
                           f"{root}/checkpoint")
    return streams.read_published(spark, f"{root}/table", streams.DAILY_REGION_REVENUE)


def streaming_return_flags(spark: SparkSession, folder: str) -> DataFrame:
    root = source_store_path(spark, "return_flags", folder)
    notices = streams.stream_table(spark, folder, "order_returns", ORDER_RETURNS)
    streams.collect_notices(notices, f"{root}/out", f"{root}/checkpoint")
    flags, unmatched = streams.return_flags(spark, f"{root}/out", _lines(spark, folder))
    print(f"streaming_return_flags: unmatched notices {unmatched.agg(F.sum('notices')).first()[0] or 0}")
    return flags

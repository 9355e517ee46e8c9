"""Named queries over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``shop_events.parquet``, ``event_arrivals.parquet``, ``feed_lines.parquet``)
and returns the query's result as a DataFrame.  Queries over the clean table
clean ``shop_events`` on the way; jobs that store tables write them under
the session's shared checkpoint folder and return what they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import (
    accounts,
    attributes,
    baskets,
    brands,
    categories,
    cleaning,
    customers,
    forecasts,
    funnels,
    graph,
    history,
    models,
    paths,
    prices,
    quality,
    reports,
    sessions,
    sketches,
    summaries,
    trends,
)
from shoplake.plans import incremental, landing, layers, maintenance
from shoplake.streaming import arrivals, clean_table, dedup, ingest, late_rows, reminders, windows
from shoplake.streaming.source import arrival_stream
from shoplake.sources import feed, storage, tables
from shoplake.sources.workspace import new_work_dir


def clean_shop_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean detail table computed from ``shop_events``."""
    return cleaning.clean_events(tables.shop_events(spark, source_dir))


def clean_shop_event_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ``shop_events`` narrowed to key, price, calendar and flags, for
    queries that need nothing else (a cheaper deduplication)."""
    return cleaning.clean_event_keys(tables.shop_events(spark, source_dir))


def clean_shop_event_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same with the session, for queries that follow sessions."""
    return cleaning.clean_event_sessions(tables.shop_events(spark, source_dir))


def user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.user_daily(clean_shop_event_keys(spark, source_dir))


def product_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.product_daily(clean_shop_events(spark, source_dir))


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.monthly_summary(clean_shop_event_keys(spark, source_dir))


def user_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_funnel(clean_shop_event_keys(spark, source_dir))


def funnel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.funnel_conversion(clean_shop_event_keys(spark, source_dir))


def brand_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.brand_sales(clean_shop_events(spark, source_dir))


def top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_brands(clean_shop_events(spark, source_dir))


def hourly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_activity(clean_shop_event_keys(spark, source_dir))


def user_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_value(clean_shop_event_keys(spark, source_dir))


def value_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.value_tiers(clean_shop_event_keys(spark, source_dir))


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean detail table, without storing it; see ``plans.layers`` for the stored build."""
    return cleaning.clean_stored_events(tables.shop_events(spark, source_dir))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_profile(tables.shop_events(spark, source_dir))


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(tables.shop_events(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_audit(tables.shop_events(spark, source_dir))


def rejected_row_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rejected_row_reasons(tables.shop_events(spark, source_dir))


def duplicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_conflicts(tables.shop_events(spark, source_dir))


def late_file_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_file_rows(tables.shop_events(spark, source_dir))


def land_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the feed as a raw and a quarantine table; returns the raw table."""
    return landing.land_feed(spark, tables.feed_lines(spark, source_dir), new_work_dir(spark, "feed")).raw


def quarantine_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the feed as a raw and a quarantine table; returns the quarantine table."""
    return landing.land_feed(spark, tables.feed_lines(spark, source_dir), new_work_dir(spark, "feed")).quarantine


def recover_rejected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the feed, then land the files rejected only for the order of their
    columns; returns the recovered rows."""
    lines, root = tables.feed_lines(spark, source_dir), new_work_dir(spark, "feed")
    landing.land_feed(spark, lines, root)
    return landing.recover_reordered_files(spark, lines, root)


def feed_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.feed_file_report(tables.feed_lines(spark, source_dir))


def stored_clean_table(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """Clean ``shop_events`` into a fresh partitioned table; returns its folder."""
    path = new_work_dir(spark, purpose) + "/dwd/user_behavior_clean"
    layers.write_clean(spark, tables.shop_events(spark, source_dir), path)
    return path


def build_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole warehouse build from ``shop_events`` as the landed raw table."""
    root = new_work_dir(spark, "warehouse")
    return layers.build_layers(spark, tables.shop_events(spark, source_dir), root)


def build_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    clean_path = stored_clean_table(spark, source_dir, "summaries")
    return layers.build_summaries(spark, clean_path, clean_path.rsplit("/dwd/", 1)[0])


def build_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    clean_path = stored_clean_table(spark, source_dir, "reports")
    return layers.build_reports(spark, clean_path, clean_path.rsplit("/dwd/", 1)[0]).tables


CLEAN_MONTH = (2023, 11)


def read_clean_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """November 2023 of the stored clean table, read from that partition only."""
    clean_path = stored_clean_table(spark, source_dir, "clean-month")
    return storage.read_clean_month(spark, clean_path, *CLEAN_MONTH)


def layer_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks over the stored tables; raises when any check fails."""
    clean_path = stored_clean_table(spark, source_dir, "consistency")
    root = clean_path.rsplit("/dwd/", 1)[0]
    layers.build_summaries(spark, clean_path, root)
    layers.build_reports(spark, clean_path, root)
    return layers.check_layers(spark, root)


def monthly_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnels.monthly_funnel(clean_shop_event_keys(spark, source_dir))


def category_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnels.category_funnel(clean_shop_events(spark, source_dir))


def ordered_product_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnels.ordered_product_funnel(clean_shop_event_keys(spark, source_dir))


def cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnels.cart_abandonment(clean_shop_event_keys(spark, source_dir))


def time_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnels.time_to_purchase(clean_shop_event_keys(spark, source_dir))


def product_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnels.product_conversion(clean_shop_event_keys(spark, source_dir))


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_revenue_trend(clean_shop_event_keys(spark, source_dir))


def active_users_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.active_users_rolling(clean_shop_event_keys(spark, source_dir))


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.new_vs_returning_daily(clean_shop_event_keys(spark, source_dir))


def monthly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_retention_cohorts(clean_shop_event_keys(spark, source_dir))


def weekday_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekday_hour_heatmap(clean_shop_event_keys(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.repeat_purchase_rate(clean_shop_event_keys(spark, source_dir))


def value_tiers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.value_tiers_by_month(clean_shop_event_keys(spark, source_dir))


def user_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.user_first_last_seen(clean_shop_event_keys(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_scores(clean_shop_event_keys(spark, source_dir))


def crawler_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.crawler_users(clean_shop_event_keys(spark, source_dir))


def brand_month_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return brands.brand_month_cube(clean_shop_events(spark, source_dir))


def brand_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return brands.brand_monthly_share(clean_shop_events(spark, source_dir))


def brand_rank_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return brands.brand_rank_changes(clean_shop_events(spark, source_dir))


def brand_buyer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return brands.brand_buyer_overlap(clean_shop_events(spark, source_dir))


def category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return categories.category_rollup(clean_shop_events(spark, source_dir))


def category_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return categories.category_dimension(clean_shop_events(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return categories.top_products_per_category(clean_shop_events(spark, source_dir))


def price_percentiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return categories.price_percentiles_by_category(clean_shop_events(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return categories.approx_price_quantiles(clean_shop_events(spark, source_dir))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.price_outliers(clean_shop_event_keys(spark, source_dir))


def price_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.price_band_sales(clean_shop_event_keys(spark, source_dir))


def approx_daily_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_daily_distinct_users(clean_shop_event_keys(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_top_products(clean_shop_event_keys(spark, source_dir))


def sample_events_stratified(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.sample_events_stratified(clean_shop_events(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.session_summary(cleaning.clean_event_sessions(tables.shop_events(spark, source_dir), stored=True))


def session_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.session_length_distribution(clean_shop_events(spark, source_dir))


def session_conversion_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.session_conversion_daily(clean_shop_events(spark, source_dir))


def inactivity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.inactivity_sessions(clean_shop_event_keys(spark, source_dir))


def product_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.product_transitions(clean_shop_event_sessions(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.product_price_history(clean_shop_events(spark, source_dir))


def product_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.product_attribute_history(clean_shop_events(spark, source_dir))


def arrival_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.arrival_lag_stats(tables.event_arrivals(spark, source_dir))


def _arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrival table of ``source_dir`` read as a stream."""
    # The last letter as a pattern: a stream reads a single file only through one,
    # and it matches a folder of part files as well.
    return arrival_stream(spark, tables.table_path(source_dir, tables.EVENT_ARRIVALS)[:-1] + "[t]")


def resume_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the arrival stream into a raw table; returns the committed rows."""
    root = new_work_dir(spark, "arrivals-raw")
    ingest.ingest_arrivals(_arrivals(spark, source_dir), f"{root}/raw", f"{root}/checkpoint")
    return ingest.read_ingested(spark, f"{root}/raw")


def stream_clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean table maintained from the arrival stream."""
    root = new_work_dir(spark, "arrivals-clean")
    table = f"{root}/clean"
    clean_table.maintain_clean_table(
        _arrivals(spark, source_dir), table, f"{root}/checkpoint", f"{root}/staging"
    )
    return storage.partitioned_scan(spark, table, missing_ok=True)


def stream_product_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product and day, kept up to date from the arrival stream."""
    root = new_work_dir(spark, "arrivals-product-days")
    summary = f"{root}/product_days"
    clean_table.maintain_clean_table(
        _arrivals(spark, source_dir), f"{root}/clean", f"{root}/checkpoint", f"{root}/staging", summary
    )
    schema = summaries.product_daily(storage.partitioned_scan(spark, f"{root}/clean", missing_ok=True)).schema
    return storage.read_parquet_or_empty(spark, summary, schema).select(*schema.names)


def stream_brand_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand sales over the stream-maintained clean table."""
    return reports.brand_sales(stream_clean_events(spark, source_dir))


def stream_funnel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel stages over the stream-maintained clean table."""
    return reports.funnel_conversion(stream_clean_events(spark, source_dir))


def stream_hourly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour windows by event time over the stream-maintained clean table."""
    return sessions.hourly_windows(stream_clean_events(spark, source_dir))


def stream_session_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inactivity-gap sessions over the stream-maintained clean table."""
    return sessions.session_windows(stream_clean_events(spark, source_dir))


def stream_dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrival stream without redelivered copies: the earliest delivery
    of every distinct event, kept in checkpointed streaming state."""
    root = new_work_dir(spark, "arrivals-dedup")
    dedup.dedup_arrivals(_arrivals(spark, source_dir), f"{root}/changes", f"{root}/checkpoint")
    return dedup.first_deliveries(spark, f"{root}/changes")


def stream_watermarked_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final hourly event counts from the arrival stream with a two-hour
    watermark; rows arriving after their window closed are dropped."""
    root = new_work_dir(spark, "arrivals-windows")
    windows.write_watermarked_hourly_counts(_arrivals(spark, source_dir), f"{root}/windows", f"{root}/checkpoint")
    return windows.read_window_counts(spark, f"{root}/windows")


def stream_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Side table of arrival rows more than two hours behind their shard's
    event-time frontier, with how far behind they are."""
    root = new_work_dir(spark, "arrivals-late")
    late_rows.write_late_rows(_arrivals(spark, source_dir), f"{root}/late", f"{root}/checkpoint")
    return late_rows.read_late_rows(spark, f"{root}/late")


def merge_feed_into_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean table of ``shop_events``, then upsert the landed feed
    into it; returns the table afterwards."""
    clean_path = stored_clean_table(spark, source_dir, "merge-feed")
    landed = feed.land_raw_events(tables.feed_lines(spark, source_dir))
    staging = new_work_dir(spark, "merge-feed-staging")
    incremental.merge_into_clean(spark, landed, clean_path, staging)
    return storage.partitioned_scan(spark, clean_path)


def co_purchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.co_purchase_pairs(clean_shop_events(spark, source_dir))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(clean_shop_events(spark, source_dir))


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.association_rules(clean_shop_events(spark, source_dir))


def product_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.product_pagerank(cleaning.clean_event_sessions(tables.shop_events(spark, source_dir), stored=True))


def als_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.als_recommendations(clean_shop_events(spark, source_dir))


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.purchase_propensity(clean_shop_events(spark, source_dir))


def user_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.user_segments_kmeans(clean_shop_events(spark, source_dir))


def session_exit_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.session_exit_products(clean_shop_events(spark, source_dir))


def brand_switching(spark: SparkSession, source_dir: str) -> DataFrame:
    return brands.brand_switching(clean_shop_events(spark, source_dir))


def fill_missing_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return attributes.fill_missing_attributes(clean_shop_events(spark, source_dir))


def category_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.category_price_index(clean_shop_events(spark, source_dir))


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.price_change_effect(clean_shop_event_keys(spark, source_dir))


def _built_warehouse(spark: SparkSession, source_dir: str, purpose: str) -> str:
    root = new_work_dir(spark, purpose)
    layers.build_layers(spark, tables.shop_events(spark, source_dir), root)
    return root


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from ``shop_events``, then load the arrival stream and
    the delivered files into it; what every table holds afterwards."""
    root = _built_warehouse(spark, source_dir, "nightly")
    arrivals, lines = tables.event_arrivals(spark, source_dir), tables.feed_lines(spark, source_dir)
    return maintenance.refresh_warehouse(spark, root, arrivals, lines, new_work_dir(spark, "nightly-staging"))


def purge_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from ``shop_events``, then remove its crawlers from it."""
    root = _built_warehouse(spark, source_dir, "purge")
    clean = storage.partitioned_scan(spark, layers.table_location(root, *layers.CLEAN_TABLE))
    return maintenance.purge_accounts(spark, root, customers.crawler_users(clean), new_work_dir(spark, "purge-staging"))


def category_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.category_revenue_forecast(clean_shop_events(spark, source_dir))


def summary_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from ``shop_events``, then carry the delivered files
    into it; the signed changes of the daily product sales."""
    root = _built_warehouse(spark, source_dir, "corrections")
    landed = feed.land_raw_events(tables.feed_lines(spark, source_dir))
    return maintenance.apply_corrections(spark, root, landed, new_work_dir(spark, "corrections-staging"))["product_daily_sales"]


def reach_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sketch of each day's users, then answer all ranges from these."""
    path = new_work_dir(spark, "daily-reach")
    sketches.store_daily_reach(clean_shop_event_keys(spark, source_dir), path)
    return sketches.reach_of_ranges(spark.read.parquet(path))


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.price_elasticity(clean_events(spark, source_dir))


def time_to_repurchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.time_to_repurchase(clean_shop_event_keys(spark, source_dir))


def cart_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow the arrival stream and store a reminder for every forgotten cart."""
    root = new_work_dir(spark, "cart-reminders")
    reminders.write_cart_reminders(_arrivals(spark, source_dir), f"{root}/reminders", f"{root}/checkpoint")
    return reminders.read_cart_reminders(spark, f"{root}/reminders")


def frequent_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return paths.frequent_paths(clean_shop_events(spark, source_dir))


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounts.linked_accounts(clean_shop_events(spark, source_dir))


def buyer_spend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.buyer_spend_forecast(clean_shop_event_keys(spark, source_dir))

"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet input tables
(``sales_transactions``, ``branches``, ``sales_agents``, ``event_messages``)
and returns a DataFrame.  They wire the scans to the library operators with
the warehouse's standard settings: load date 2024-07-01, load source
``source1`` and the default offer factors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions import pricing
from storeline.functions.parsing import drop_number, parse_price
from storeline.operators import analytics, behaviour, cleaning, models, quality, reports, star
from storeline.operators import events as ev_ops
from storeline.operators.warehouse import BucketedWarehouseStore, Warehouse, WarehouseStore, build_warehouse
from storeline.plans import export, ledger, load
from storeline.schemas import ARCHIVE_COLUMNS, FEED_TABLES
from storeline.sources import feeds as feed_sources
from storeline.session import stored, work_dir
from storeline.sources.events import message_file_source
from storeline.streaming import dedupe as stream_dedupe
from storeline.streaming import events as stream_events
from storeline.streaming import sinks
from storeline.sources.feeds import latest_drop, read_input_table

# Run date of the daily report when none is given; its sales day is the day before.
DEFAULT_RUN_DATE = dt.date(2024, 3, 1)
# First day that forecasts and purchase scores look ahead to when none is given.
DEFAULT_AS_OF = dt.date(2024, 4, 1)


def feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw feeds (transactions, branches, agents) of an input folder."""
    return (read_input_table(spark, folder, "sales_transactions"),
            read_input_table(spark, folder, "branches"),
            read_input_table(spark, folder, "sales_agents"))


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse every drop of the folder's feeds loads into, as lazy tables."""
    return build_warehouse(*feeds(spark, folder))


def daily_agent_product_revenue(spark: SparkSession, folder: str,
                                run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return reports.daily_agent_product_revenue(warehouse(spark, folder), run_date)


# ---------------------------------------------------------------- cleaning

def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_rows(read_input_table(spark, folder, "sales_transactions"))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.blank_to_null(read_input_table(spark, folder, "sales_agents"), ["hire_date"])


def cast_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cast_keys(read_input_table(spark, folder, "sales_transactions"))


def cast_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cast_timestamps(read_input_table(spark, folder, "sales_transactions"))


def null_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.null_key_check(*feeds(spark, folder))


def audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.audit_stamp(read_input_table(spark, folder, "sales_agents"))


def offer_code(spark: SparkSession, folder: str, rule: str = "true") -> DataFrame:
    tx = read_input_table(spark, folder, "sales_transactions")
    return tx.select("transaction_id", pricing.offer_code(rule=rule).alias("offer"))


def paid_price(spark: SparkSession, folder: str, factors: dict | None = None) -> DataFrame:
    tx = read_input_table(spark, folder, "sales_transactions")
    priced = tx.select("transaction_id", pricing.offer_code().alias("offer"),
                       parse_price("unit_price").alias("unit_price"))
    return priced.withColumn("total_paid_price_after_discount",
                             pricing.paid_price(F.col("unit_price"), F.col("offer"), factors))


# ---------------------------------------------------------------- warehouse tables

def fact_sales(spark: SparkSession, folder: str, drop: int | None = None) -> DataFrame:
    """Fact rows of one drop (the newest when ``drop`` is None)."""
    tx = read_input_table(spark, folder, "sales_transactions")
    n = latest_drop(tx)[0] if drop is None else drop
    one = tx.filter(drop_number("source_file") == F.lit(n))
    lines = star.sale_lines(cleaning.dedupe_rows(star.tag_batches(one)))
    return star.fact_rows(lines, with_batch=False)


def dim_sales(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_sales


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_product


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_customer


def dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_branch


def dim_agent(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_agent


def sales_star_join(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_star_join(warehouse(spark, folder))


def product_enrich_join(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    per_product = (w.fact_sales.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("fact_rows")))
    return reports.product_enrich_join(per_product, w.dim_product)


def sale_detail_join(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sale_detail_join(warehouse(spark, folder))


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.line_amount(warehouse(spark, folder))


def previous_day_filter(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    ds = warehouse(spark, folder).dim_sales
    return reports.previous_day_filter(ds, run_date).select(*DAY_SALE_COLUMNS)


def online_filter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.online_filter(warehouse(spark, folder).dim_sales).select(*DAY_SALE_COLUMNS)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.row_counts(warehouse(spark, folder))


DAY_SALE_COLUMNS = ["batch_id", "transaction_id", "transaction_date", "is_online", "payment_method", "shipping_address"]


# ---------------------------------------------------------------- reports

def best_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_selling_products(warehouse(spark, folder))


def offer_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offer_redemptions(warehouse(spark, folder))


def offer_redemptions_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offer_redemptions_by_product(warehouse(spark, folder))


def lowest_online_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lowest_online_sales(warehouse(spark, folder))


def daily_revenue_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_backfill(warehouse(spark, folder))


def daily_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Load all drops, write the reports anew that the newest one corrected, and list the corrections of every drop."""
    store = loaded_store(spark, folder)
    found = stored(reports.daily_report_corrections(store.warehouse(), read_input_table(spark, folder, "sales_agents")), "corrections")
    newest = latest_drop(read_input_table(spark, folder, "sales_transactions"))[1]
    export.publish_corrections(store, found, f"{store.root}/reports", newest)
    return found


# ---------------------------------------------------------------- analytics

def customer_rfm(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    return analytics.customer_rfm(warehouse(spark, folder), as_of)


def monthly_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_customer_retention(warehouse(spark, folder))


def payment_mix_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_mix_by_channel(warehouse(spark, folder))


def offer_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.offer_effectiveness(warehouse(spark, folder))


def branch_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_daily_revenue(warehouse(spark, folder))


def agent_monthly_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.agent_monthly_leaderboard(warehouse(spark, folder))


def category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_revenue_rollup(warehouse(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.top_products_per_category(warehouse(spark, folder), k)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_reconciliation(warehouse(spark, folder))


def branch_target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_target_attainment(warehouse(spark, folder), read_input_table(spark, folder, "branch_targets"))


def product_interest_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_interest_vs_sales(warehouse(spark, folder), events(spark, folder))


# ---------------------------------------------------------------- delivery quality and master data

def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    tx, br, ag = feeds(spark, folder)
    return quality.data_quality_report({"transactions": tx, "branches": br, "agents": ag})


def quarantine_bad_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean sales into a new store and return the rows set aside."""
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    path = f"{store.root}/quarantined_transactions"
    load.load_with_quarantine(store, *feeds(spark, folder), path)
    return spark.read.parquet(path).select("transaction_id", "source_file", "reason")


def sales_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every drop into a new ledger and return it."""
    tx, root = read_input_table(spark, folder, "sales_transactions"), work_dir(spark, "ledger")
    sales = ledger.ledger_table(spark, f"{root}/sales")
    ledger.merge_sales(sales, ledger.quarantine_table(spark, f"{root}/quarantine", tx), tx)
    return sales.read()


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return quality.merge_stored_customers(read_input_table(spark, folder, "sales_transactions"),
                                          work_dir(spark, "customers"))


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dim_product_history(read_input_table(spark, folder, "sales_transactions"))


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_identity_resolution(read_input_table(spark, folder, "sales_transactions"))


def latest_drop_scan(spark: SparkSession, folder: str, feed: str = "transactions") -> DataFrame:
    rows = read_input_table(spark, folder, FEED_TABLES[feed])
    return feed_sources.latest_drop_scan(rows)[0]


# ---------------------------------------------------------------- events

def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records of the event topic as stored in the folder."""
    return read_input_table(spark, folder, "event_messages")


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded, flattened, time-parsed, defaulted events with partition, offset and broker time."""
    msgs = messages(spark, folder).withColumnRenamed("timestamp", "broker_timestamp")
    return ev_ops.decoded_events(msgs, keep=["partition", "offset", "broker_timestamp"])


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    return ev_ops.event_decode(messages(spark, folder))


def event_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return ev_ops.event_flatten(ev_ops.event_decode(messages(spark, folder)))


def event_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    flat = ev_ops.event_flatten(ev_ops.event_decode(messages(spark, folder)))
    return ev_ops.event_time_columns(flat).select("partition", "offset", "event_time", "event_date", "event_hour")


def event_defaults(spark: SparkSession, folder: str) -> DataFrame:
    ev = ev_ops.decoded_events(messages(spark, folder))
    return ev.select("partition", "offset", "eventType", "customerId", "productId", "event_time", "category",
                     "source", "quantity", "totalAmount", "paymentMethod", "recommendedProductId", "algorithm")


def event_amount_float(spark: SparkSession, folder: str) -> DataFrame:
    ev = ev_ops.event_amount_float(ev_ops.decoded_events(messages(spark, folder)))
    return ev.select("partition", "offset", "totalAmount")


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the usable records of the topic and return those set aside."""
    out = work_dir(spark, "clean-archive")
    for query in stream_events.start_clean_archive(message_stream(spark, folder), f"{out}/archive", f"{out}/quarantine",
                                                   f"{out}/_checkpoint", _NOW):
        _finish(query)
    return spark.read.parquet(f"{out}/quarantine")


def event_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return ev_ops.event_schema_drift(messages(spark, folder))


def event_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return ev_ops.event_dedupe(messages(spark, folder))


def event_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the decoded events as JSON lines in a new folder and return them with their broker position."""
    published = stored(ev_ops.event_publish(ev_ops.event_decode(messages(spark, folder))), "publish")
    sinks.publish_to_folder(published, f"{work_dir(spark, 'topic')}/lines")
    return published


def conversion_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.conversion_funnel_daily(events(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.cart_abandonment(events(spark, folder))


def recommendation_click_through(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.recommendation_click_through(events(spark, folder))


def purchase_source_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.purchase_source_attribution(ev_ops.decoded_events(messages(spark, folder), keep=["value"]))


def late_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.late_event_stats(events(spark, folder))


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.approx_daily_distinct_customers(events(spark, folder))


def approx_purchase_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    msgs = messages(spark, folder)
    flat = ev_ops.event_time_columns(ev_ops.event_flatten(ev_ops.event_decode(msgs)))
    ev = ev_ops.event_defaults(flat.withColumn("amount", F.col("totalAmount")))
    return behaviour.approx_purchase_amount_quantiles(ev)


def approx_top_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.approx_top_viewed_products(events(spark, folder))


def event_sample_stratified(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    decoded = ev_ops.event_decode(messages(spark, folder))
    return behaviour.event_sample_stratified(decoded, fraction, seed)


def products_bought_together(spark: SparkSession, folder: str, min_baskets: int = 2) -> DataFrame:
    return behaviour.products_bought_together(events(spark, folder), min_baskets)


# ---------------------------------------------------------------- jobs (write to a work folder, read back)

def loaded_store(spark: SparkSession, folder: str) -> WarehouseStore:
    """Run the warehouse load over every drop of the folder's feeds into a new store."""
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    load.warehouse_load(store, *feeds(spark, folder))
    return store


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all drops into a new store and return the stored fact_sales."""
    return loaded_store(spark, folder).read("fact_sales")


def table_scan(spark: SparkSession, folder: str, table: str = "fact_sales") -> DataFrame:
    """Load all drops into a catalog database of its own and read one of its tables by name."""
    location = work_dir(spark, "database")
    store = BucketedWarehouseStore(spark, "sales_" + location[-12:], buckets=8, location=location)
    load.warehouse_load(store, *feeds(spark, folder))
    return feed_sources.table_scan(spark, store.name(table))


def daily_revenue_job(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    store = loaded_store(spark, folder)
    path = export.daily_revenue_job(store, f"{store.root}/reports", run_date)
    return export.read_report(spark, path, DAILY_REPORT_SCHEMA)


def report_csv_single(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    rows = reports.daily_agent_product_revenue(warehouse(spark, folder), run_date)
    path = export.report_csv_single(rows, work_dir(spark, "reports"), run_date)
    return export.read_report(spark, path, DAILY_REPORT_SCHEMA)


def report_csv_dated(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    rows = reports.offer_redemptions(warehouse(spark, folder))
    path, _ = export.report_csv_dated(rows, work_dir(spark, "reports"), "most_redeemed_offers", run_date)
    return export.read_report(spark, path, "offer string, total_redemptions bigint")


def marketing_reports_job(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    store = loaded_store(spark, folder)
    written = export.marketing_reports_job(store, f"{store.root}/reports", run_date)
    return spark.createDataFrame([(name, rows) for name, (_path, rows) in written.items()],
                                 "report string, rows_written bigint")


DAILY_REPORT_SCHEMA = "sales_agent_name string, product_name string, total_revenue decimal(38,4)"


# ---------------------------------------------------------------- streams (run to the end of the input, read back)

_NOW = {"availableNow": True}


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The event topic replayed from the folder's broker records as a stream.

    The table may be one file or a folder of part files.  Braces make its path a pattern: a stream
    takes a plain path for a folder.
    """
    return message_file_source(spark, f"{folder.rstrip('/')}/{{event_messages.parquet}}")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def event_source(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "records")
    _finish(stream_events.start_record_copy(message_stream(spark, folder), f"{out}/data", f"{out}/_checkpoint", _NOW))
    return spark.read.parquet(f"{out}/data")


def event_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "archive")
    _finish(stream_events.start_event_archive(message_stream(spark, folder), f"{out}/data", f"{out}/_checkpoint",
                                              trigger=_NOW))
    return spark.read.parquet(f"{out}/data").select(*ARCHIVE_COLUMNS)


def _upsert_query(spark: SparkSession, folder: str, name: str, build, keys: list[str]) -> DataFrame:
    out = work_dir(spark, name)
    agg = build(message_stream(spark, folder))
    _finish(sinks.start_upsert_stream(agg, f"{out}/data", f"{out}/_checkpoint", _NOW))
    return sinks.read_upsert_log(spark, f"{out}/data", keys, agg.columns)


def event_counts_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_query(spark, folder, "counts", stream_events.event_counts_per_minute, ["window_start", "eventType"])


def purchase_revenue_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_query(spark, folder, "revenue", stream_events.purchase_revenue_hourly, ["event_date", "event_hour"])


def fraud_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase bursts per customer and 10-minute window that break a limit."""
    signals = _upsert_query(spark, folder, "fraud", stream_events.fraud_signals, ["customerId", "window_start"])
    return signals.filter(F.col("reasons") != "")


def customer_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Store decoded events from the stream exactly once, then sessionize them."""
    out = work_dir(spark, "sessions")
    _finish(stream_events.start_decoded_copy(message_stream(spark, folder), f"{out}/events", f"{out}/_checkpoint",
                                             _NOW))
    return behaviour.customer_sessions(spark.read.parquet(f"{out}/events"))


def customer_sessions_live(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions that are final at the end of the topic."""
    out = work_dir(spark, "live-sessions")
    _finish(stream_events.start_live_sessions(message_stream(spark, folder), f"{out}/data", f"{out}/_checkpoint", trigger=_NOW))
    return spark.read.parquet(f"{out}/data")


def event_dedupe_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "dedupe")
    _finish(stream_dedupe.start_dedupe_stream(message_stream(spark, folder), f"{out}/data", f"{out}/state",
                                              f"{out}/_checkpoint", trigger=_NOW))
    return spark.read.parquet(f"{out}/data").select("partition", "offset", "eventType", "customerId", "event_time")


# ---------------------------------------------------------------- models

def customer_segments_kmeans(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return models.customer_segments_kmeans(analytics.customer_rfm(warehouse(spark, folder)), k)


def product_recommendations_als(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations_als(events(spark, folder))


def purchase_propensity(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return models.purchase_propensity(events(spark, folder), as_of)


def product_demand_forecast(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return models.product_demand_forecast(warehouse(spark, folder).lines, as_of)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.transaction_anomaly_scores(warehouse(spark, folder).lines)


# ---------------------------------------------------------------- delivery reconciliation

def transaction_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return quality.transaction_corrections(read_input_table(spark, folder, "sales_transactions"))


def late_sales_by_drop(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_sales_by_drop(read_input_table(spark, folder, "sales_transactions"))

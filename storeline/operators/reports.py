"""Warehouse joins and the revenue and marketing reports.

Joins carry no strategy hints: dimension sides are broadcast by Spark only
when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(adaptive execution re-checks this at run time), otherwise they are
shuffled.  Aggregates run below joins wherever the report allows, so the
joins see one row per product instead of one per sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.parsing import parse_id, wall_clock
from storeline.functions.pricing import line_amount as line_amount_expr
from storeline.operators.star import tag_batches
from storeline.operators.warehouse import Warehouse
from storeline.schemas import AMOUNT_TYPE, PAID_TYPE

SALE_KEYS = ["batch_id", "transaction_id"]
PRODUCT_COLUMNS = ["product_name", "product_category", "load_date", "load_source"]


def _day_range(column: Column, day: dt.date) -> Column:
    """Half-open [day 00:00, day+1 00:00) on a bare timestamp column, so it reaches the scan."""
    return (column >= wall_clock(day)) & (column < wall_clock(day + dt.timedelta(days=1)))


def previous_day_filter(dim_sales: DataFrame, run_date: dt.date) -> DataFrame:
    """Sales dated on the day before ``run_date``, at any time of that day."""
    return dim_sales.filter(_day_range(F.col("transaction_date"), run_date - dt.timedelta(days=1)))


def online_filter(dim_sales: DataFrame) -> DataFrame:
    """Sales whose channel is online; false and unknown channels are dropped."""
    return dim_sales.filter(F.col("is_online"))


def sales_star_join(w: Warehouse, dim_sales: DataFrame | None = None) -> DataFrame:
    """Fact rows with agent name, product name, paid price and sale date.

    Inner joins on the agent, the product and the sale record (batch and
    transaction id); a transaction id repeated within a batch multiplies.
    Pass a filtered ``dim_sales`` to join only those sales.
    """
    sales = (w.dim_sales if dim_sales is None else dim_sales).select(*SALE_KEYS, "transaction_date")
    fact = w.fact_sales.select(*SALE_KEYS, "sales_agent_id", "product_id", "total_paid_price_after_discount")
    agents = w.dim_agent.select(F.col("sales_person_id").alias("sales_agent_id"), "sales_agent_name")
    products = w.dim_product.select("product_id", "product_name")
    return (fact.join(sales, SALE_KEYS)
            .join(agents, "sales_agent_id")
            .join(products, "product_id")
            .select("sales_agent_name", "product_name", "total_paid_price_after_discount", "transaction_date"))


def daily_agent_product_revenue(w: Warehouse, run_date: dt.date) -> DataFrame:
    """Paid revenue of the day before ``run_date`` per agent name and product name.

    The day filter is applied to ``dim_sales`` before any join, so only that
    day's sale records are read and joined; names compare exactly and namesakes
    merge.
    """
    day_sales = previous_day_filter(w.dim_sales, run_date)
    return (sales_star_join(w, day_sales)
            .groupBy("sales_agent_name", "product_name")
            .agg(F.sum("total_paid_price_after_discount").cast(PAID_TYPE).alias("total_revenue")))


def daily_revenue_backfill(w: Warehouse) -> DataFrame:
    """The daily report for every sales day at once, keyed by the sales date."""
    return (sales_star_join(w)
            .filter(F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("sales_date"), "sales_agent_name", "product_name")
            .agg(F.sum("total_paid_price_after_discount").cast(PAID_TYPE).alias("total_revenue")))


def line_amount(w: Warehouse) -> DataFrame:
    """Gross value units x unit_price of every fact row; discounts ignored."""
    return w.fact_sales.select(*SALE_KEYS, line_amount_expr(F.col("units"), F.col("unit_price")).alias("total_sales_amount"))


def product_enrich_join(aggregate: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Attach every stored product column, audit included, to a per-product aggregate."""
    return aggregate.join(dim_product.select("product_id", *PRODUCT_COLUMNS), "product_id")


def sale_detail_join(w: Warehouse) -> DataFrame:
    """Sale details rejoined to fact rows by batch and transaction id (both fact-sized)."""
    details = w.dim_sales.select(*SALE_KEYS, "is_online", "shipping_address")
    fact = w.fact_sales.select(*SALE_KEYS, "units", "unit_price", "total_paid_price_after_discount")
    return details.join(fact, SALE_KEYS).select(
        *SALE_KEYS, "is_online", "shipping_address", "units", "unit_price", "total_paid_price_after_discount")


def report_order(df: DataFrame, measure: str, ascending: bool, keys: list[str]) -> DataFrame:
    """Global sort as the last step: the measure (NULLs last descending, first
    ascending), then the keys ascending with NULLs last as tie-breaks."""
    m = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    return df.orderBy(m, *[F.col(k).asc_nulls_last() for k in keys])


def best_selling_products(w: Warehouse) -> DataFrame:
    """Gross sales per product over all history with product columns, highest first."""
    per_product = (w.fact_sales
                   .groupBy("product_id")
                   .agg(F.sum(line_amount_expr(F.col("units"), F.col("unit_price"))).cast(AMOUNT_TYPE)
                        .alias("total_sales_amount")))
    return report_order(product_enrich_join(per_product, w.dim_product),
                        "total_sales_amount", False, ["product_id"])


def offer_redemptions(w: Warehouse) -> DataFrame:
    """Sales per offer code, most redeemed first; the no-offer group counts 0."""
    counts = w.fact_sales.groupBy("offer").agg(F.count("offer").alias("total_redemptions"))
    return report_order(counts, "total_redemptions", False, ["offer"])


def offer_redemptions_by_product(w: Warehouse) -> DataFrame:
    """Redemptions of every (product, offer) pair with product columns."""
    counts = (w.fact_sales.groupBy("product_id", "offer")
              .agg(F.count("offer").alias("total_redemptions")))
    return report_order(product_enrich_join(counts, w.dim_product),
                        "total_redemptions", False, ["product_id", "offer"])


def lowest_online_sales(w: Warehouse, location: Column | None = None,
                        measure: Column | None = None) -> DataFrame:
    """Online sales per whole shipping address, lowest first.

    By default the measure is unit_price without units and the location is
    the whole address text; both are parameters.
    """
    loc = F.col("shipping_address") if location is None else location
    val = F.col("unit_price") if measure is None else measure
    online = sale_detail_join(w).filter(F.col("is_online"))
    totals = (online.groupBy(loc.alias("shipping_address"))
              .agg(F.sum(val).cast(AMOUNT_TYPE).alias("total_online_sales")))
    return report_order(totals, "total_online_sales", True, ["shipping_address"])


def row_counts(w: Warehouse) -> DataFrame:
    """Row counts of the six tables and of the sales star join, to check a load."""
    parts = [w.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t in ["fact_sales", "dim_sales", "dim_product", "dim_customer", "dim_branch", "dim_agent"]]
    parts.append(sales_star_join(w).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("sales_star_join").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_report_corrections(w: Warehouse, agents: DataFrame) -> DataFrame:
    """Every line of the daily reports that a later delivery changed, with its revenue before and after.

    A sale is reported from the drop on that brought it, or that first brought its agent, if
    that came later; products come with their sales.  So each drop adds to the lines of some
    days, and running sums over the drops give all reports at once.  The first publication of
    a day is no correction.  ``agents`` is the raw agent feed, which tells when an agent came.
    """
    number = F.substring("batch_id", 2, 20).cast("bigint")
    known = (tag_batches(agents).select(parse_id("sales_person_id").alias("sales_agent_id"), "drop_no").filter(F.col("sales_agent_id").isNotNull())
             .groupBy("sales_agent_id").agg(F.min("drop_no").alias("_known")))
    sales = w.dim_sales.filter(F.col("transaction_date").isNotNull()).groupBy(*SALE_KEYS, F.to_date("transaction_date").alias("sales_date")).agg(
        F.count(F.lit(1)).cast("decimal(10,0)").alias("_times"))
    facts = w.fact_sales.groupBy(*SALE_KEYS, "sales_agent_id", "product_id").agg(F.sum("total_paid_price_after_discount").alias("_paid"))
    line = ["sales_date", "sales_agent_name", "product_name"]
    added = (facts.join(sales, SALE_KEYS).join(known, "sales_agent_id")
             .groupBy("sales_date", "sales_agent_id", "product_id", F.greatest(number, "_known").alias("_drop"))
             .agg(F.sum(F.col("_paid") * F.col("_times")).alias("_paid"))
             .join(w.dim_agent.select(F.col("sales_person_id").alias("sales_agent_id"), "sales_agent_name"), "sales_agent_id")
             .join(w.dim_product.select("product_id", "product_name"), "product_id")
             .groupBy(*line, "_drop").agg(F.sum("_paid").alias("_paid")))
    drops = Window.partitionBy(*line).orderBy("_drop")
    total = lambda last: F.sum("_paid").over(drops.rowsBetween(Window.unboundedPreceding, last)).cast(PAID_TYPE)
    changes = added.select(*line, "_drop", F.row_number().over(drops).alias("_n"), total(-1).alias("previous_revenue"), total(0).alias("total_revenue"),
                           F.min("_drop").over(Window.partitionBy("sales_date")).alias("_published"))
    changed = (F.col("_n") == 1) | ~F.col("previous_revenue").eqNullSafe(F.col("total_revenue"))
    return changes.filter((F.col("_drop") > F.col("_published")) & changed).select(
        F.concat(F.lit("g"), F.col("_drop").cast("string")).alias("drop"), *line, "previous_revenue", "total_revenue")

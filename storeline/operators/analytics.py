"""Sales analytics over the warehouse: customers, channels, offers, branches, agents, products.

Each report aggregates fact-sized data first and joins dimensions to the
much smaller aggregate, so the join never sees one row per sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.parsing import parse_id, wall_clock
from storeline.functions.pricing import line_amount
from storeline.operators.reports import best_selling_products
from storeline.operators.warehouse import Warehouse
from storeline.schemas import AMOUNT_TYPE, PAID_TYPE



def _gross():
    return line_amount(F.col("units"), F.col("unit_price"))


def _sales(w: Warehouse) -> DataFrame:
    """Fact rows with their own sale date, channel and payment (no join multiplication)."""
    if w.lines is None:
        raise ValueError("this report needs the parsed sale lines of a built warehouse")
    return w.lines


def customer_rfm(w: Warehouse, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Recency, frequency and spend per customer from sales before ``as_of``."""
    cutoff = wall_clock(as_of)
    sales = _sales(w).filter(F.col("customer_id").isNotNull() & (F.col("transaction_date") < cutoff))
    return (sales.groupBy("customer_id")
            .agg(F.max("transaction_date").alias("last_purchase"),
                 F.count_distinct(F.to_date("transaction_date")).alias("purchase_days"),
                 F.count(F.lit(1)).alias("sales"),
                 F.sum(_gross()).cast(AMOUNT_TYPE).alias("gross_amount"),
                 F.sum("total_paid_price_after_discount").cast(PAID_TYPE).alias("paid_amount"))
            .withColumn("recency_days", F.datediff(F.lit(as_of), F.to_date("last_purchase")).cast("int"))
            .select("customer_id", "last_purchase", "recency_days", "purchase_days", "sales",
                    "gross_amount", "paid_amount"))


def monthly_customer_retention(w: Warehouse) -> DataFrame:
    """Distinct customers of each first-purchase month active in each later month."""
    active = (_sales(w).filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
              .select("customer_id", F.trunc(F.to_date("transaction_date"), "month").alias("activity_month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", "activity_month")
            .agg(F.count(F.lit(1)).alias("customers")))


def payment_mix_by_channel(w: Warehouse) -> DataFrame:
    """Sales and gross amount per month, channel and normalised payment method."""
    return (_sales(w)
            .groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("sales_month"),
                     "is_online",
                     F.lower(F.trim("payment_method")).alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum(_gross()).cast(AMOUNT_TYPE).alias("gross_amount")))


def offer_effectiveness(w: Warehouse) -> DataFrame:
    """Per category and offer: sales, mean units, gross, paid and discount given."""
    per_product = (w.fact_sales.groupBy("product_id", "offer")
                   .agg(F.count(F.lit(1)).alias("sales"),
                        F.sum("units").alias("_units"), F.count("units").alias("_n_units"),
                        F.sum(_gross()).alias("_gross"),
                        F.sum("total_paid_price_after_discount").alias("_paid"),
                        F.sum((F.col("unit_price") - F.col("total_paid_price_after_discount")).cast(PAID_TYPE))
                        .alias("_discount")))
    return (per_product.join(w.dim_product.select("product_id", "product_category"), "product_id")
            .groupBy("product_category", "offer")
            .agg(F.sum("sales").alias("sales"),
                 (F.sum("_units") / F.sum("_n_units")).cast("double").alias("avg_units"),
                 F.sum("_gross").cast(AMOUNT_TYPE).alias("gross_amount"),
                 F.sum("_paid").cast(PAID_TYPE).alias("paid_amount"),
                 F.sum("_discount").cast(PAID_TYPE).alias("discount_given")))


def branch_daily_revenue(w: Warehouse) -> DataFrame:
    """Store sales per branch and day with paid revenue, gross amount and branch details."""
    per_day = (_sales(w).filter(F.col("branch_id").isNotNull())
               .groupBy("branch_id", F.to_date("transaction_date").alias("sales_date"))
               .agg(F.count(F.lit(1)).alias("sales"),
                    F.sum("total_paid_price_after_discount").cast(PAID_TYPE).alias("paid_revenue"),
                    F.sum(_gross()).cast(AMOUNT_TYPE).alias("gross_amount")))
    return (per_day.join(w.dim_branch.select("branch_id", "location", "class"), "branch_id")
            .select("branch_id", "sales_date", "location", "class", "sales", "paid_revenue", "gross_amount"))


def agent_monthly_leaderboard(w: Warehouse) -> DataFrame:
    """Agents ranked within each month by paid revenue of their store sales (ties share)."""
    per_month = (_sales(w).filter(F.col("sales_agent_id").isNotNull() & F.col("transaction_date").isNotNull())
                 .groupBy(F.col("sales_agent_id").alias("sales_person_id"),
                          F.trunc(F.to_date("transaction_date"), "month").alias("sales_month"))
                 .agg(F.sum("total_paid_price_after_discount").cast(PAID_TYPE).alias("paid_revenue"),
                      F.count(F.lit(1)).alias("sales")))
    ranked = per_month.join(w.dim_agent.select("sales_person_id", "sales_agent_name"), "sales_person_id")
    order = Window.partitionBy("sales_month").orderBy(F.col("paid_revenue").desc_nulls_last())
    return ranked.select("sales_month", "sales_person_id", "sales_agent_name", "paid_revenue", "sales",
                         F.rank().over(order).cast("int").alias("revenue_rank"))


def category_revenue_rollup(w: Warehouse) -> DataFrame:
    """Gross sales per (category, product), per category and in total, told apart by ``level``."""
    per_product = (w.fact_sales.groupBy("product_id")
                   .agg(F.sum(_gross()).alias("_gross"), F.count(F.lit(1)).alias("_sales")))
    joined = per_product.join(w.dim_product.select("product_id", "product_category"), "product_id")
    rolled = (joined.rollup("product_category", "product_id")
              .agg(F.sum("_gross").cast(AMOUNT_TYPE).alias("gross_amount"),
                   F.sum("_sales").alias("sales"),
                   F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "product_category", "product_id", "gross_amount", "sales")


def top_products_per_category(w: Warehouse, k: int = 10, spread: int = 64) -> DataFrame:
    """The k best-selling products of each category by gross amount.

    Exact two-stage top-k: products are first ranked inside (category, hash
    bucket) groups and only each bucket's top k survive, so the final
    per-category ranking sees at most ``spread`` x k rows however many
    products a category holds.
    """
    best = best_selling_products(w)
    order = [F.col("total_sales_amount").desc_nulls_last(), F.col("product_id").asc()]
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(spread))
    first = (best.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("product_category", "_b").orderBy(*order)))
             .filter(F.col("_r") <= k))
    return (first.withColumn("category_rank",
                             F.row_number().over(Window.partitionBy("product_category").orderBy(*order)).cast("int"))
            .filter(F.col("category_rank") <= k)
            .select("product_category", "category_rank", "product_id", "product_name", "total_sales_amount"))


def revenue_reconciliation(w: Warehouse) -> DataFrame:
    """Per sales day, how the revenue of the daily reports follows from that of the fact table.

    ``reported_revenue = fact_revenue - no_agent_revenue - unmatched_revenue + repeated_revenue``:
    sales without an agent are not reported, nor are those without a date, a transaction id or
    a known agent and product; a transaction id that a batch holds several times is reported
    that many times over, on the dates of all its sales.  The reported sums follow from one
    grouping by transaction, without joining facts to sale records.
    """
    agents = w.dim_agent.select(F.col("sales_person_id").alias("sales_agent_id"), F.lit(True).alias("_agent"))
    products = w.dim_product.select("product_id", F.lit(True).alias("_product"))
    paid = F.coalesce("total_paid_price_after_discount", F.lit(0)).cast(PAID_TYPE)
    # Rows of one kind are added up first, so that busy agents and products do not meet in one task.
    kinds = (_sales(w).groupBy("batch_id", "transaction_id", F.to_date("transaction_date").alias("sales_date"), "sales_agent_id", "product_id")
             .agg(F.sum(paid).alias("_paid"), F.count(F.lit(1)).alias("_n")))
    known = F.col("transaction_id").isNotNull() & F.col("_agent").isNotNull() & F.col("_product").isNotNull()
    facts = (kinds.join(agents, "sales_agent_id", "left").join(products, "product_id", "left")
             .withColumn("_reported", F.when(known, F.col("_paid"))))
    no_agent, lost = F.col("sales_agent_id").isNull(), F.col("sales_date").isNull() | F.col("_reported").isNull()
    per_sale = facts.groupBy("batch_id", "transaction_id", "sales_date").agg(
        F.sum("_n").alias("_n"), F.sum("_paid").alias("_fact"), F.sum("_reported").alias("_reported"),
        F.sum(F.when(no_agent, F.col("_paid"))).alias("_no_agent"), F.sum(F.when(~no_agent & lost, F.col("_paid"))).alias("_unmatched"))
    # Each sale record repeats everything that its transaction id reports, whatever date the facts have.
    whole = F.sum("_reported").over(Window.partitionBy("batch_id", "transaction_id")) * F.col("_n").cast("decimal(10,0)")
    dated = F.when(F.col("sales_date").isNotNull() & F.col("transaction_id").isNotNull(), whole)
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(PAID_TYPE)
    days = per_sale.withColumn("_whole", dated).groupBy("sales_date").agg(
        total("_fact").alias("fact_revenue"), total("_no_agent").alias("no_agent_revenue"),
        total("_unmatched").alias("unmatched_revenue"), total("_whole").alias("reported_revenue"))
    repeated = F.col("reported_revenue") - F.col("fact_revenue") + F.col("no_agent_revenue") + F.col("unmatched_revenue")
    return days.withColumn("repeated_revenue", repeated.cast(PAID_TYPE))


def branch_target_attainment(w: Warehouse, targets: DataFrame) -> DataFrame:
    """Paid revenue of each branch and month beside its target, with the share reached.

    The target set last counts, then the largest.  Months with only sales or only a target
    are listed too; the share is NULL without a target above 0.
    """
    keys = ["branch_id", "sales_month"]
    month = lambda day: F.trunc(day, "month").alias("sales_month")
    sales = (branch_daily_revenue(w).filter(F.col("sales_date").isNotNull()).groupBy("branch_id", month(F.col("sales_date")))
             .agg(F.coalesce(F.sum("paid_revenue"), F.lit(0)).cast(PAID_TYPE).alias("paid_revenue")))
    # Days are counted from the instant, so the session's time zone does not shift a month.
    first_day = F.date_from_unix_date(F.floor(F.unix_seconds("target_month") / F.lit(86_400)).cast("int"))
    latest = (targets.filter(F.col("target_month").isNotNull()).groupBy("branch_id", month(first_day))
              .agg(F.max(F.struct("set_on", "revenue_target")).alias("_t")).select(*keys, F.col("_t.revenue_target").alias("revenue_target")))
    both = sales.join(latest, keys, "full").join(w.dim_branch.select("branch_id", "location"), "branch_id", "left")
    paid = F.coalesce("paid_revenue", F.lit(0)).cast(PAID_TYPE)
    return both.select(*keys, "location", paid.alias("paid_revenue"), "revenue_target",
                       F.when(F.col("revenue_target") > 0, paid.cast("double") / F.col("revenue_target")).alias("attainment"))


def product_interest_vs_sales(w: Warehouse, events: DataFrame) -> DataFrame:
    """Per week and product: views, cart adds and purchases in the event stream beside warehouse sales.

    ``events`` are decoded events, counted as often as they were sent.  A product found on
    one side only has zeros on the other.  Weeks start on Monday.
    """
    week = lambda time: F.to_date(F.date_trunc("week", F.to_date(time))).alias("week_start")
    keys = ["week_start", "product_id"]
    kinds = {"productView": "views", "addToCart": "cart_adds", "purchase": "stream_purchases"}
    seen = (events.filter(F.col("event_time").isNotNull() & F.col("eventType").isin(*kinds))
            .groupBy(F.to_date("event_time").alias("day"), "productId", "eventType").agg(F.count(F.lit(1)).alias("n"))
            .select(week("day"), parse_id("productId").alias("product_id"), "eventType", "n").filter(F.col("product_id").isNotNull())
            .groupBy(*keys).agg(*[F.sum(F.when(F.col("eventType") == k, F.col("n"))).alias(c) for k, c in kinds.items()]))
    sold = (_sales(w).filter(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy(week("transaction_date"), "product_id")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("units").alias("units"), F.sum(_gross()).cast(AMOUNT_TYPE).alias("gross_amount")))
    counts = [*kinds.values(), "sales", "units"]
    return (seen.join(sold, keys, "full").join(w.dim_product.select("product_id", "product_name"), "product_id", "left")
            .select(*keys, "product_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce("gross_amount", F.lit(0)).cast(AMOUNT_TYPE).alias("gross_amount")))

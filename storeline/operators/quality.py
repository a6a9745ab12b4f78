"""Delivery validation, quarantine and customer/product master data.

All checks are single aggregates or set operations over the raw feeds, so they
run before a load without a second pass per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.parsing import drop_name, drop_number, parse_date_text, parse_flag, parse_id, parse_int, parse_price
from storeline.functions.pricing import OFFER_FLAGS
from storeline.operators.components import connected_components
from storeline.operators.star import customer_candidates, tag_batches
from storeline.schemas import FEED_KEYS
from storeline.session import path_exists, stored


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _bad_id(name: str) -> Column:
    c = F.col(name)
    return (~_blank(c) & parse_id(c).isNull()).cast("int")


def _bad_date(name: str) -> Column:
    c = F.col(name)
    return (~_blank(c) & parse_date_text(c).isNull()).cast("int")


def _bad_flag(name: str) -> Column:
    c = F.col(name)
    return (c.isNotNull() & parse_flag(c).isNull()).cast("int")


_RULES = {
    "transactions": {
        "ids": ["customer_id", "sales_agent_id", "branch_id", "product_id"],
        "dates": ["transaction_date"],
        "flags": OFFER_FLAGS + ["is_online"],
    },
    "branches": {"ids": ["branch_id"], "dates": ["establish_date"], "flags": []},
    "agents": {"ids": ["sales_person_id"], "dates": ["hire_date"], "flags": []},
}


def data_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, drop): rows, exact repeats, missing keys, unreadable ids, dates and flags.

    ``feeds`` maps feed name (transactions, branches, agents) to raw rows with
    ``source_file``.  Repeats are counted from one grouping of whole rows per
    drop; the value checks are sums in the same aggregate.
    """
    out = None
    for feed, rows in feeds.items():
        rules = _RULES[feed]
        cols = [c for c in rows.columns]
        whole = (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("drop", drop_name("source_file")))
        zero = F.lit(0)

        def total(terms: list[Column]) -> Column:
            s = zero
            for t in terms:
                s = s + t
            return F.sum(s * F.col("_n")).cast("bigint")

        key = FEED_KEYS[feed]
        agg = (whole.groupBy(F.lit(feed).alias("feed"), "drop")
               .agg(F.sum("_n").cast("bigint").alias("rows"),
                    (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
                    total([_blank(F.col(key)).cast("int")]).alias("null_keys"),
                    total([_bad_id(c) for c in rules["ids"]]).alias("bad_ids"),
                    total([_bad_date(c) for c in rules["dates"]]).alias("bad_dates"),
                    total([_bad_flag(c) for c in rules["flags"]]).alias("bad_flags")))
        out = agg if out is None else out.unionByName(agg)
    return out


# Quarantine rules for transaction rows, checked in this order.
QUARANTINE_RULES = ["no_transaction_id", "bad_id", "no_product", "bad_date", "bad_price", "bad_units"]


def quarantine_reason() -> Column:
    """The first quarantine rule a raw transaction row breaks, or NULL."""
    bad_id = F.lit(False)
    for c in ["customer_id", "sales_agent_id", "branch_id", "product_id"]:
        bad_id = bad_id | (~_blank(F.col(c)) & parse_id(c).isNull())
    return (F.when(_blank(F.col("transaction_id")), "no_transaction_id")
            .when(bad_id, "bad_id")
            .when(parse_id("product_id").isNull(), "no_product")
            .when(parse_date_text("transaction_date").isNull(), "bad_date")
            .when(parse_price("unit_price").isNull(), "bad_price")
            .when(parse_int("units").isNull(), "bad_units"))


def split_transactions(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of a raw transaction feed."""
    tagged = transactions.withColumn("_reason", quarantine_reason())
    clean = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, bad


def merge_latest(stored: DataFrame | None, batch: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Upsert by key where the latest drop wins (``drop_no`` column on both sides).

    Within one drop the smallest row by ``value_cols`` (NULLs first) wins.  The
    merge is a single aggregate over stored rows and the batch, so re-merging
    any drop leaves the result unchanged.
    """
    rows = batch.filter(F.col(key).isNotNull()).select(key, "drop_no", *value_cols)
    if stored is not None:
        rows = stored.select(key, "drop_no", *value_cols).unionByName(rows)
    best = rows.groupBy(key).agg(F.min(F.struct((-F.col("drop_no")).alias("_neg"), *value_cols)).alias("_r"))
    return best.select(key, (-F.col("_r._neg")).alias("drop_no"), *[F.col(f"_r.{c}").alias(c) for c in value_cols])


def dim_customer_upsert(transactions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Current customer dimension: the latest delivered values per customer id.

    ``stored`` is an earlier result to merge the transactions into.
    """
    cand = customer_candidates(tag_batches(transactions))
    cols = ["customer_fname", "customer_lname", "customer_email"]
    if stored is not None:
        stored = stored.withColumn("drop_no", F.substring("last_drop", 2, 20).cast("bigint"))
    merged = merge_latest(stored, cand, "customer_id", cols)
    return merged.select("customer_id", *cols, F.concat(F.lit("g"), F.col("drop_no").cast("string")).alias("last_drop"))


def merge_stored_customers(transactions: DataFrame, folder: str) -> DataFrame:
    """Merge transactions into the customer table stored in ``folder`` and return the new table.

    Every merge writes a new version beside the earlier ones, so readers never
    see half a table; a drop merged again leaves the same rows.
    """
    spark = transactions.sparkSession
    version, stored = 0, None
    if path_exists(spark, folder):
        versions = spark.read.parquet(folder)
        version = versions.agg(F.max("version")).first()[0] or 0
        stored = versions.filter(F.col("version") == version).drop("version")
    path = f"{folder}/version={version + 1}"
    dim_customer_upsert(transactions, stored).write.parquet(path)
    return spark.read.parquet(path)


def dim_product_history(transactions: DataFrame) -> DataFrame:
    """Versioned products: a new version whenever name or category changes between drops."""
    per_drop = (transactions
                .select(parse_id("product_id").alias("product_id"), drop_number("source_file").alias("drop_no"),
                        "product_name", "product_category")
                .filter(F.col("product_id").isNotNull())
                .groupBy("product_id", "drop_no")
                .agg(F.min(F.struct("product_name", "product_category")).alias("v")))
    by_drop = Window.partitionBy("product_id").orderBy("drop_no")
    changes = per_drop.withColumn(
        "_new", F.coalesce((F.col("v") != F.lag("v").over(by_drop)).cast("int"), F.lit(1)))
    changes = changes.withColumn("version", F.sum("_new").over(
        by_drop.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    versions = (changes.filter(F.col("_new") == 1)
                .select("product_id", "version", F.col("v.product_name").alias("product_name"),
                        F.col("v.product_category").alias("product_category"),
                        F.col("drop_no").alias("valid_from_drop")))
    by_version = Window.partitionBy("product_id").orderBy("version")
    return versions.select(
        "product_id", "version", "product_name", "product_category", "valid_from_drop",
        F.lead("valid_from_drop").over(by_version).alias("valid_to_drop"),
        F.lead("valid_from_drop").over(by_version).isNull().alias("is_current"))


def customer_identity_resolution(transactions: DataFrame) -> DataFrame:
    """Connected groups of customer ids that share an e-mail (trimmed, lower-cased), transitively.

    Every id is linked with the smallest id of each of its e-mails, so an e-mail that very
    many ids share costs one link per id.
    """
    parsed = (transactions.select(parse_id("customer_id").alias("customer_id"), F.lower(F.trim("cusomter_email")).alias("email"))
              .filter(F.col("customer_id").isNotNull()).distinct())
    parsed = stored(parsed, "customer-emails")
    smallest = (parsed.filter(F.col("email") != "").groupBy("email").agg(F.min("customer_id").alias("first"), F.count("*").alias("ids"))
                .filter(F.col("ids") > 1))
    links = parsed.join(smallest, "email").select("customer_id", "first")
    groups = stored(connected_components(links, "customer_id", "first"), "customer-groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    people = groups.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"), "group_size")
    return parsed.select("customer_id").distinct().join(people, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def transaction_corrections(transactions: DataFrame) -> DataFrame:
    """Transaction ids delivered with more than one set of values, for reconciliation.

    Per trimmed, non-blank transaction_id: how many distinct parsed
    (customer, product, units, unit_price) versions and drops it appeared in,
    the first and last drop, and units as first delivered and as last
    delivered (the smallest units within a drop).  Only ids with several
    versions are listed; an unchanged re-delivery is not a correction.
    """
    rows = transactions.select(
        F.trim("transaction_id").alias("transaction_id"), drop_number("source_file").alias("drop_no"),
        parse_id("customer_id").alias("customer_id"), parse_id("product_id").alias("product_id"),
        parse_int("units").alias("units"), parse_price("unit_price").alias("unit_price"))
    rows = rows.filter(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != ""))
    per_id = (rows.groupBy("transaction_id")
              .agg(F.count_distinct(F.struct("customer_id", "product_id", "units", "unit_price")).alias("versions"),
                   F.count_distinct("drop_no").alias("drops"),
                   F.min("drop_no").alias("first_drop"), F.max("drop_no").alias("last_drop"),
                   F.min(F.struct("drop_no", "units")).alias("_first"),
                   F.min(F.struct((-F.col("drop_no")).alias("d"), "units")).alias("_last")))
    return per_id.filter(F.col("versions") > 1).select(
        "transaction_id", "versions", "drops", "first_drop", "last_drop",
        F.col("_first.units").alias("first_units"), F.col("_last.units").alias("last_units"))


def late_sales_by_drop(transactions: DataFrame) -> DataFrame:
    """Per transaction drop: sales dated before the drop's main sale day, and how far.

    The main day is the sale date with the most rows in the drop (the later
    date on a tie).  Rows without a readable date are counted apart.
    """
    rows = transactions.select(drop_number("source_file").alias("drop_no"),
                               F.to_date(parse_date_text("transaction_date")).alias("sale_date"))
    per_day = rows.filter(F.col("sale_date").isNotNull()).groupBy("drop_no", "sale_date").agg(
        F.count(F.lit(1)).alias("_n"))
    main = per_day.groupBy("drop_no").agg(
        F.max(F.struct("_n", "sale_date")).alias("_m"), F.min("sale_date").alias("_earliest"))
    totals = rows.groupBy("drop_no").agg(F.count(F.lit(1)).alias("sales"),
                                         F.count_if(F.col("sale_date").isNull()).alias("undated_sales"))
    late = (per_day.join(main.select("drop_no", F.col("_m.sale_date").alias("main_day")), "drop_no")
            .groupBy("drop_no")
            .agg(F.sum(F.when(F.col("sale_date") < F.col("main_day"), F.col("_n")).otherwise(F.lit(0)))
                 .cast("bigint").alias("late_sales")))
    return (totals.join(main, "drop_no", "left").join(late, "drop_no", "left")
            .select(F.concat(F.lit("g"), F.col("drop_no").cast("string")).alias("drop"), "sales", "undated_sales",
                    F.col("_m.sale_date").alias("main_day"), F.coalesce("late_sales", F.lit(0)).cast("bigint")
                    .alias("late_sales"),
                    F.datediff(F.col("_m.sale_date"), F.col("_earliest")).alias("max_days_early")))

"""Shopper behaviour analytics over decoded events.

Inputs are ``decoded_events`` rows (flat, time-parsed, defaulted).  Time-window
matches (a cart followed by a purchase, a click converted into a purchase)
never pair rows up: each customer-product history is cut into day buckets,
events that can match across midnight are copied into the previous day's
bucket, and one ordered window per bucket finds the next purchase.  Work per
group is therefore bounded by a day of one customer's activity on one product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.parsing import epoch_micros
from storeline.session import stored

_DAY_SECONDS = 86400


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a zone-less (UTC) timestamp, as a double."""
    return _epoch_micros(ts) / F.lit(1_000_000.0)


def _epoch_micros(ts: Column) -> Column:
    return epoch_micros(ts)


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per day and product: counts by event type and distinct customers per stage.

    One aggregation to (day, product, type, customer) makes the distinct
    counts plain counts in the second, so no row is expanded per distinct
    column.
    """
    ev = events.filter(F.col("event_time").isNotNull() & F.col("productId").isNotNull())
    per_customer = (ev.groupBy("event_date", "productId", "eventType", "customerId")
                    .agg(F.count(F.lit(1)).alias("_n")))
    t = F.col("eventType")
    known = F.col("customerId").isNotNull()

    def events_of(kind: str) -> Column:
        return F.sum(F.when(t == kind, F.col("_n")).otherwise(F.lit(0))).cast("bigint")

    def customers_of(kind: str) -> Column:
        return F.count_if((t == kind) & known)

    return (per_customer.groupBy("event_date", "productId")
            .agg(events_of("productView").alias("views"), events_of("addToCart").alias("carts"),
                 events_of("purchase").alias("purchases"),
                 events_of("recommendationClick").alias("recommendation_clicks"),
                 customers_of("productView").alias("viewers"), customers_of("addToCart").alias("carters"),
                 customers_of("purchase").alias("buyers")))


def next_match_within(rows: DataFrame, keys: list[str], horizon_seconds: int) -> DataFrame:
    """For each start row, the earliest target time t with start <= t <= start + horizon.

    ``rows`` holds starts and targets together: ``keys``, ``_t`` (timestamp)
    and ``_target`` (boolean), plus any payload.  Returns the start rows with
    ``_match_t`` (NULL if none).  Exact for horizons up to one day; one ordered
    window per (keys, day) bucket, no start-target pairs formed.
    """
    if horizon_seconds > _DAY_SECONDS:
        raise ValueError("horizon over one day needs wider buckets")
    day = F.floor(_epoch_micros(F.col("_t")) / F.lit(_DAY_SECONDS * 1_000_000)).cast("bigint")
    # A target on day d can match starts of day d or d-1, so it goes to both buckets.
    buckets = F.when(F.col("_target"), F.array(day, day - 1)).otherwise(F.array(day))
    both = rows.withColumn("_bucket", F.explode(buckets))
    after = (Window.partitionBy(*keys, "_bucket").orderBy("_t", F.col("_target").cast("int"))
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = (both.withColumn("_next", F.min(F.when(F.col("_target"), F.col("_t"))).over(after))
             .filter(~F.col("_target")))
    horizon = F.col("_t") + F.expr(f"INTERVAL {horizon_seconds} SECONDS")
    return found.withColumn("_match_t", F.when(F.col("_next") <= horizon, F.col("_next"))).drop(
        "_bucket", "_next", "_target")


def cart_abandonment(events: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Cart additions with no purchase of that product by that customer within the horizon.

    Identical (type, customer, product, time) rows count once; one grouping
    de-duplicates carts and purchases together, then one window pass matches
    them.
    """
    keys = ["customerId", "productId"]
    ev = events.filter(F.col("customerId").isNotNull() & F.col("productId").isNotNull()
                       & F.col("event_time").isNotNull() & F.col("eventType").isin("addToCart", "purchase"))
    rows = (ev.groupBy(*keys, F.col("event_time").alias("_t"), (F.col("eventType") == "purchase").alias("_target"))
            .agg(F.max("quantity").alias("quantity")))
    matched = next_match_within(rows, keys, horizon_hours * 3600)
    return matched.filter(F.col("_match_t").isNull()).select(
        *keys, F.col("_t").alias("cart_time"), F.col("quantity").cast("int").alias("quantity"))


def recommendation_click_through(events: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Per day and algorithm: clicks, clicking customers and clicks converted into a purchase.

    A click converts when its customer buys the recommended product within the
    horizon after the click; every click row counts, re-sent ones included.
    """
    ev = events.filter(F.col("event_time").isNotNull()
                       & F.col("eventType").isin("recommendationClick", "purchase"))
    is_buy = F.col("eventType") == "purchase"
    rows = ev.select("customerId",
                     F.when(is_buy, F.col("productId")).otherwise(F.col("recommendedProductId")).alias("productId"),
                     F.col("event_time").alias("_t"), is_buy.alias("_target"), "event_date", "algorithm")
    known = F.col("customerId").isNotNull() & F.col("productId").isNotNull()
    matched = next_match_within(rows.filter(known), ["customerId", "productId"], horizon_hours * 3600)
    # Clicks without a customer or product never convert; they are counted without a match.
    unmatched = rows.filter(~known & ~F.col("_target")).drop("_target").withColumn("_match_t", F.lit(None).cast("timestamp_ntz"))
    return (matched.unionByName(unmatched).groupBy("event_date", "algorithm")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("customerId").alias("customers"),
                 F.count_if(F.col("_match_t").isNotNull()).alias("conversions")))


def late_event_stats(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """How late events reach the broker, per event date (delay = broker time - event time).

    The median is exact -- the ceil(n/2)-th smallest delay.  Delays are counted by
    whole seconds first; a running sum over those counts finds the second that holds
    the median, and only the distinct delays within it are ranked.
    """
    ev = (events.filter(F.col("event_time").isNotNull())
          .select("event_date",
                  ((F.unix_micros(F.col("broker_timestamp")) - _epoch_micros(F.col("event_time")))
                   / F.lit(1_000_000.0)).alias("_delay"))
          .groupBy("event_date", "_delay").agg(F.count(F.lit(1)).alias("_n")))
    ev = stored(ev.withColumn("_second", F.floor("_delay")), "event-delays")
    seconds = ev.groupBy("event_date", "_second").agg(
        F.sum("_n").alias("_n"), F.sum(F.when(F.col("_delay") > late_after_seconds, F.col("_n")).otherwise(0)).alias("_late"),
        F.max("_delay").alias("_max"))
    stats = seconds.groupBy("event_date").agg(F.sum("_n").alias("records"), F.sum("_late").alias("late_records"),
                                              F.max("_max").alias("max_delay_seconds"))

    def at_middle(counts: DataFrame, value: str, below: Column) -> DataFrame:
        """Per date the row of ``counts`` within which the middle rank falls, with the records before it."""
        upto = below + F.sum("_n").over(Window.partitionBy("event_date").orderBy(value))
        ranked = counts.withColumn("_upto", upto).withColumn("_before", F.col("_upto") - F.col("_n"))
        middle = F.ceil(F.col("records") / F.lit(2.0))
        return ranked.filter((F.col("_before") < middle) & (F.col("_upto") >= middle))

    total = stats.select("event_date", "records")
    second = (at_middle(seconds.join(total, "event_date"), "_second", F.lit(0))
              .select("event_date", "_second", "records", F.col("_before").alias("_below")))
    median = at_middle(ev.join(second, ["event_date", "_second"]), "_delay", F.col("_below"))
    return (stats.join(median.select("event_date", F.col("_delay").alias("p50_delay_seconds")), "event_date", "left")
            .select("event_date", "records", "late_records", "max_delay_seconds", "p50_delay_seconds"))


def approx_daily_distinct_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact event counts per day and type."""
    ev = events.filter(F.col("event_date").isNotNull() & F.col("customerId").isNotNull())
    return (ev.groupBy("event_date", "eventType")
            .agg(F.approx_count_distinct("customerId", rsd).alias("customers"),
                 F.count(F.lit(1)).alias("events")))


def approx_purchase_amount_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of decoded purchase amounts per day and payment method.

    ``events`` must carry the decoded amount in ``amount`` (absent amounts NULL,
    before defaults).  Rank error is at most count/accuracy.
    """
    ev = events.filter((F.col("eventType") == "purchase") & F.col("event_date").isNotNull()
                       & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (ev.groupBy("event_date", "paymentMethod")
            .agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
            .select("event_date", "paymentMethod", "purchases",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_viewed_products(events: DataFrame, k: int = 20, max_items_tracked: int = 100000) -> DataFrame:
    """Approximate top-k viewed products per day from a mergeable frequent-items sketch."""
    views = events.filter((F.col("eventType") == "productView") & F.col("event_date").isNotNull()
                          & F.col("productId").isNotNull())
    top = views.groupBy("event_date").agg(
        F.expr(f"approx_top_k(productId, {k}, {max_items_tracked})").alias("_top"))
    exploded = top.select("event_date", F.explode("_top").alias("_e")).select(
        "event_date", F.col("_e.item").alias("productId"), F.col("_e.count").cast("bigint").alias("views"))
    order = Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("productId").asc())
    return exploded.select("event_date", F.row_number().over(order).cast("int").alias("view_rank"),
                           "productId", "views")


def event_sample_stratified(records: DataFrame, fraction: float | dict = 0.01, seed: int = 7,
                            group_col: str = "eventType") -> DataFrame:
    """Keep each record independently with its group's probability.

    The coin is a hash of (partition, offset, seed), so the same seed picks the
    same records whatever the task layout.  ``fraction`` may map group values
    to their own probability.
    """
    u = F.xxhash64("partition", "offset", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    if isinstance(fraction, dict):
        p = None
        for g, f in fraction.items():
            cond = F.col(group_col).isNull() if g is None else (F.col(group_col) == g)
            p = F.when(cond, F.lit(float(f))) if p is None else p.when(cond, F.lit(float(f)))
        p = F.coalesce(p, F.lit(0.0))
    else:
        p = F.lit(float(fraction))
    return records.filter(u < p).select("partition", "offset", group_col)


def products_bought_together(events: DataFrame, min_baskets: int = 2, block_size: int = 1000) -> DataFrame:
    """Product pairs in at least ``min_baskets`` same-customer same-day purchase baskets.

    Products in too few baskets and baskets of one product are dropped first, since they
    have no pair that counts.  A small basket lists its pairs.  For large baskets the
    products are cut into blocks of about ``block_size``, and all baskets' products of two
    blocks meet in one task: it counts their pairs to the end, so that a pair moves once,
    not once for each basket.
    """
    basket = ["customerId", "event_date"]
    buys = events.filter((F.col("eventType") == "purchase") & F.col("customerId").isNotNull()
                         & F.col("productId").isNotNull() & F.col("event_date").isNotNull())
    items = buys.select(*basket, "productId").distinct()
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    items = stored(items.join(sizes, basket), "basket-items")
    frequent = items.groupBy("productId").count().filter(F.col("count") >= min_baskets).select("productId")
    blocks = max(1, -(-frequent.count() // block_size))
    items = items.join(frequent, "productId", "left_semi")

    # A product of a large basket is sent to each block; one of a small basket has fewer pairs than that.
    small = (items.filter(F.col("_size") <= 2 * blocks).groupBy(*basket)
             .agg(F.array_sort(F.collect_list("productId")).alias("_items"))
             .select("_items", F.posexplode("_items").alias("_at", "product_a"))
             .select("product_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))

    own = F.pmod(F.xxhash64("productId"), F.lit(blocks)).cast("int")
    dealt = (items.filter(F.col("_size") > 2 * blocks)
             .select(*basket, "productId", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other"))
             .withColumns({"_a": F.least("_own", "_other"), "_b": F.greatest("_own", "_other")}))
    # The number is given because a block's few rows make many pairs: joined by size, they would all meet in one task.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    of = lambda block: F.collect_list(F.when(F.col("_own") == F.col(block), F.col("productId")))
    large = (dealt.repartition(tasks, "_a", "_b").groupBy("_a", "_b", *basket).agg(of("_a").alias("_x"), of("_b").alias("_y"))
             .select("_a", "_b", "_y", F.explode("_x").alias("_x")).select("_a", "_b", "_x", F.explode("_y").alias("_y"))
             .filter((F.col("_a") < F.col("_b")) | (F.col("_x") < F.col("_y")))
             .groupBy("_a", "_b", F.least("_x", "_y").alias("product_a"), F.greatest("_x", "_y").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("baskets")))
    return (small.unionByName(large.select("product_a", "product_b", "baskets"))
            .groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets))


def customer_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per customer: maximal runs of events with no gap over ``gap_minutes``.

    Events are first grouped into (customer, gap-long time bucket): two events
    in one bucket are less than a gap apart, so a bucket never splits and
    this step is a plain combinable aggregate -- a customer with a third of
    all events is reduced map-side.  Only the per-bucket summaries (at most
    one per bucket) are then chained per customer with an ordered window.
    ``events`` needs customerId, event_time, eventType, totalAmount.
    """
    gap = gap_minutes * 60 * 1_000_000
    ev = (events.filter(F.col("customerId").isNotNull() & F.col("event_time").isNotNull())
          .select("customerId", "event_time", "eventType", "totalAmount",
                  _epoch_micros(F.col("event_time")).alias("_us")))
    is_buy = F.col("eventType") == "purchase"
    buckets = (ev.groupBy("customerId", F.floor(F.col("_us") / F.lit(gap)).alias("_bucket"))
               .agg(F.min("_us").alias("_start"), F.max("_us").alias("_end"),
                    F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                    F.count(F.lit(1)).alias("events"), F.count_if(is_buy).alias("purchases"),
                    F.sum(F.when(is_buy, F.col("totalAmount").cast("double")).otherwise(F.lit(0.0)))
                    .alias("purchase_amount")))
    by_start = Window.partitionBy("customerId").orderBy("_start")
    chained = buckets.withColumn(
        "_new", F.coalesce(((F.col("_start") - F.lag("_end").over(by_start)) > gap).cast("int"), F.lit(1)))
    chained = chained.withColumn(
        "_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (chained.groupBy("customerId", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
                 F.sum("purchase_amount").alias("purchase_amount"))
            .select("customerId", "session_start", "session_end", F.col("events").cast("bigint").alias("events"),
                    F.col("purchases").cast("bigint").alias("purchases"), "purchase_amount"))


def latest_match_before(rows: DataFrame, keys: list[str], horizon_seconds: int, value: str) -> DataFrame:
    """For each start row, the ``value`` of the latest target with start - horizon <= t <= start.

    ``rows`` holds starts and targets together: ``keys``, ``_t`` (timestamp), ``_target``
    (boolean) and the targets' ``value``; of targets at one time the smallest value counts.
    Returns the start rows with ``_match``, NULL if there is none.  A start is matched
    within its own hour first.  Else it takes the last target of the hours before, of which
    each has one row, so no task holds the whole history of a busy key.
    """
    us = _epoch_micros(F.col("_t"))
    timed = rows.withColumn("_us", us).withColumn("_hour", F.floor(us / F.lit(3_600_000_000)))
    bucket = [*keys, "_hour"]
    targets = timed.filter("_target").groupBy(*bucket, "_us").agg(F.min(value).alias("_value"))
    targets = stored(targets.select(*bucket, "_us", F.struct("_us", "_value").alias("_found")), "match-targets")
    starts = timed.filter(~F.col("_target")).drop("_target", value)
    within = Window.partitionBy(*bucket).orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = (starts.withColumn("_is_start", F.lit(True)).unionByName(targets, allowMissingColumns=True)
           .withColumn("_found", F.max("_found").over(within)).filter("_is_start").drop("_is_start"))
    hours = (starts.select(*bucket).distinct().withColumn("_last", F.lit(None).cast(targets.schema["_found"].dataType))
             .unionByName(targets.groupBy(*bucket).agg(F.max("_found").alias("_last"))).groupBy(*bucket).agg(F.max("_last").alias("_last")))
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*bucket, F.max("_last").over(earlier).alias("_earlier")).filter("_earlier is not null")
    found = own.join(hours, bucket, "left").withColumn("_found", F.coalesce("_found", "_earlier"))
    recent = F.col("_found._us") >= F.col("_us") - F.lit(horizon_seconds * 1_000_000)
    return found.withColumn("_match", F.when(recent, F.col("_found._value"))).drop("_us", "_hour", "_found", "_earlier")


def purchase_source_attribution(messages_events: DataFrame, look_back_days: int = 7) -> DataFrame:
    """Per day and traffic source: purchases credited to it, their customers and revenue.

    A purchase is credited to the source of its customer's latest product view within the
    look-back, of any product; views without a source are passed over.  Purchases without
    such a view, or without a customer, have the source NULL.  ``messages_events`` are
    decoded events that kept the message bytes in ``value``: a purchase sent again counts
    once, and views sent again change nothing.
    """
    ev = messages_events.filter(F.col("event_time").isNotNull())
    cols = ["customerId", F.col("event_time").alias("_t"), "event_date", "totalAmount"]
    buys = stored(ev.filter(F.col("eventType") == "purchase").dropDuplicates(["value"]).select(*cols), "purchases")
    views = ev.filter((F.col("eventType") == "productView") & F.col("source").isNotNull() & F.col("customerId").isNotNull())
    rows = (buys.filter(F.col("customerId").isNotNull()).withColumn("_target", F.lit(False))
            .unionByName(views.select("customerId", F.col("event_time").alias("_t"), "source", F.lit(True).alias("_target")),
                         allowMissingColumns=True))
    matched = latest_match_before(rows, ["customerId"], look_back_days * _DAY_SECONDS, "source")
    credited = matched.select("customerId", "event_date", "totalAmount", F.col("_match").alias("source")).unionByName(
        buys.filter(F.col("customerId").isNull()).select("customerId", "event_date", "totalAmount", F.lit(None).cast("string").alias("source")))
    # Counting per customer first makes distinct customers a plain count.
    each = credited.groupBy("event_date", "source", "customerId").agg(F.count("*").alias("n"), F.sum("totalAmount").alias("amount"))
    return each.groupBy("event_date", "source").agg(F.sum("n").alias("purchases"), F.count("customerId").alias("customers"),
                                                    F.sum("amount").alias("revenue"))

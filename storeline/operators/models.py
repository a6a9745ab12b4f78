"""Customer and product models on Spark ML and plain aggregates.

Models train on distributed DataFrames; only model parameters (a handful of
centroids, factor matrices kept by Spark) stay on the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.pricing import line_amount
from storeline.session import stored


# ------------------------------------------------------------------ segments

def rfm_features(rfm: DataFrame) -> DataFrame:
    """x1 = ln(1 + sales), x2 = ln(1 + gross amount, NULL as 0), x3 = recency in 30-day units."""
    return rfm.select(
        "customer_id",
        F.log1p(F.col("sales").cast("double")).alias("x1"),
        F.log1p(F.coalesce(F.col("gross_amount").cast("double"), F.lit(0.0))).alias("x2"),
        (F.col("recency_days").cast("double") / 30.0).alias("x3"))


def _nearest(centers: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean); ties go to the lower index."""
    best_d, best_i = None, None
    for i, (a, b, c) in enumerate(centers):
        d = (F.col("x1") - a) ** 2 + (F.col("x2") - b) ** 2 + (F.col("x3") - c) ** 2
        if best_d is None:
            best_d, best_i = d, F.lit(i)
        else:
            closer = d < best_d
            best_i = F.when(closer, F.lit(i)).otherwise(best_i)
            best_d = F.when(closer, d).otherwise(best_d)
    return best_i


def _distance(centers: list[tuple[float, float, float]]) -> Column:
    """Squared distance to the nearest centre."""
    return F.array_min(F.array(*[(F.col("x1") - a) ** 2 + (F.col("x2") - b) ** 2 + (F.col("x3") - c) ** 2
                                 for a, b, c in centers]))


def customer_segments_kmeans(rfm: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """k behaviour segments of customers by recency, frequency and spend.

    Spark ML's k-means (k-means|| start) finds the centroids; Lloyd steps
    then run on the DataFrame until no customer changes segment, so every
    customer sits in the segment of its nearest centroid and each centroid is
    the mean of its members.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = rfm_features(rfm).persist()
    try:
        vec = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(feats)
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
        centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
        segment = _nearest(centers)
        while True:
            moved = feats.withColumns({"segment": segment, "_d": _distance(centers)})
            means = moved.groupBy("segment").agg(F.avg("x1"), F.avg("x2"), F.avg("x3")).collect()
            new = {r[0]: tuple(r[1:]) for r in means}
            # An empty segment starts again at a customer far from its centre.
            empty = [i for i in range(k) if i not in new]
            far = moved.filter("_d > 0").groupBy("x1", "x2", "x3").agg(F.max("_d").alias("_d"))
            new |= {i: tuple(r[:3]) for i, r in zip(empty, far.orderBy(F.desc("_d"), "x1", "x2", "x3").limit(len(empty)).collect())} if empty else {}
            centers = [new.get(i, c) for i, c in enumerate(centers)]
            before, segment = segment, _nearest(centers)
            if feats.filter(before != segment).isEmpty():
                break
        lut = F.array(*[F.struct(F.lit(a).alias("c1"), F.lit(b).alias("c2"), F.lit(c).alias("c3"))
                        for a, b, c in centers])
        out = feats.withColumn("segment", segment.cast("int"))
        return out.select("customer_id", "segment", lut[F.col("segment")]["c1"].alias("c1"),
                          lut[F.col("segment")]["c2"].alias("c2"), lut[F.col("segment")]["c3"].alias("c3"))
    finally:
        feats.unpersist()


# ------------------------------------------------------------------ recommendations

# Implicit-feedback weight of each event type.
INTERACTION_WEIGHTS = {"productView": 1.0, "addToCart": 3.0, "purchase": 5.0}


def _als_id(column: str) -> Column:
    number = F.col(column).try_cast("bigint")
    return F.when(F.abs(number) > 2**31 - 1, F.raise_error(F.concat(F.lit(f"{column} beyond 32 bits: "), column)).cast("int")) \
        .otherwise(number.try_cast("int"))


def product_recommendations_als(events: DataFrame, top_n: int = 10, rank: int = 16, seed: int = 3) -> DataFrame:
    """Top products per customer from implicit view/cart/purchase feedback (ALS).

    Customer and product ids are digit strings and are used as integer ids
    directly, so no id dictionary is built on the driver; a number beyond the
    32 bits that ALS can hold fails the job.  Products the customer already
    bought are not recommended: customers are grouped by how many they bought,
    and each group asks for that many products more.
    """
    from pyspark.ml.recommendation import ALS

    weight = None
    for t, w in INTERACTION_WEIGHTS.items():
        weight = F.when(F.col("eventType") == t, F.lit(w)) if weight is None else weight.when(F.col("eventType") == t, F.lit(w))
    ratings = (events.select(_als_id("customerId").alias("user"),
                             _als_id("productId").alias("item"), weight.alias("w"), "eventType")
               .filter(F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("w").isNotNull())
               .groupBy("user", "item").agg(F.sum("w").alias("rating"),
                                            F.max((F.col("eventType") == "purchase").cast("int")).alias("bought")))
    ratings = ratings.persist()
    try:
        als = ALS(rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=1.0, userCol="user",
                  itemCol="item", ratingCol="rating", coldStartStrategy="drop", seed=seed)
        model = als.fit(ratings)
        bought = ratings.filter("bought = 1").select("user", "item")
        # Group g bought fewer than 2^g products, so there are few groups however many customers.
        users = ratings.groupBy("user").agg(F.ceil(F.log2(F.sum("bought") + 1)).cast("int").alias("_group"))
        groups = [r[0] for r in users.select("_group").distinct().collect()]
        recs = [model.recommendForUserSubset(users.filter(F.col("_group") == g), top_n + 2 ** g) for g in sorted(groups)]
        if not recs:
            return events.sparkSession.createDataFrame([], "customerId string, rank int, productId string, score double")
        recs = (reduce(DataFrame.unionByName, recs)
                .select("user", F.explode("recommendations").alias("r"))
                .select("user", F.col("r.item").alias("item"), F.col("r.rating").alias("score"))
                .join(bought, ["user", "item"], "left_anti"))
        order = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
        return (recs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n)
                .select(F.col("user").cast("string").alias("customerId"), F.col("rank").cast("int"),
                        F.col("item").cast("string").alias("productId"), F.col("score").cast("double")))
    finally:
        ratings.unpersist()


# ------------------------------------------------------------------ propensity

def _activity_features(events: DataFrame, as_of: dt.date, recent_days: int) -> DataFrame:
    """Every customer's activity before ``as_of``: recent counts by type, products and spend, days since the last event.

    A customer without a dated event before that day has zero counts and the
    longest time since an event that is told apart, a year.
    """
    t = F.col("eventType")
    before = F.coalesce(F.col("event_date") < F.lit(as_of), F.lit(False))
    recent = before & (F.col("event_date") >= F.lit(as_of - dt.timedelta(days=recent_days)))
    since = F.datediff(F.lit(as_of), F.max(F.when(before, F.col("event_date"))))
    return (events.filter(F.col("customerId").isNotNull()).groupBy("customerId")
            .agg(F.count_if(recent & (t == "productView")).alias("views"),
                 F.count_if(recent & (t == "addToCart")).alias("carts"),
                 F.count_if(recent & (t == "purchase")).alias("purchases"),
                 F.count_if(recent & (t == "recommendationClick")).alias("clicks"),
                 F.approx_count_distinct(F.when(recent, F.col("productId"))).alias("products"),
                 F.sum(F.when(recent & (t == "purchase"), F.col("totalAmount")).otherwise(0.0)).alias("spend"),
                 F.least(F.coalesce(since, F.lit(365)), F.lit(365)).alias("days_since")))


PROPENSITY_FEATURES = ["views", "carts", "purchases", "clicks", "products", "spend", "days_since"]


def purchase_propensity(events: DataFrame, as_of: dt.date, recent_days: int = 28, horizon_days: int = 7) -> DataFrame:
    """Probability that each customer purchases in the ``horizon_days`` from ``as_of`` on.

    A logistic regression learns from the last ``horizon_days`` before
    ``as_of``: activity before them against who purchased in them.  It then
    scores every customer with events.  Events dated ``as_of`` or later are
    not used.  The events are decoded once, into a stored table of the columns
    needed, and the regression's passes read the stored training rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    events = stored(events.filter(F.col("customerId").isNotNull())
                    .select("customerId", "eventType", "productId", "totalAmount", "event_date"), "customer-events")
    cutoff = as_of - dt.timedelta(days=horizon_days)
    buyers = (events.filter((F.col("eventType") == "purchase") & (F.col("event_date") >= F.lit(cutoff))
                            & (F.col("event_date") < F.lit(as_of)) & F.col("customerId").isNotNull())
              .select("customerId").distinct().withColumn("label", F.lit(1.0)))
    known = events.filter(F.col("event_date") < F.lit(cutoff))
    train = _activity_features(known, cutoff, recent_days).join(buyers, "customerId", "left").fillna({"label": 0.0})
    train = stored(train, "training-rows")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    scored = pipe.fit(train).transform(_activity_features(events, as_of, recent_days))
    return scored.select("customerId", vector_to_array("probability")[1].alias("purchase_probability"),
                         F.lit(as_of).alias("as_of"), *PROPENSITY_FEATURES)


# ------------------------------------------------------------------ demand forecast

def product_demand_forecast(lines: DataFrame, as_of: dt.date, half_life_days: float = 14.0,
                            horizon_days: int = 7) -> DataFrame:
    """Units per product expected in the ``horizon_days`` from ``as_of`` on.

    The daily rate is a weighted mean of the units sold on each day since the
    product's first sale, days without sales counting as zero; a day's weight
    halves every ``half_life_days``.  The weights of all days have a closed sum,
    so one aggregate over the whole history is enough.  Sales dated ``as_of``
    or later, or not dated, add nothing, but every product sold gets a row.
    """
    keep = 0.5 ** (1.0 / half_life_days)
    age = F.datediff(F.lit(as_of), F.to_date("transaction_date")) - 1
    past = lines.filter(F.col("product_id").isNotNull()).select(
        "product_id", F.col("units").cast("double").alias("_units"), F.when(age >= 0, age).alias("_age"))
    rate = (past.groupBy("product_id")
            .agg(F.sum(F.col("_units") * F.pow(F.lit(keep), F.col("_age"))).alias("_sold"), F.max("_age").alias("_oldest"))
            .withColumn("daily_units", F.coalesce(
                F.col("_sold") * (1 - keep) / (1 - F.pow(F.lit(keep), F.col("_oldest") + 1)), F.lit(0.0))))
    return rate.select("product_id", F.lit(as_of).alias("forecast_start"), F.lit(horizon_days).alias("horizon_days"),
                       "daily_units", (F.col("daily_units") * horizon_days).alias("forecast_units"))


# ------------------------------------------------------------------ anomaly scores

def transaction_anomaly_scores(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of each sale's price and units within its product, and of the
    customer's sales that day against the customer's usual day.

    Medians and median absolute deviations come from ``percentile_approx``
    sketches, which merge per task, so a product on a third of all sales
    costs no more than any other.  ``anomaly_score`` is the largest |z|.
    """
    sales = lines.select("batch_id", "transaction_id", "customer_id", "product_id", "units", "unit_price",
                         "transaction_date",
                         line_amount(F.col("units"), F.col("unit_price")).cast("double").alias("amount"),
                         F.col("unit_price").cast("double").alias("_p"), F.col("units").cast("double").alias("_u"))
    med = (sales.groupBy("product_id")
           .agg(F.percentile_approx("_p", 0.5, 10000).alias("_pm"), F.percentile_approx("_u", 0.5, 10000).alias("_um")))
    dev = (sales.join(med, "product_id")
           .groupBy("product_id")
           .agg(F.percentile_approx(F.abs(F.col("_p") - F.col("_pm")), 0.5, 10000).alias("_pmad"),
                F.percentile_approx(F.abs(F.col("_u") - F.col("_um")), 0.5, 10000).alias("_umad")))
    day = F.to_date("transaction_date")
    per_day = (sales.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
               .groupBy("customer_id", day.alias("_day")).agg(F.count(F.lit(1)).cast("double").alias("_n")))
    usual = per_day.groupBy("customer_id").agg(F.avg("_n").alias("_mean"), F.stddev_pop("_n").alias("_sd"))

    def z(x: str, m: str, mad: str) -> Column:
        return F.when(F.col(mad) > 0, F.lit(0.6745) * (F.col(x) - F.col(m)) / F.col(mad)).otherwise(F.lit(0.0))

    scored = (sales.join(med, "product_id", "left").join(dev, "product_id", "left")
              .withColumn("_day", day)
              .join(per_day, ["customer_id", "_day"], "left").join(usual, "customer_id", "left")
              .withColumns({
                  "price_z": z("_p", "_pm", "_pmad"),
                  "units_z": z("_u", "_um", "_umad"),
                  "customer_day_z": F.when(F.col("_sd") > 0, (F.col("_n") - F.col("_mean")) / F.col("_sd"))
                  .otherwise(F.lit(0.0))}))
    score = F.greatest(F.abs(F.coalesce("price_z", F.lit(0.0))), F.abs(F.coalesce("units_z", F.lit(0.0))),
                       F.abs(F.coalesce("customer_day_z", F.lit(0.0))))
    return scored.select("batch_id", "transaction_id", "customer_id", "product_id", "units", "unit_price", "amount",
                         "price_z", "units_z", "customer_day_z", score.alias("anomaly_score"),
                         (score > threshold).alias("is_anomaly"))

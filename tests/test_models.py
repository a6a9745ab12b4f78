"""Forecasts, purchase scores and recommendations: held-out accuracy and stray records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeline import queries as Q
from storeline.operators import models

AS_OF = dt.date(2024, 4, 1)
EVENT = "customerId string, productId string, eventType string, event_date date, totalAmount double"


def test_forecast_covers_every_product_and_beats_the_overall_mean(spark, mid):
    lines = Q.warehouse(spark, mid).lines.select("product_id", "units", "transaction_date").persist()
    day = dt.date(2024, 3, 20)
    forecast = models.product_demand_forecast(lines, day)
    assert forecast.count() == lines.filter("product_id is not null").select("product_id").distinct().count()
    sold = (lines.filter(F.to_date("transaction_date").between(day, day + dt.timedelta(days=6)))
            .groupBy("product_id").agg(F.sum("units").alias("sold")))
    rows = forecast.join(sold, "product_id", "left").fillna({"sold": 0}).select("forecast_units", "sold").collect()
    mean = sum(r["sold"] for r in rows) / len(rows)
    assert sum(abs(r["forecast_units"] - r["sold"]) for r in rows) < sum(abs(mean - r["sold"]) for r in rows)


def test_stray_sale_dates_change_no_forecast(spark):
    days = [dt.datetime(2024, 3, d) for d in range(1, 32)]
    rows = [(1, 2, d) for d in days] + [(2, 5, dt.datetime(2024, 1, 1)), (3, None, None)]
    schema = "product_id long, units int, transaction_date timestamp_ntz"

    def forecast(rows):
        return {r["product_id"]: r["forecast_units"] for r in
                models.product_demand_forecast(spark.createDataFrame(rows, schema), AS_OF).collect()}
    plain = forecast(rows)
    assert plain[1] == pytest.approx(14.0) and 0 < plain[2] < 1 and plain[3] == 0
    assert forecast(rows + [(1, 900, dt.datetime(2031, 1, 1))]) == plain


def test_next_weeks_buyers_get_higher_scores(spark, mid):
    events = (spark.read.parquet(f"{mid}/shopper_history.parquet").dropDuplicates(["event_id"])
              .select(F.col("customer_id").cast("string").alias("customerId"), F.col("product_id").alias("productId"),
                      F.col("event_type").alias("eventType"), F.to_date("event_time").alias("event_date"),
                      F.col("total_amount").alias("totalAmount")).persist())
    day = dt.date(2024, 3, 24)
    # Customers first seen later cannot be told apart, so those known before the day are ranked.
    scores = models.purchase_propensity(events.filter(F.col("event_date") < F.lit(day)), day)
    bought = (events.filter(F.col("event_date").between(day, day + dt.timedelta(days=6)) & (F.col("eventType") == "purchase"))
              .select("customerId").distinct().withColumn("bought", F.lit(1)))
    rows = scores.join(bought, "customerId", "left").select("purchase_probability", "bought").toPandas()
    ranks, buyers = rows["purchase_probability"].rank(), rows["bought"].notna()
    n, m = int(buyers.sum()), int((~buyers).sum())
    area_under_roc = (ranks[buyers].sum() - n * (n + 1) / 2) / (n * m)
    assert area_under_roc > 0.6


def test_every_customer_is_scored_whatever_the_stray_dates(spark, small):
    events = Q.events(spark, small).select("customerId", "productId", "eventType", "event_date", "totalAmount").persist()
    stray = spark.createDataFrame([("stray", "1", "purchase", dt.date(2031, 1, 1), 5.0)], EVENT)
    plain = {r[0]: r[1] for r in models.purchase_propensity(events, AS_OF).select("customerId", "purchase_probability").collect()}
    scores = {r[0]: r[1] for r in models.purchase_propensity(events.unionByName(stray), AS_OF)
              .select("customerId", "purchase_probability").collect()}
    assert len(plain) == events.filter("customerId is not null").select("customerId").distinct().count()
    assert scores.pop("stray") is not None and scores == pytest.approx(plain, abs=1e-6)


def test_ten_recommendations_beyond_the_products_bought(spark):
    day = dt.date(2024, 3, 1)
    rows = [("1", str(p), "purchase", day, 1.0) for p in range(50)]
    rows += [(str(c), str(p), "productView", day, 0.0) for c in range(2, 12) for p in range(0, 80, c)]
    recs = models.product_recommendations_als(spark.createDataFrame(rows, EVENT)).collect()
    first = [int(r["productId"]) for r in recs if r["customerId"] == "1"]
    assert len(first) == 10 and min(first) >= 50
    assert len(recs) == 110
    with pytest.raises(Exception, match="beyond 32 bits"):
        models.product_recommendations_als(spark.createDataFrame(rows + [("9999999999", "1", "purchase", day, 1.0)], EVENT))


def test_segments_are_never_empty(spark):
    rfm = spark.createDataFrame([(i, 1 + i % 3, float(i % 4), i % 5) for i in range(60)],
                                "customer_id long, sales long, gross_amount double, recency_days int")
    assert models.customer_segments_kmeans(rfm, k=6).select("segment").distinct().count() == 6


def test_scores_read_the_events_once(spark):
    day = AS_OF - dt.timedelta(days=3)
    rows = [(str(c), "1", "purchase" if c % 2 else "productView", day - dt.timedelta(days=d), 1.0) for c in range(20) for d in (0, 9)]
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    events = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), EVENT)
    assert models.purchase_propensity(events, AS_OF).count() == 20
    assert read.value == len(rows)

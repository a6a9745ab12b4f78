import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storeline.functions.parsing import drop_number, parse_date_text, parse_flag, parse_id, parse_price
from storeline.functions.pricing import line_amount, offer_code, paid_price


def test_parse_id_keeps_whole_numbers_only(spark):
    df = spark.createDataFrame([(v,) for v in ["3", "3.0", "3.7", "x-1", "", None, " 12 ", "-4", "1e3"]], "s string")
    got = [r[0] for r in df.select(parse_id("s")).collect()]
    assert got == [3, 3, None, None, None, None, 12, -4, None]


def test_parse_dates(spark):
    vals = ["", "junk", "2024-7-1", "2024-01-05 10:00:00", "N/A", None, "unknown", "2011-09-22 00:00:00"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert got == [None, None, dt.datetime(2024, 7, 1), dt.datetime(2024, 1, 5, 10), None, None, None,
                   dt.datetime(2011, 9, 22)]


def test_flags_prices_and_drops(spark):
    df = spark.createDataFrame([("True", "19.990000000000002", "g10/x_SS_raw_10.csv"),
                                ("false", "abc", "g9/x_SS_raw_9.csv"), ("yes", None, "other")], "f string, p string, s string")
    got = df.select(parse_flag("f"), parse_price("p"), drop_number("s")).collect()
    assert [tuple(r) for r in got] == [(True, Decimal("19.99"), 10), (False, None, 9), (None, None, None)]


# Hand-made sales: flags, units, price -> offer, paid (default), paid (offer 1 only), paid (net basis).
CASES = [
    ({"offer_1": "true"}, 2, "100", "1", "15.0000", "15.0000", "170.0000"),
    ({"offer_2": "True", "offer_4": "true"}, 1, "100", "2", "25.0000", "100.0000", "75.0000"),
    ({}, 3, "40", None, "40.0000", "40.0000", "120.0000"),
    ({"offer_5": "TRUE"}, 1, "40", "5", "20.0000", "40.0000", "20.0000"),
    ({"offer_1": "false"}, 4, "100", None, "100.0000", "100.0000", "400.0000"),
]


def test_offer_and_paid_price(spark):
    rows = []
    for flags, units, price, *_ in CASES:
        rows.append(tuple(flags.get(f"offer_{k}") for k in range(1, 6)) + (units, price))
    df = spark.createDataFrame(rows, "offer_1 string, offer_2 string, offer_3 string, offer_4 string, "
                                     "offer_5 string, units int, unit_price string")
    df = df.withColumn("unit_price", parse_price("unit_price")).withColumn("offer", offer_code())
    out = df.select(
        "offer",
        paid_price(F.col("unit_price"), F.col("offer")).alias("paid"),
        paid_price(F.col("unit_price"), F.col("offer"), {"1": "0.15"}).alias("paid1"),
        paid_price(F.col("unit_price"), F.col("offer"), basis="net", units=F.col("units")).alias("net"),
        line_amount(F.col("units"), F.col("unit_price")).alias("gross")).collect()
    for r, (_, units, price, offer, paid, paid1, net) in zip(out, CASES):
        assert r["offer"] == offer
        assert r["paid"] == Decimal(paid) and r["paid1"] == Decimal(paid1) and r["net"] == Decimal(net)
        assert r["gross"] == Decimal(price) * units


def test_offer_non_null_rule_counts_false(spark):
    df = spark.createDataFrame([("false", None)], "offer_1 string, offer_2 string")
    df = df.select(*[F.lit(None).cast("string").alias(f"offer_{k}") for k in range(3, 6)], "offer_1", "offer_2")
    assert df.select(offer_code(rule="non_null")).first()[0] == "1"
    assert df.select(offer_code()).first()[0] is None

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from storeline.operators import events as ev
from storeline.operators.behaviour import cart_abandonment, customer_sessions, products_bought_together
from storeline.schemas import MESSAGE_SCHEMA
from storeline.session import work_dir
from storeline.sources.events import message_file_source
from storeline.streaming.events import start_event_archive

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up broker records for the tests: well-formed, sparse, malformed, empty and NULL messages.
VALUES = [
    '{"eventType": "productView", "customerId": "1", "productId": "10", "timestamp": "2024-03-01T10:00:00", '
    '"metadata": {"category": "Books", "source": "Search"}}',
    '{"eventType": "purchase", "customerId": "1", "productId": "10", "timestamp": "2024-03-01T10:20:00.250Z", '
    '"metadata": {}, "quantity": 2, "totalAmount": 19.99, "paymentMethod": "PayPal"}',
    '{"eventType": "addToCart", "customerId": "2", "productId": "11", "timestamp": "junk", "metadata": {}, '
    '"quantity": "two"}',
    "{bad",
    "",
    None,
    '{"eventType": "teleport", "customerId": "3", "productId": "12", "timestamp": "2024-03-01T11:00:00", '
    '"metadata": {}, "extra": 1}',
]


def messages(spark, values=VALUES, start_offset=0):
    rows = [(None, None if v is None else bytearray(v.encode()), "shop_events", 0, start_offset + i,
             T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_flatten_defaults(spark):
    rows = {r["offset"]: r for r in ev.decoded_events(messages(spark)).collect()}
    assert rows[0]["category"] == "Books" and rows[0]["quantity"] == 0 and rows[0]["paymentMethod"] == ""
    assert rows[1]["event_time"] == dt.datetime(2024, 3, 1, 10, 20, 0, 250000) and rows[1]["event_hour"] == 10
    assert rows[2]["quantity"] == 0 and rows[2]["customerId"] == "2" and rows[2]["event_time"] is None
    for off in (3, 4, 5):
        r = rows[off]
        assert r["eventType"] is None and r["quantity"] == 0 and r["totalAmount"] == 0.0
        assert r["algorithm"] == "" and r["event_date"] is None
    floats = ev.event_amount_float(ev.decoded_events(messages(spark))).filter("offset = 1").first()["totalAmount"]
    assert abs(floats - 19.99) < 1e-5 and floats != 19.99


def test_quarantine_reasons(spark):
    got = {r["offset"]: r["reason"] for r in ev.event_quarantine(messages(spark)).collect()}
    assert got == {2: "bad_field", 3: "malformed_json", 4: "empty_value", 5: "null_value", 6: "unknown_event_type"}


def test_wrong_types_and_text_behind_the_object(spark):
    # Made-up records whose fields have the wrong JSON type or that hold more than one object.
    start = '{"eventType": "purchase", "timestamp": "2024-03-01T10:00:00"'
    values = [start + ', "customerId": 123, "productId": "7"}', start + ', "metadata": {"category": 5, "source": "x"}}',
              start + ', "customerId": null}', start + "} trailing", start + "}}", start + '}, {"a": 1}', "[" + start + "}]",
              start + ', "totalAmount": "NaN"}', "\n" + start + "}\n"]
    rows = {r["offset"]: r for r in ev.event_decode(messages(spark, values)).collect()}
    assert rows[0]["customerId"] is None and rows[0]["productId"] == "7"
    assert rows[1]["metadata"].asDict() == {"category": None, "source": "x"}
    assert [rows[i]["eventType"] for i in range(9)] == ["purchase"] * 3 + [None] * 4 + ["purchase"] * 2
    assert rows[7]["totalAmount"] is None
    bad = {r["offset"]: r["reason"] for r in ev.event_quarantine(messages(spark, values)).collect()}
    assert bad == {0: "bad_field", 1: "bad_field", 3: "malformed_json", 4: "malformed_json", 5: "malformed_json",
                   6: "malformed_json", 7: "bad_field"}
    clean = ev.clean_messages(messages(spark, values))
    assert clean.columns == messages(spark).columns and {r["offset"] for r in clean.collect()} == {2, 8}


def test_publish_round_trip(spark):
    decoded = ev.event_decode(messages(spark))
    published = ev.event_publish(decoded)
    for r in published.collect():
        body = json.loads(r["value"])
        assert "metadata" in body and "quantity" not in body or body.get("quantity") is not None
    back = ev.event_decode(published.select("partition", "offset", F.col("value").cast("binary").alias("value")))
    original = decoded.filter(F.col("eventType").isNotNull())
    assert sorted(back.collect()) == sorted(original.collect())


def test_dedupe_keeps_earliest_copy(spark):
    vals = ["a", "b", "a", "", None, "a"]
    got = {(r["offset"], r["value"], r["copies"]) for r in ev.event_dedupe(messages(spark, vals)).collect()}
    assert got == {(0, "a", 3), (1, "b", 1), (3, "", 1), (4, None, 1)}


def test_archive_restart_adds_nothing(spark):
    root = work_dir(spark, "test-archive")
    messages(spark).write.parquet(f"{root}/topic/a.parquet")
    for extra in (None, "b", None):
        if extra:
            messages(spark, VALUES[:2], start_offset=100).write.parquet(f"{root}/topic/{extra}.parquet")
        q = start_event_archive(message_file_source(spark, f"{root}/topic/*", "*.parquet"), f"{root}/out",
                                f"{root}/chk", trigger={"availableNow": True})
        q.awaitTermination()
    archived = spark.read.parquet(f"{root}/out")
    assert archived.count() == len(VALUES) + 2


def _events(spark, rows):
    return spark.createDataFrame(rows, "customerId string, productId string, eventType string, "
                                       "event_time timestamp_ntz, quantity int, totalAmount double") \
        .withColumn("event_date", F.to_date("event_time"))


def test_cart_abandonment_matches_brute_force(spark):
    base = dt.datetime(2024, 3, 1, 23, 0)
    rows = [("c", "p", "addToCart", base, 1, 0.0), ("c", "p", "purchase", base + dt.timedelta(hours=24), 0, 5.0),
            ("c", "q", "addToCart", base, 2, 0.0), ("c", "q", "purchase", base + dt.timedelta(hours=25), 0, 5.0),
            ("d", "p", "addToCart", base, 3, 0.0), ("d", "p", "purchase", base - dt.timedelta(minutes=1), 0, 5.0),
            ("d", "p", "addToCart", base, 4, 0.0), ("e", "r", "addToCart", base, 1, 0.0),
            ("e", "r", "purchase", base, 1, 3.0)]
    got = {(r[0], r[1], r[2], r[3]) for r in cart_abandonment(_events(spark, rows)).collect()}
    want = set()
    carts = {}
    for c, p, t, ts, qty, _ in rows:
        if t == "addToCart":
            carts[(c, p, ts)] = max(qty, carts.get((c, p, ts), 0))
    for (c, p, ts), qty in carts.items():
        if not any(r[0] == c and r[1] == p and r[2] == "purchase" and ts <= r[3] <= ts + dt.timedelta(hours=24)
                   for r in rows):
            want.add((c, p, ts, qty))
    assert got == want


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2024, 3, 1, 0, 50)
    offsets = [0, 10, 40, 71, 72, 200, 230, 261]
    rows = [("c", "p", "purchase" if i % 3 == 0 else "productView", base + dt.timedelta(minutes=m), 0,
             10.0 if i % 3 == 0 else 0.0) for i, m in enumerate(offsets)]
    got = sorted((r["session_start"], r["events"], r["purchases"]) for r in customer_sessions(_events(spark, rows)).collect())
    sessions, cur = [], None
    for ts in sorted(base + dt.timedelta(minutes=m) for m in offsets):
        if cur is None or (ts - cur[-1]) > dt.timedelta(minutes=30):
            cur = [ts]
            sessions.append(cur)
        else:
            cur.append(ts)
    buys = {base + dt.timedelta(minutes=m) for i, m in enumerate(offsets) if i % 3 == 0}
    assert got == sorted((s[0], len(s), sum(t in buys for t in s)) for s in sessions)


def test_bought_together_matches_brute_force(spark):
    t = dt.datetime(2024, 3, 1, 9)
    baskets = {("a", 0): ["1", "2", "3"], ("b", 0): ["1", "2"], ("c", 1): ["2", "3", "1"], ("d", 1): ["4"]}
    rows = [(c, p, "purchase", t + dt.timedelta(days=d), 1, 1.0) for (c, d), ps in baskets.items() for p in ps]
    rows.append(("a", "1", "purchase", t, 1, 1.0))
    got = {(r[0], r[1], r[2]) for r in products_bought_together(_events(spark, rows)).collect()}
    from collections import Counter
    from itertools import combinations
    pairs = Counter(pair for ps in baskets.values() for pair in combinations(sorted(set(ps)), 2))
    assert got == {(a, b, n) for (a, b), n in pairs.items() if n >= 2}


@pytest.mark.parametrize("block_size", [1000, 7])
def test_large_baskets_give_every_pair_once(spark, block_size):
    t = dt.datetime(2024, 3, 1, 9)
    rows = [(c, str(p), "purchase", t, 1, 1.0) for c in "ab" for p in range(200)]
    pairs = products_bought_together(_events(spark, rows), block_size=block_size)
    got = pairs.agg(F.count("*"), F.count_distinct("product_a", "product_b"), F.min("baskets"), F.max("baskets")).first()
    assert tuple(got) == (19900, 19900, 2, 2)


def test_small_and_large_baskets_are_counted_together(spark):
    from collections import Counter
    from itertools import combinations
    t = dt.datetime(2024, 3, 1, 9)
    baskets = {"a": range(60), "b": range(30, 80), "c": range(58, 62), "d": (1, 2), "e": (5,)}
    rows = [(c, str(p), "purchase", t, 1, 1.0) for c, ps in baskets.items() for p in ps]
    pairs = products_bought_together(_events(spark, rows), block_size=20)
    want = Counter(pair for ps in baskets.values() for pair in combinations(sorted(map(str, ps)), 2))
    assert {(r[0], r[1]): r[2] for r in pairs.collect()} == {pair: n for pair, n in want.items() if n >= 2}
    # Pairs come from lists of products: joining the purchases with themselves moved each pair once a basket.
    assert " Inner" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_late_event_median_is_lower_median(spark):
    from storeline.operators.behaviour import late_event_stats
    base = dt.datetime(2024, 3, 1, 8, 0)
    delays = [5, 1, 4000, 2, 7, 3, 9000, 2]
    rows = [(base, T0.replace(hour=8) + dt.timedelta(seconds=d)) for d in delays]
    df = spark.createDataFrame(rows, "event_time timestamp_ntz, broker_timestamp timestamp") \
        .withColumn("event_date", F.to_date("event_time"))
    r = late_event_stats(df).first()
    ordered = sorted(delays)
    assert r["records"] == 8 and r["late_records"] == 2 and r["max_delay_seconds"] == 9000.0
    assert r["p50_delay_seconds"] == float(ordered[(len(ordered) + 1) // 2 - 1])


@pytest.mark.parametrize("files_per_batch", [1, 2, 5])
def test_copies_kept_do_not_depend_on_micro_batches(spark, files_per_batch):
    from storeline.streaming.dedupe import start_dedupe_stream
    folder = work_dir(spark, "copies")
    for i in range(5):  # the same made-up message every 8 minutes, and an empty one
        rows = messages(spark, ["{bad", ""], start_offset=2 * i).withColumn("timestamp", F.lit(T0 + dt.timedelta(minutes=8 * i)))
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = message_file_source(spark, f"{folder}/in", max_files_per_trigger=files_per_batch)
    query = start_dedupe_stream(stream, f"{folder}/out", f"{folder}/state", f"{folder}/cp", trigger={"availableNow": True})
    query.awaitTermination()
    kept = sorted(r["offset"] for r in spark.read.parquet(f"{folder}/out").collect())
    assert kept == sorted([0, 4, 8] + [1, 3, 5, 7, 9])


EVENT_CHECKS = ["event_decode", "event_defaults", "event_quarantine", "late_event_stats", "conversion_funnel_daily",
                "cart_abandonment", "recommendation_click_through", "customer_sessions_stream",
                "event_counts_per_minute_stream"]
EVENT_SQL = {
    "event_decode": "DECODED_EVENT_FIELDS_SQL", "event_defaults": "DEFAULTED_EVENTS_SQL",
    "event_quarantine": "QUARANTINED_EVENTS_SQL", "late_event_stats": "LATE_EVENT_STATS_SQL",
    "conversion_funnel_daily": "CONVERSION_FUNNEL_SQL", "cart_abandonment": "CART_ABANDONMENT_SQL",
    "recommendation_click_through": "RECOMMENDATION_CLICK_THROUGH_SQL",
    "customer_sessions_stream": "CUSTOMER_SESSIONS_SQL", "event_counts_per_minute_stream": "EVENTS_PER_MINUTE_SQL",
}


def _norm_rows(rows):
    from collections import Counter
    from decimal import Decimal

    def one(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, Decimal):
            return round(float(v), 6)
        if isinstance(v, dict):
            return tuple(sorted(v.items()))
        if hasattr(v, "asDict"):
            return tuple(sorted(v.asDict().items()))
        return v
    return Counter(tuple(one(v) for v in r) for r in rows)





@pytest.mark.parametrize("name", EVENT_CHECKS)
def test_event_query_matches_expected_sql(spark, name):
    from storeline import queries as Q
    from storeline import queries_sql as SQL
    from tests.conftest import DATA, duck_rows
    folder = f"{DATA}/odd"
    got = getattr(Q, name)(spark, folder).collect()
    assert _norm_rows(got) == _norm_rows(duck_rows(folder, getattr(SQL, EVENT_SQL[name])))


def test_each_message_is_parsed_once(spark):
    from storeline.operators.behaviour import conversion_funnel_daily
    funnel = conversion_funnel_daily(ev.decoded_events(messages(spark)))
    plan = funnel._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


# Rows of each stream query over the topic below.
TOPIC_ROWS = {
    "customer_sessions_live": 2,
    "event_counts_per_minute_stream": 4,
    "customer_sessions_stream": 3,
    "event_dedupe_stream": 8,
    "event_source": 9,
    "event_quarantine": 5,
    "event_stream_job": 9,
    "fraud_alerts_stream": 1,
    "purchase_revenue_hourly_stream": 2,
}


@pytest.mark.parametrize("name, rows", TOPIC_ROWS.items())
def test_streams_read_a_topic_in_several_files(spark, name, rows):
    from storeline import queries as Q
    # Made-up records: those above and, days later, a costly purchase that is sent twice.
    late = VALUES[1].replace("03-01", "03-10").replace('"customerId": "1"', '"customerId": "4"').replace("19.99", "2000.0")
    folder = work_dir(spark, "tables")
    messages(spark, VALUES + [late, late]).repartition(3).write.parquet(f"{folder}/event_messages.parquet")
    assert getattr(Q, name)(spark, folder).count() == rows

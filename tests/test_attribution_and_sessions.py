"""Credit of purchases to traffic sources and live sessions, against plain Python.  All events are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from tests.conftest import duck_rows

from storeline import queries as Q
from storeline import queries_sql as SQL
from storeline.operators.behaviour import latest_match_before, purchase_source_attribution
from storeline.operators.events import decoded_events
from storeline.session import work_dir
from storeline.sources.events import message_file_source
from storeline.streaming.events import start_live_sessions

START = dt.datetime(2024, 3, 1)
MESSAGES = "value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary"


def test_latest_match_equals_a_search_of_the_whole_history(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), START + dt.timedelta(minutes=30 * rng.randrange(900)), rng.random() < 0.4, rng.choice(["x", "y", "z"]), i)
            for i in range(600)]
    schema = "who string, _t timestamp_ntz, _target boolean, source string, number int"
    data = spark.createDataFrame([r if r[2] else (*r[:3], None, r[4]) for r in rows], schema)

    def expected(who, time):
        seen = [(t, s) for w, t, target, s, _ in rows if target and w == who and time - dt.timedelta(days=2) <= t <= time]
        return min((s for t, s in seen if t == max(seen)[0]), default=None)

    found = latest_match_before(data, ["who"], 2 * 86400, "source").collect()
    assert {r.number: r._match for r in found} == {r[4]: expected(r[0], r[1]) for r in rows if not r[2]}


def _message(kind, customer, minutes, **more):
    time = (START + dt.timedelta(minutes=minutes)).isoformat()
    return json.dumps({"eventType": kind, "customerId": customer, "timestamp": time} | more).encode()


def _messages(spark, values):
    return spark.createDataFrame([(v, "t", 0, i, START, 0, None) for i, v in enumerate(values)], MESSAGES)


def test_purchases_add_up_over_all_sources(spark):
    view = lambda who, at, source: _message("productView", who, at, metadata={"source": source} if source else {})
    week = 7 * 24 * 60
    values = [view("a", 0, "mail"), view("a", 10, None), _message("purchase", "a", 10, totalAmount=5.0),
              _message("purchase", "a", week, totalAmount=1.0), _message("purchase", "a", week + 1, totalAmount=2.0),
              _message("purchase", "b", 3), _message("purchase", None, 3, totalAmount=4.0), view("b", 4, "ads")]
    found = purchase_source_attribution(decoded_events(_messages(spark, values + values[2:3]), keep=["value"]))
    day, later = START.date(), START.date() + dt.timedelta(days=7)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(day, "mail", 1, 1, 5.0), (day, None, 2, 1, 4.0), (later, "mail", 1, 1, 1.0), (later, None, 1, 1, 2.0)], key=str)


@pytest.mark.parametrize("name, sql", [("purchase_source_attribution", SQL.PURCHASES_PER_SOURCE_SQL), ("customer_sessions_live", SQL.FINAL_SESSIONS_SQL),
                                       ("event_schema_drift", SQL.EVENT_FIELDS_AND_TYPES_SQL),
                                       ("revenue_reconciliation", SQL.REVENUE_RECONCILIATION_SQL),
                                       ("branch_target_attainment", SQL.BRANCH_TARGET_ATTAINMENT_SQL),
                                       ("product_interest_vs_sales", SQL.PRODUCT_INTEREST_AND_SALES_SQL)])
def test_matches_sql(spark, small, name, sql):
    # Spark returns instants in the zone of the process and without it.
    local = lambda v: v.astimezone().replace(tzinfo=None) if getattr(v, "tzinfo", None) else v
    plain = lambda rows: sorted((tuple(round(float(v), 4) if isinstance(v, float) or hasattr(v, "quantize") else local(v) for v in r) for r in rows), key=str)
    assert plain(getattr(Q, name)(spark, small).collect()) == plain(duck_rows(small, sql))


def test_each_session_is_written_once_when_it_is_final(spark):
    root = work_dir(spark, "sessions")
    hour = 60
    arrivals = [[("a", 0), ("a", 30), ("b", 5)], [("a", 61), ("b", 2 * hour)], [(None, 900 * hour)], [("c", 72 * hour + 60)], [("c", 72 * hour + 91)],
                [("c", 500 * hour)]]
    written = []
    for events in arrivals:
        _messages(spark, [_message("purchase", who, at, totalAmount=1.0) for who, at in events]).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        query = start_live_sessions(message_file_source(spark, f"{root}/topic", file_glob="*.parquet"), f"{root}/out", f"{root}/_checkpoint",
                                    trigger={"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
        rows = spark.read.schema("customerId string, session_start timestamp_ntz, session_end timestamp_ntz, events long").parquet(f"{root}/out").collect()
        minutes = lambda t: int((t - START).total_seconds() // 60)
        written.append(sorted((r.customerId, minutes(r.session_start), minutes(r.session_end), r.events) for r in rows))
    # Events half an hour apart share a session; an event without a customer does not make any session final.
    first = [("a", 0, 30, 2), ("b", 5, 5, 1)]
    assert written[:4] == [[], [], [], first]
    assert written[4] == [*first[:1], ("a", 61, 61, 1), first[1]]
    assert written[5] == [*written[4], ("b", 120, 120, 1), ("c", 72 * hour + 60, 72 * hour + 60, 1), ("c", 72 * hour + 91, 72 * hour + 91, 1)]

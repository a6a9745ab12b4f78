"""Personal data that only loose patterns find.  All texts, names and numbers are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from storeline.llm import private_data

PHONE, NUMBER, PAGES = "please call 030 1234 5678 today", "sizes 1000 2000-3000 x", "see pages 120-130-1400 there"
MAIL, IBAN, PLAIN = "write to jo.doe (at) example (dot) org", "pay DE12 3456 7890 1234 5678 90 now", "no numbers here"


@pytest.mark.parametrize("times", [1, 10, 2000])
def test_verdicts_do_not_depend_on_the_number_of_texts(spark, times):
    texts = spark.createDataFrame([(t,) for t in (PHONE, NUMBER, PAGES, MAIL, PLAIN)], "text string")
    docs = texts.crossJoin(spark.range(times)).select(F.monotonically_increasing_id().alias("doc_id"), "text")
    rows = private_data.mask_personal_data(docs).groupBy("text").count().collect()
    assert {r.text: r["count"] for r in rows} == dict.fromkeys(
        ["please call <LOCAL_PHONE> today", NUMBER, PAGES, "write to <SPELLED_EMAIL>", PLAIN], times)


@pytest.mark.parametrize("text, kinds", [(PHONE, ["local_phone"]), (NUMBER, []), (PAGES, []), (MAIL, ["spelled_email"]), (PLAIN, []), (None, [])])
def test_a_single_text_is_judged_alike(spark, text, kinds):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [m["kind"] for m in private_data.find_personal_data(docs).first()["added"]] == kinds


def test_rare_phone_numbers_are_found_among_many_numbers():
    numbers = [("local_phone", (1, -1, 0, 0), 5000), ("local_phone", (-1, -1, 0, -1), 3000), ("local_phone", (1, -1, -1, 0), 200)]
    classifier = private_data.estimate_classifier([*numbers, ("local_phone", (1, 1, 0, 0), 5)])
    assert classifier.score("local_phone", (1, 1, 0, 0)) > 0
    assert all(classifier.score(kind, votes) < 0 for kind, votes, _ in numbers)
    # Whatever the mix, a span that most labelers reject stays.
    for few, many in ((1, 1), (1, 5000), (5000, 1)):
        classifier = private_data.estimate_classifier([("local_phone", (1, 1, 0, 0), few), ("local_phone", (1, -1, -1, -1), many)])
        assert classifier.score("local_phone", (1, -1, -1, -1)) < 0 < classifier.score("local_phone", (1, 1, 0, 0))

"""Exact duplicates against grouping in memory.  All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import exact, perfect_hash

TEXTS = ["a b", "ab", " a\nb ", "a b", "A b", None, "", " \t\n", "long " * 4000, "long" * 4000, "é", "é", "é", "\x00", "\U0001f600"]


def expected(rows):
    groups = {}
    for i, text in rows:
        digest = hashlib.sha256(re.sub("[\x20\x09-\x0D]", "", text or "").encode()).digest()
        groups.setdefault(digest, []).append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], digest) for digest, g in groups.items() for _, i in g)


@pytest.mark.parametrize("line", [-1, 0, 7, 100, None])
def test_result_is_the_same_wherever_the_register_ends(spark, line):
    rows = [(i * 3 % 17, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, n int")
    found = exact.exact_duplicates(docs, F.col("doc_id") > F.lit(line))
    assert sorted((r.id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found.collect()) == expected(rows)


def test_many_arrivals_cut_the_shards_finer(spark, monkeypatch):
    monkeypatch.setattr(exact, "SHARD_TEXTS", 20)
    rows = [(i, f"text {i % 150}" + " " * (i % 7)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact.exact_duplicates(docs, F.col("doc_id") >= 60)
    assert sorted((r.id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found.collect()) == expected(rows)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert exact.exact_duplicates(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (2, "b"), (2, "b")], schema)
    found = sorted(exact.exact_duplicates(docs, F.lit(False)).collect(), key=str)
    assert [(r.id, r.keep_id, r.group_size, r.kept) for r in found if r.id != 1] == [(2, 2, 2, True)] * 2 + [(None, None, 2, True)]


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_fills_every_slot_once(n):
    digests = perfect_hash.as_words([hashlib.sha256(str(i).encode()).digest() for i in range(n)])
    taken, slots = perfect_hash.build(digests)
    assert sorted(slots) == list(range(n))
    assert np.array_equal(perfect_hash.find(taken, n, digests), slots)
    strangers = perfect_hash.as_words([hashlib.sha256(f"x{i}".encode()).digest() for i in range(50)])
    assert (perfect_hash.find(taken, n, strangers) < max(n, 1)).all()

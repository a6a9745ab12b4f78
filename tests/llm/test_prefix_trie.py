"""Shared starts of conversations against a dictionary of all starts.  All turns are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest

from storeline.llm import prefix_trie

TALKS = {
    1: [("user", "hello there"), ("assistant", "good day")], 2: [("user", "hello there"), ("assistant", "good day")],
    3: [("user", "hello there"), ("assistant", "good day"), ("user", "bye now then")], 10: [("user", "hello there"), ("assistant", "no")],
    7: [("assistant", "hello there")], 8: [(None, None)], 9: [("", "")], 11: [("user", "a b c")] * 40, 12: [("user", "a b c")] * 39,
}


def expected(talks):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        path = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].split()) if path else 0)
    ends = {p: ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(p)) for p, m in members.items()}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("range_turns, ids_at_once", [(200_000, 10_000), (12, 2), (1, 1)])
def test_matches_a_dictionary_of_starts(spark, monkeypatch, range_turns, ids_at_once):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", ids_at_once)
    rows = [(c, None if i == 0 else i, r, t, "x") for c, turns in TALKS.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, path string")
    found = prefix_trie.prefix_trie(prefix_trie.number_turns(turns))
    assert sorted(map(tuple, found.collect())) == expected(TALKS)


def test_empty_table_and_conversation_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.number_turns(turns)).collect() == []
    silent = spark.createDataFrame([(4, [])], f"conv_id long, path {prefix_trie.PATH}")
    assert [tuple(r) for r in prefix_trie.prefix_trie(silent).collect()] == expected({4: []})

"""Remove passages that occur more than once in a corpus.

A window is a run of words.  Every window picks the word group with the lowest hash
inside it as its anchor, so equal windows have equal anchors wherever they stand.  Only
passages around anchors that occur twice are looked at further; they are dealt out by
anchor, and each shard builds an FM-index over its passages and matches them against it
(:mod:`storeline.llm.fm_index`).
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.fm_index import repeated_windows
from storeline.session import passing_tables, stored

WINDOW = 35
#: Words in an anchor.
ANCHOR = 8
#: Passages of one shard; an anchor with more than these is counted window by window.
SHARD_PASSAGES = 10_000
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(ANCHOR)], dtype="u8")


def anchors(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first and last window start, and the anchor's hash."""
    n = len(words) - ANCHOR + 1
    codes = np.fromiter(map(crc32, words), "u8", len(words)) + np.uint64(1)
    hashes = sum(codes[k:k + n] * _FACTORS[k] for k in range(ANCHOR))
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    inside = np.lib.stride_tricks.sliding_window_view(hashes, window - ANCHOR + 1)
    chosen = inside.argmin(axis=1) + np.arange(len(inside))
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return first, np.r_[first[1:], len(chosen)] - 1, hashes[chosen[first]].view("i8")


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = [(np.zeros(0, "i8"),) * 4]
        for key, text in zip(batch["key"], batch["text"]):
            words = _split(text)
            if len(words) >= WINDOW:
                first, last, anchor = anchors(words)
                out.append((np.full(len(first), key), first, last, anchor))
        yield pd.DataFrame(dict(zip(("key", "first", "last", "anchor"), map(np.concatenate, zip(*out)))))


def _cut_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for key, text, runs in zip(batch["key"], batch["text"], batch["runs"]):
            words = _split(text)
            out += [(key, r["first"], r["last"] + WINDOW, r["anchor"], b" ".join(words[r["first"]:r["last"] + WINDOW])) for r in runs]
        yield pd.DataFrame(out, columns=["key", "start", "end", "anchor", "passage"])


def _match_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of repeated words in the passages of one shard that occur once as a whole."""
    passages = [p.split() for p in rows["passage"]]
    lengths = np.array([len(p) for p in passages])
    ids: dict[bytes, int] = {}
    words = np.array([i for p in passages for i in (*(ids.setdefault(w, len(ids) + 1) for w in p), 0)])
    starts = np.r_[0, np.cumsum(lengths + 1)[:-1]]
    single = rows["n"].to_numpy() == 1
    covered = repeated_windows(words, starts[single], lengths[single], WINDOW)
    edges = np.diff(np.r_[False, covered, False].astype("i1"))
    opens, closes = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(starts, opens, side="right") - 1
    shift = rows["start"].to_numpy()[owner] - starts[owner]
    return pd.DataFrame({"key": rows["key"].to_numpy()[owner], "start": opens + shift, "end": closes + shift})


def _each_window(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for key, start, n, passage in zip(batch["key"], batch["start"], batch["n"], batch["passage"]):
            words = passage.split()
            out += [(key, start + i, n, b" ".join(words[i:i + WINDOW])) for i in range(len(words) - WINDOW + 1)]
        yield pd.DataFrame(out, columns=["key", "start", "n", "passage"])


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``(key, start, end)`` of word ranges covered by repeated windows, for ``(key, text)``.

    Passages that occur twice as a whole are settled by counting.  One copy of each goes
    into the indexes, against which all other passages are matched.
    """
    spark = texts.sparkSession
    with passing_tables(spark) as store:
        with passing_tables(spark) as store_runs:
            runs = store_runs(texts.mapInPandas(_find_anchors, "key long, first long, last long, anchor long"), "anchors")
            again = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
            wanted = runs.join(again, "anchor").groupBy("key").agg(F.collect_set(F.struct("first", "last", "anchor")).alias("runs"))
            passages = texts.join(wanted, "key").mapInPandas(_cut_passages, "key long, start long, end long, anchor long, passage binary")
            passages = store(passages.withColumn("code", F.xxhash64("passage")), "passages")
        different = store(passages.groupBy("anchor", "code").agg(
            F.count("*").alias("n"), F.min("key").alias("key"), F.min("start").alias("start"), F.first("passage").alias("passage")), "different-passages")
        whole = passages.join(different.where("n > 1").select("anchor", "code"), ["anchor", "code"]).select("key", "start", "end")
        # An anchor with more different passages than a shard takes is counted window by window.  There are fewer
        # such anchors than shards, so they are broadcast and the passages need not move to be told apart.
        full = F.broadcast(different.groupBy("anchor").agg(F.count("*").alias("passages"))
                           .where(F.col("passages") > SHARD_PASSAGES).select("anchor"))
        shards = max(1, -(-different.count() // SHARD_PASSAGES))
        shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
        matched = different.join(full, "anchor", "left_anti").groupBy(shard).applyInPandas(_match_shard, "key long, start long, end long")
        windows = different.join(full, "anchor", "left_semi").mapInPandas(_each_window, "key long, start long, n long, passage binary")
        windows = windows.select(F.sha2("passage", 256).alias("window"), "key", "start", "n")
        frequent = windows.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1")
        counted = windows.where("n = 1").join(frequent, "window", "left_semi").select("key", "start", (F.col("start") + WINDOW).alias("end"))
        return stored(whole.unionByName(matched).unionByName(counted), "repeated-ranges")


def _cut_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row, text, ranges in zip(batch["id"], batch["text"], batch["ranges"]):
            words = _split(text)
            edges = np.zeros(len(words) + 1, "i8")
            for r in ranges if ranges is not None else ():
                edges[r["start"]] += 1
                edges[r["end"]] -= 1
            keep = np.cumsum(edges[:-1]) == 0
            kept = words if keep.all() else [w for w, k in zip(words, keep) if k]
            out.append((row, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, n_words, n_removed, kept)`` for every row of ``docs``.

    Every word covered by a window of 35 words that also starts elsewhere in the corpus,
    the same text included, is removed, at all its places.  ``kept`` holds the other words
    joined by one space.  A text of fewer words is kept whole, and NULL has no words.
    Repeated rows repeat each other.  Rows are told apart by a 64-bit hash of id and text.
    """
    key: Column = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(key.alias("key"), F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    ranges = repeated_ranges(texts.select("key", "text"))
    listed = ranges.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    cut = texts.join(listed, "key", "left").select("id", "text", "ranges").mapInPandas(
        _cut_ranges, "id string, n_words long, n_removed long, kept string")
    return cut.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))

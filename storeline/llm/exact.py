"""Exact duplicates against a register of every text seen before.

The register holds one entry per different text: its digest, the best document with it and
how many there were.  Entries are dealt into shards by digest, and a minimal perfect hash
gives each digest of a shard its slot, so a lookup reads one slot and compares all bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.llm import perfect_hash
from storeline.llm.text import SPACES
from storeline.session import stored

#: Different texts in one shard of the register, at about 80 bytes each.
SHARD_TEXTS = 200_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; NULL counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, ""), 256))


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *others: Column) -> DataFrame:
    """``(digest, rank)`` of every document; the lowest rank among equal texts is the best document.

    The longest original text ranks first, then the smallest id; a NULL id is the smallest.
    ``others`` are further columns to keep.
    """
    length = F.char_length(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(text_digest(F.col(text_col)).alias("digest"),
                       F.struct((-length).alias("shorter"), F.col(id_col).alias("id")).alias("rank"), *others)


def _per_text(described: DataFrame) -> DataFrame:
    return described.groupBy("digest").agg(F.min("rank").alias("best"), F.count("*").alias("n"))


def _dealt(entries: DataFrame, shards: int) -> DataFrame:
    return entries.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def _words(table: pa.Table) -> np.ndarray:
    return perfect_hash.as_words(table["digest"].to_pylist())


def _hash_shard(entries: pa.Table) -> pa.Table:
    taken, slots = perfect_hash.build(_words(entries))
    entries = entries.take(pa.array(np.argsort(slots)))
    first = [np.packbits(taken).tobytes()] + [None] * (len(entries) - 1)
    return (entries.append_column("slot", pa.array(np.arange(len(entries)), pa.int64()))
            .append_column("places", pa.array(first, pa.binary())))


def build_register(described: DataFrame) -> DataFrame:
    """Register of the texts in ``described``: ``(digest, best, n, shard, slot, places)``.

    ``places``, at slot 0 of each shard, are the bits of its perfect hash.  Write the
    register as a table to keep it.
    """
    texts = stored(_per_text(described), "register-texts")
    dealt = _dealt(texts, max(1, -(-texts.count() // SHARD_TEXTS)))
    schema = T.StructType([*dealt.schema]).add("slot", "long").add("places", "binary")
    return stored(dealt.groupBy("shard").applyInArrow(_hash_shard, schema), "register")


def _look_up(register: pa.Table, arrived: pa.Table) -> pa.Table:
    """Every slot of a shard and every arrived text without one, with what the other side knows of it."""
    register = register.sort_by("slot")
    known, asked = _words(register), _words(arrived)
    taken = np.unpackbits(np.frombuffer(register["places"][0].as_py() if len(known) else b"", "u1")).astype(bool)
    slots = perfect_hash.find(taken, len(known), asked)
    hit = slots >= 0
    hit[hit] = (known[slots[hit]] == asked[hit]).all(axis=1)
    new = np.flatnonzero(~hit)
    arrival = np.full(len(known), -1)
    arrival[slots[hit]] = np.flatnonzero(hit)
    mine, other = np.r_[np.arange(len(known)), np.full(len(new), -1)], np.r_[arrival, new]
    pick = lambda column, rows: column.combine_chunks().take(pa.array(rows, pa.int64(), mask=rows < 0))
    digest = pa.array([*register["digest"].to_pylist(), *arrived["digest"].take(pa.array(new, pa.int64())).to_pylist()], pa.binary())
    return pa.table({"digest": digest, "best": pick(register["best"], mine), "n": pick(register["n"], mine),
                     "arrived_best": pick(arrived["best"], other), "arrived_n": pick(arrived["n"], other)})


def match_register(register: DataFrame, described: DataFrame) -> DataFrame:
    """``(digest, best, n)`` of all texts, after the documents in ``described`` came to those of the register.

    Copies among the arrivals are counted first, so each text is looked up once.  Texts
    that the register lacks form groups of their own.
    """
    shards = (register.agg(F.max("shard")).first()[0] or 0) + 1
    arrived = stored(_per_text(described), "arrived-texts")
    # Many arrivals cut the shards finer; the register's slots are read once for each part.
    parts = max(1, -(-arrived.count() // (shards * SHARD_TEXTS)))
    part = F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(parts)).cast("int")
    register = register.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    arrived = _dealt(arrived, shards).withColumn("part", part)
    rank = described.schema["rank"].dataType
    schema = (T.StructType().add("digest", "binary").add("best", rank).add("n", "long")
              .add("arrived_best", rank).add("arrived_n", "long"))
    both = register.groupBy("shard", "part").cogroup(arrived.groupBy("shard", "part")).applyInArrow(_look_up, schema)
    if parts > 1:
        both = both.groupBy("digest").agg(*[F.max(c).alias(c) for c in both.columns[1:]])
    return both.select("digest", F.least("best", "arrived_best").alias("best"),
                       (F.coalesce("n", F.lit(0)) + F.coalesce("arrived_n", F.lit(0))).alias("n"))


def exact_duplicates(docs: DataFrame, arrived: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, keep_id, group_size, kept, digest)`` for every row of ``docs``.

    Texts are equal if they differ in white space only; NULL equals an empty text.  Of
    equal texts the longest original stays, then the smallest id.  ``arrived`` tells the
    new documents from those that were there before (NULL: before): the latter make up the
    register, the former are looked up in it.  The result is the same wherever the line is
    drawn.  Repeated rows have the same verdict.
    """
    described = stored(describe(docs, id_col, text_col, F.coalesce(arrived, F.lit(False)).alias("arrived")), "described")
    register = build_register(described.where("not arrived"))
    groups = stored(match_register(register, described.where("arrived")), "text-groups")
    # Both sides are stored tables, so that a text on very many documents is split among tasks.
    found = described.join(groups, "digest")
    return found.select(F.col("rank.id").alias("id"), F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
                        F.col("rank.id").eqNullSafe(F.col("best.id")).alias("kept"), "digest")

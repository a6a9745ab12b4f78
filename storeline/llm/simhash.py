"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint takes the majority bit of all shingle hashes.  Two fingerprints that
differ in at most three bits agree, but for one bit, on one of their 32-bit halves.
For each half the codewords of a Hamming code serve as anchors: every 31-bit word
lies within one bit of exactly one codeword (the covering radius), so of two halves
one bit apart, either lies within two bits of the other's nearest codeword.  Each
fingerprint is therefore filed once under its nearest anchor and looked up under
every anchor within two bits, and only fingerprints that meet at an anchor are
compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.components import connected_components
from storeline.session import stored

#: The bits of each byte value, lowest first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
#: Which of 31 bits, numbered from 1, enter each of the five parity checks of the Hamming code.
PARITY_MASKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)]


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", len(shingles))
    lanes = hashes.view("u1").reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, b], minlength=256) @ BYTE_BITS for b in range(8)])
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash over the text's word shingles, repeats included, A-Z lower-cased."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, shingle_words)).astype("int64")

    return fingerprints(text)


def _anchors(half: Column) -> tuple[Column, Column]:
    """The nearest anchor of a 32-bit half, and all anchors within two bits."""
    off = sum(((F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << j) for j, m in enumerate(PARITY_MASKS)), F.lit(0))
    bit = lambda p: F.call_function("shiftleft", F.lit(1).cast("long"), p - 1)
    nearest = F.when(off == 0, half).otherwise(half.bitwiseXOR(bit(off)))
    # Flipping bits p and p^off of a word that is off by bit number `off` gives the codewords two bits away.
    pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda p: p < p.bitwiseXOR(off))
    further = F.transform(pairs, lambda p: half.bitwiseXOR(bit(p)).bitwiseXOR(bit(p.bitwiseXOR(off))))
    # The 32nd bit stands outside the code and is part of the anchor.
    return nearest, F.concat(F.array(nearest, nearest.bitwiseXOR(F.lit(1 << 31))), further)


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one row per distinct value in its column ``fingerprint``.  Both
    sides are merged: a fingerprint has up to 34 anchors to look up, which Spark's size
    estimate leaves out, so that it would gather them all on the driver to broadcast them.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves find fingerprints up to three bits apart")
    f = F.col("fingerprint")
    filed, sought = [], []
    for k, half in enumerate((f.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f, 32))):
        nearest, near = _anchors(F.col("half"))
        part = fingerprints.select(f, half.alias("half"))
        filed.append(part.select(F.lit(k).alias("part"), nearest.alias("anchor"), f.alias("a")))
        sought.append(part.select(F.lit(k).alias("part"), F.explode(near).alias("anchor"), f.alias("b")))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    x, y = filed[0].unionByName(filed[1]), sought[0].unionByName(sought[1])
    return x.join(y.hint("merge"), (x.part == y.part) & (x.anchor == y.anchor) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Return ``(id, fingerprint, component_id, leader)`` for every row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable through links,
    the document itself included, and ``leader`` the smallest fingerprint among them.  Texts that are NULL or hold no word share the
    fingerprint zero and are linked like any others.  Repeated rows stay repeated.
    Rows with a NULL id take part in linking; a component without any id gets NULL.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words)
                                .alias("fingerprint")), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(classes, max_distance), "a", "b")
    classes = (classes.join(roots, classes.fingerprint == roots.node, "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "root").select("fingerprint", "component_id", F.col("root").alias("leader"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id", "leader")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep, of every group of near-duplicates, the document with the smallest id.

    Rows that repeat the kept document's id are copies of it and go too.  Rows with
    a NULL id cannot be told from one another: of them, one stays for each group
    that has no id at all.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    named = groups.where("id = component_id").select("id").distinct()
    kept = docs.join(named, docs[id_col] == named["id"], "left_semi").dropDuplicates([id_col])
    nameless = groups.where("component_id IS NULL AND fingerprint = leader").select("fingerprint").distinct()
    rest = docs.where(docs[id_col].isNull()).withColumn("_fingerprint", fingerprint(docs[text_col], shingle_words))
    rest = rest.join(nameless, rest["_fingerprint"] == nameless["fingerprint"], "left_semi")
    return kept.unionByName(rest.dropDuplicates(["_fingerprint"]).drop("_fingerprint"))

"""Near-duplicate vectors by their nearest pivots.

A few hundred reference vectors serve as pivots.  Each vector is described by the
ordered list of its nearest ones; close vectors share most of them.  An inverted index
lists vectors under every combination of three of their pivots, so vectors that share
three pivots or more meet in a list, and only there their cosine is computed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators.components import connected_components
from storeline.session import stored

PIVOTS = 512
NEAREST = 8
SHARED = 3
#: Rows from which the pivots are chosen, and how alike two pivots may be.
PIVOT_SAMPLE, PIVOT_COSINE = 4096, 0.8
#: Vectors of one list that are compared in one piece, and rows handed to a task at a time.
BLOCK_ROWS, BIN_ROWS = 1024, 20_000
TRIPLES = np.array(list(combinations(range(NEAREST), SHARED)))


def unit_rows(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Rows of length one in double precision, filled up or cut to ``width``."""
    width = width or len(vectors.iloc[0])
    rows = np.array([np.pad(v[:width], (0, max(0, width - len(v)))) for v in vectors], dtype="f8")
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to ``PIVOTS`` vectors that are not alike, from a fixed sample of ``(row, vector)``."""
    sample = vectors.orderBy(F.xxhash64("vector"), "row").limit(PIVOT_SAMPLE).select("vector").toPandas()
    if sample.empty:
        return np.zeros((0, 1))
    rows, chosen = unit_rows(sample["vector"]), []
    for i, row in enumerate(rows):
        if len(chosen) < PIVOTS and (not chosen or (rows[chosen] @ row).max() < PIVOT_COSINE):
            chosen.append(i)
    return rows[chosen]


def _compare(near: np.ndarray, unit: np.ndarray, side: np.ndarray, top: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector within one list, and a vector it is connected with there.

    ``side`` is 0 for vectors compared with all others of the block, and 1 and 2 for
    those compared only with the other side.  A pair that shares more than three pivots
    is found in one list only: that of the three lowest.
    """
    close = unit @ unit.T >= least
    np.fill_diagonal(close, False)
    if side.any():
        close &= side[:, None] != side[None, :]
    pivots = np.unique(near[near <= top])
    has = (near[:, :, None] == pivots).any(axis=1).astype("f4")
    close &= has @ has.T == SHARED
    a, b = np.nonzero(close)
    links = close.sum(axis=1)
    lowest = np.arange(len(near))
    while len(a):
        new = lowest.copy()
        np.minimum.at(new, a, lowest[b])
        if (new == lowest).all():
            break
        lowest = new
    return links, lowest


def link_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """For ``(row, vector)`` return the links found per row, and connected pairs of rows."""
    pivots = choose_pivots(vectors)

    @F.pandas_udf("array<int>")
    def nearest(batch: pd.Series) -> pd.Series:
        likeness = unit_rows(batch, pivots.shape[1]) @ pivots.T
        return pd.Series(list(np.argsort(-likeness, axis=1, kind="stable")[:, :NEAREST].astype("i4")))

    @F.pandas_udf("array<long>")
    def list_keys(batch: pd.Series) -> pd.Series:
        near = np.sort(np.stack(batch.to_numpy()), axis=1).astype("i8")
        return pd.Series(list(near[:, TRIPLES] @ np.array([PIVOTS * PIVOTS, PIVOTS, 1])))

    if len(pivots) < NEAREST:  # so few different vectors that one list holds them all
        near, keys = F.array(*map(F.lit, range(SHARED))), F.array(F.lit(PIVOTS + 2).cast("long"))
    else:
        near, keys = nearest("vector"), list_keys("near")
    described = stored(vectors.withColumn("near", near), "pivots")
    listed = stored(described.select("row", F.size("vector").alias("width"), F.explode(keys).alias("key")), "pivot-lists")
    sizes = listed.groupBy("width", "key").agg(F.count("*").alias("n")).where("n > 1")
    # A long list is cut into blocks, and each pair of blocks is compared on its own.
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("row"), blocks).cast("int")
    placed = (listed.join(sizes, ["width", "key"]).select("row", "width", "key", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
              .select("row", "width", "key", F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi"),
                      F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1).otherwise(2).alias("side")))
    placed = stored(placed, "pivot-blocks")
    bins = max(1, -(-placed.count() // BIN_ROWS))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        block = ["width", "key", "lo", "hi"]
        rows = rows.sort_values([*block, "row"])
        unit, near = unit_rows(rows["vector"], int(rows["width"].max())), np.stack(rows["near"].to_numpy())
        ids, side, keys = (rows[c].to_numpy() for c in ("row", "side", "key"))
        links, lowest = np.zeros(len(rows), "i8"), ids.copy()
        starts = np.flatnonzero((rows[block] != rows[block].shift()).any(axis=1))
        for i, j in zip(starts, [*starts[1:], len(rows)]):
            if j - i > 1:
                links[i:j], first = _compare(near[i:j], unit[i:j], side[i:j], keys[i] % PIVOTS, least_cosine)
                lowest[i:j] = ids[i:j][first]
        found = pd.DataFrame({"row": ids, "links": links, "with": lowest})
        return found[links > 0]

    where = F.pmod(F.xxhash64("width", "key", "lo", "hi"), F.lit(bins))
    found = stored(placed.join(described, "row").groupBy(where.alias("bin")).applyInPandas(
        compare, "row long, links long, with long"), "vector-links")
    return found.groupBy("row").agg(F.sum("links").alias("n_links")), found.select("row", "with").distinct()


def near_duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95) -> DataFrame:
    """Return ``(id, n_links, component_id, kept)`` for every row of ``embeddings``.

    Rows link at a cosine of at least ``least_cosine``; ``component_id`` is the smallest
    id reachable by links, and the row that bears it is kept.  Vectors that are NULL,
    empty or zero, or hold a NULL or non-finite component, link with nothing, and so do
    vectors of different length.  Repeated rows link with each other.
    """
    x = F.col("vector")
    rows = stored(embeddings.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                    F.col(vector_col).cast("array<double>").alias("vector")), "vectors")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = rows.where(finite & F.exists(x, lambda v: v != 0)).select("row", "vector")
    links, pairs = link_vectors(sound, least_cosine)
    groups = connected_components(pairs, "row", "with").withColumnRenamed("node", "row")
    named = (rows.select("row", "id").join(groups, "row", "left").join(links, "row", "left")
             .select("row", "id", F.coalesce("component", "row").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component").select("id", "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))

"""Mix a corpus so that each source contributes its target number of words.

A source with target ``t`` and ``s`` words takes each document ``t / s`` times on
average: the whole part of that rate for certain, the rest as a chance.  The cube
method settles the chances: three undecided documents at a time move along the one
direction that changes neither their expected number nor their expected words,
until one of them is decided.  Hash buckets of a source are settled side by side,
and each passes at most two undecided documents to the next round, until a single
small group per source is left to be rounded.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.text import WORD
from storeline.session import stored

#: Documents settled together in one bucket.
BUCKET_ROWS = 8192
#: Undecided documents of each source that are rounded at the end, besides the last two of the flight.
LANDING_ROWS = 24
MAX_REPEATS = 3
EPS = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Return ``(source, rank, documents, source_size, target)``, one row per source.

    Sources in code-point order, NULL last, weigh the repeating ``weights`` and share
    the words of all sources by weight.  No target exceeds ``max_repeats`` times its
    source's words; what is cut off is shared among the other sources by weight.  The
    windows here order sources, not documents.
    """
    by_source = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    w = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("rank") % len(weights) + 1)
    s = by_source.withColumn("rank", rank - 1).withColumn("w", w).withColumn("most", F.col("source_size") * float(max_repeats))
    # Sources that reach their limit first come first; what is left is shared by those after them.
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    onward = Window.orderBy(F.col("most") / F.col("w"), "rank").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = Window.orderBy(F.col("most") / F.col("w"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    s = s.withColumn("level", left / F.sum("w").over(onward))
    s = s.withColumn("open_level", F.when(F.col("level") * F.col("w") < F.col("most"), F.col("level")))
    level = F.first("open_level", ignorenulls=True).over(
        Window.orderBy(F.col("most") / F.col("w"), "rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("most"), F.coalesce(level * F.col("w"), F.col("most")))
    return s.select("source", "rank", "documents", "source_size", target.alias("target"))


def _move(chance: list[float], size: list[int], three: list[int], rng: random.Random) -> None:
    """Shift the chances of three documents until one is 0 or 1, keeping their sum and expected words."""
    a, b, c = three
    u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
    if not any(u):
        u = (1, -1, 0)
    ahead = min(((1 - chance[i]) / d if d > 0 else -chance[i] / d) for i, d in zip(three, u) if d)
    back = min((chance[i] / d if d > 0 else (chance[i] - 1) / d) for i, d in zip(three, u) if d)
    step = ahead if rng.random() * (ahead + back) < back else -back
    for i, d in zip(three, u):
        chance[i] += step * d
        if chance[i] < EPS or chance[i] > 1 - EPS:
            chance[i] = float(round(chance[i]))


def settle(size: list[int], chance: list[float], last: bool, seed: int) -> list[float]:
    """Decide documents (0 or 1) until two are open; with ``last``, decide all.

    The last ones are rounded from the largest to the smallest, each making up for
    the words that the ones before it have brought too many or too few.
    """
    chance, rng = list(chance), random.Random(seed)
    flight = max(0, len(size) - LANDING_ROWS) if last else len(size)
    undecided: list[int] = []
    for i in range(flight):
        undecided.append(i)
        if len(undecided) == 3:
            _move(chance, size, undecided, rng)
            undecided = [j for j in undecided if 0 < chance[j] < 1]
    if last:
        missing = 0.0
        for i in sorted([*undecided, *range(flight, len(size))], key=lambda i: -size[i]):
            missing += chance[i] * size[i]
            chance[i] = float(missing >= size[i] / 2 if size[i] else chance[i] >= 0.5)
            missing -= chance[i] * size[i]
    return chance


def mix_to_weights(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Return ``(id, source, size, source_size, target, copies)`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document, 0 to 3 times.  A NULL text
    has no words; NULL is a source of its own.  A source without words has target 0
    and gives nothing.  The same rows give the same mix.
    """
    # Ids pass through pandas as text, which keeps NULL and large numbers as they are.
    sizes = stored(docs.select(F.col(id_col).cast("string").alias("id"), F.col(source_col).alias("source"),
                               F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights), "targets")
    rate = F.coalesce(F.expr("target / nullif(source_size, 0)"), F.lit(0.0))
    units = (sizes.join(targets, sizes.source.eqNullSafe(targets.source))
             .select("id", sizes.source, "size", "source_size", "target", "rank", "documents", rate.alias("rate")))
    units = units.select("*", F.floor("rate").cast("int").alias("copies")).withColumn("chance", F.col("rate") - F.col("copies"))

    def decide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "id", "size"], kind="stable")
        last = bool(rows["documents"].iloc[0] <= BUCKET_ROWS)
        return rows.assign(chance=settle(rows["size"].tolist(), rows["chance"].tolist(), last, seed))

    decided = [units.where("chance = 0")]
    open_units = units.where("chance > 0").withColumn("order", F.xxhash64("id", F.lit(seed)))
    most = targets.agg(F.max("documents")).first()[0] or 0
    while most:
        buckets = F.ceil(F.col("documents") / BUCKET_ROWS)
        bucket = F.pmod(F.col("order"), buckets).alias("bucket")
        now = stored(open_units.groupBy("rank", bucket).applyInPandas(decide, open_units.schema), "mix")
        decided.append(now.where("chance IN (0, 1)").drop("order"))
        open_units = now.where("chance NOT IN (0, 1)").withColumn("documents", 2 * buckets)
        most = 2 * -(-most // BUCKET_ROWS) if most > BUCKET_ROWS else 0
    parts = [d.select(F.col("id").cast(docs.schema[id_col].dataType).alias("id"), "source", "size", "source_size", "target", (F.col("copies") + F.col("chance")).cast("int").alias("copies"))
             for d in decided]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it.

    Rows that share an id and a source, also a NULL one, share the average of their copies.
    """
    taken = mix_to_weights(docs, id_col, text_col, source_col, weights, seed)
    taken = taken.groupBy("id", "source").agg(F.round(F.avg("copies")).cast("int").alias("copies")).where("copies > 0")
    match = docs[id_col].eqNullSafe(taken["id"]) & docs[source_col].eqNullSafe(taken["source"])
    repeated = F.explode(F.sequence(F.lit(1), taken["copies"]))
    return docs.join(taken, match).select(*(docs[c] for c in docs.columns), repeated.alias("_copy")).drop("_copy")

"""Ranked search: the documents that best match each of a set of texts by their terms.

Queries are taken in blocks whose vocabulary fits in every task.  One pass counts the terms
of all documents; from its totals each pair of term and document gets an impact.  Every task
then builds trees over ranges of its documents (:mod:`storeline.llm.impact_tree`) and sends
on its best documents for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.impact_tree import ImpactTree
from storeline.session import stored

#: Characters of query text in one block.
BLOCK_CHARACTERS = 4_000_000
#: Limits of one tree: documents, and pairs of term and document.
TREE_DOCUMENTS, TREE_PAIRS = 1 << 14, 1_000_000
# A term is a run of ASCII letters and digits and of any other characters from U+0080 on.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8, in order, with A to Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


def _count_terms(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its number of terms, and which of the numbered terms it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"].cast(pa.binary()):
                all_terms = terms(text.as_py())
                held = Counter(map(numbers.get, all_terms))
                held.pop(None, None)
                lengths.append(len(all_terms))
                found.append(list(held.keys()))
                times.append(list(held.values()))
            yield pa.record_batch({"id": batch["id"], "length": pa.array(lengths, pa.int64()),
                                   "terms": pa.array(found, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int64()))})
    return count


def _trees(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, total: int) -> Iterator[tuple[np.ndarray, ImpactTree]]:
    """Ids and tree of each range of documents."""
    waiting: list[pa.RecordBatch] = []

    def tree() -> tuple[np.ndarray, ImpactTree]:
        rows = pa.Table.from_batches(waiting)
        held = np.concatenate([c.value_lengths().to_numpy() for c in rows["terms"].chunks])
        owner, term = np.repeat(np.arange(len(rows)), held), rows["terms"].combine_chunks().flatten().to_numpy()
        times = rows["times"].combine_chunks().flatten().to_numpy()
        relative = 75 + 25 * rows["length"].to_numpy() * documents // total
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * relative[owner]))
        some = impact > 0
        return rows["id"].to_numpy(), ImpactTree(term[some], owner[some], impact[some], len(weights), len(rows))

    pairs = 0
    for batch in batches:
        for start in range(0, len(batch), 1024):
            waiting.append(batch.slice(start, 1024))
            pairs += len(waiting[-1]["terms"].flatten())
            if pairs >= TREE_PAIRS or sum(map(len, waiting)) >= TREE_DOCUMENTS:
                yield tree()
                waiting.clear()
                pairs = 0
    if waiting:
        yield tree()


def _search_trees(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, total: int,
                  k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(queries)
        for ids, tree in _trees(batches, weights, documents, total):
            for number, (wanted, times) in enumerate(queries):
                old_ids, old_scores = best[number]
                found, scores = tree.search(wanted, times, k, int(old_scores[-1]) if len(old_scores) == k else 0)
                all_ids, all_scores = np.r_[old_ids, ids[found]], np.r_[old_scores, scores]
                order = np.lexsort((all_ids, -all_scores))[:k]
                best[number] = all_ids[order], all_scores[order]
        for number, (found, scores) in enumerate(best):
            if len(found):
                yield pa.record_batch({"query": pa.array([number] * len(found), pa.int32()), "id": found, "score": scores})
    return search


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``(query, id, score, rank)`` for the texts of one block, numbered from 0."""
    asked = [Counter(terms((text or "").encode())) for text in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    counted = stored(docs.mapInArrow(_count_terms(numbers), "id long, length long, terms array<int>, times array<long>"), "term-counts")
    documents, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(numbers), "i8")
    # At most one row for each term of the block.
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    queries = [(np.array([numbers[t] for t in held], "i8"), np.array(list(held.values()), "i8")) for held in asked]
    found = counted.where("id is not null and size(terms) > 0").mapInArrow(
        _search_trees(queries, weights, documents, total, k), "query int, id long, score long")
    ranking = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return ``(item_id, rank, id, score)``: the ``k`` best documents for each row of ``items``.

    A term counts more the fewer documents hold it, the more often it occurs and the
    shorter the document is.  Scores are whole numbers, so ties are exact; they go to the
    smaller id.  Ids of documents are whole numbers; a document without one counts in the
    statistics but is never listed.  NULL and empty texts have no terms and match nothing.
    Repeated rows of either table are separate documents or queries.
    """
    items = stored(items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")), "queries")
    characters = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-characters // BLOCK_CHARACTERS)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            names = items.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                                       f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
            results.append(_search_block(docs, [r["text"] for r in rows], k).join(names, "query"))
    if not results:
        return docs.join(items.limit(0), F.lit(False)).select("item_id", F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, results).select("item_id", "rank", "id", "score")

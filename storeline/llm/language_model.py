"""Score texts by two language models trained on the same corpus.

The base model counts words.  The other one is a byte-level context tree
(:mod:`storeline.llm.context_tree`).  Word and byte counts cover every training text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storeline.llm import context_tree
from storeline.session import passing_tables, stored

#: Stores a table under a name and reads it back.
Store = Callable[[DataFrame, str], DataFrame]

#: So many of the most frequent words are looked up in memory; all others are joined.
COMMON_WORDS = 200_000
#: Characters of text that are scored together, with one table of their windows.
CHUNK = 1 << 24
#: Distinct windows in one group of the context tree.
GROUP_WINDOWS = 100_000
#: Parts by which the windows of a chunk are counted and scored.
SLICES = 64
#: Chunks whose windows are counted and scored together, slice by slice.
BUNDLE = 256
#: Distinct words counted in memory before they are passed on.
WORDS_AT_ONCE = 300_000


def _lowered(texts: pd.Series) -> Iterator[bytes]:
    """UTF-8 texts with A-Z lower-cased; bytes know no other letters."""
    return ((t or "").encode().lower() for t in texts)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the single column ``text``; words are UTF-8 bytes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = Counter()
        for batch in batches:
            n.update(chain.from_iterable(t.split() for t in _lowered(batch["text"])))
            if len(n) > WORDS_AT_ONCE:
                yield pd.DataFrame({"word": list(n), "n": list(n.values())})
                n.clear()
        yield pd.DataFrame({"word": list(n), "n": list(n.values())})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def in_chunks(rows: DataFrame) -> DataFrame:
    """Number runs of rows whose column ``text`` has about ``CHUNK`` characters together, as ``chunk``."""
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = size + batch["text"].str.len().fillna(0).to_numpy("i8").cumsum()
            yield batch.assign(chunk=chunk + ends // CHUNK)
            if len(ends):
                chunk, size = chunk + int(ends[-1]) // CHUNK, int(ends[-1]) % CHUNK

    return rows.mapInPandas(number, StructType([*rows.schema, StructField("chunk", LongType())]))


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all highest bytes together and so on."""
    return zlib.compress(np.ascontiguousarray(values).view("u1").reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(packed: Iterable[bytes], kind: str) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    planes = [np.frombuffer(zlib.decompress(p), "u1").reshape(np.dtype(kind).itemsize, -1) for p in packed]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(kind).ravel()


def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of ``n`` for each."""
    distinct, at = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(at, n, len(distinct)).astype("i8")


def count_windows(texts: DataFrame) -> DataFrame:
    """``(chunk, slice, codes, n)``: the byte windows of each chunk and how often training has them.

    A chunk's windows come packed, in ``SLICES`` rows by their hash.  Windows that only
    held-out texts have count 0 times.  Large chunks may come in parts.
    """
    def counted(chunk: int, parts: list[pd.DataFrame]) -> pd.DataFrame:
        found = []
        for part in parts:
            for held_out, own in part.groupby("held_out"):
                found += [(codes, n * (not held_out)) for codes, n in context_tree.count_windows(_lowered(own["text"]))]
        codes, n = _summed(*map(np.concatenate, zip(*found)))
        slices = (codes.view("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(SLICES)
        order = np.argsort(slices.astype("u1"), kind="stable")
        ends = np.cumsum(np.bincount(slices.astype("i8"), minlength=SLICES))[:-1]
        return pd.DataFrame({"chunk": chunk, "slice": range(SLICES), "codes": [*map(_packed, np.split(codes[order], ends))],
                             "n": [*map(_packed, np.split(n[order], ends))]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, parts = None, []
        for batch in batches:
            for number, part in batch.groupby("chunk"):
                if number != chunk and parts:
                    yield counted(chunk, parts)
                    parts = []
                chunk = number
                parts.append(part)
        if parts:
            yield counted(chunk, parts)

    return texts.select("chunk", "held_out", "text").mapInPandas(count, "chunk long, slice int, codes binary, n binary")


def score_windows(texts: DataFrame, store: Store) -> DataFrame:
    """``(chunk, codes, scores)``: the windows of each chunk with their log10 probabilities, both packed.

    Only distinct windows of ``BUNDLE`` chunks at a time are handled as rows, so what is
    shuffled stays small beside the texts.
    """
    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        codes, n = _summed(_unpacked(parts["codes"], "i8"), _unpacked(parts["n"], "i8"))
        return pd.DataFrame({"slice": key[0], "bundle": key[1], "code": codes, "n": n})

    def hand_back(parts: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("code")
        codes, scores = table["code"].to_numpy(), table["score"].to_numpy("f4")
        return pd.DataFrame({"chunk": parts["chunk"], "codes": parts["codes"],
                             "scores": [_packed(scores[np.searchsorted(codes, _unpacked([p], "i8"))]) for p in parts["codes"]]})

    parts = store(count_windows(texts), "byte-windows")
    bundles = -(-parts.where("slice = 0").count() // BUNDLE) or 1
    parts = parts.withColumn("bundle", F.pmod(F.xxhash64("chunk"), F.lit(bundles)))
    windows = store(parts.groupBy("slice", "bundle").applyInPandas(merge, "slice int, bundle long, code long, n long"), "bundled-windows")
    tables = windows.drop("n").join(window_scores(windows, store), "code")
    return (parts.drop("n").groupBy("slice", "bundle").cogroup(tables.groupBy("slice", "bundle"))
            .applyInPandas(hand_back, "chunk long, codes binary, scores binary"))


def window_scores(windows: DataFrame, store: Store) -> DataFrame:
    """``(code, score)``: the context tree's log10 probability of each window's last byte after the others.

    ``windows`` has columns ``code`` and ``n``.  Groups of contexts with the same last bytes
    are mixed in Spark; only the top of the tree, at most one row for each pair of
    bytes, reaches the driver.
    """
    deep, top = range(context_tree.TOP + 1, context_tree.DEPTH + 1), range(context_tree.TOP + 1)

    def mix_group(rows: pd.DataFrame) -> pd.DataFrame:
        codes = rows["code"].to_numpy()
        mixed, up = context_tree.mix(codes, rows["n"].to_numpy("f8"), deep)
        chances = context_tree.of_own_bits(codes, mixed[:, :, 0] + mixed[:, :, 1] * mixed[:, :, 2])
        return pd.DataFrame({"code": np.r_[codes, up.choices].astype("i8"), "chances": [*chances.astype("f4"), *[None] * len(up.choices)],
                             "sums": [*[None] * len(codes), *np.stack(up[1:], axis=1)]})

    distinct = store(windows.groupBy("code").agg(F.sum("n").alias("n")), "distinct-windows")
    groups = max(1, -(-distinct.count() // GROUP_WINDOWS))
    last_bytes = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * deep[0]) - 1))
    mixed = store(distinct.groupBy(F.pmod(F.xxhash64(last_bytes), F.lit(groups)).alias("group"))
                   .applyInPandas(mix_group, "code long, chances array<float>, sums array<double>"), "context-tree")
    sums = mixed.where("sums IS NOT NULL").groupBy("code").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(3)]).orderBy("code").toPandas()
    short = F.col("code").bitwiseAND(F.lit((1 << 8 * deep[0]) - 1)).alias("code")
    counts = distinct.groupBy(short).agg(F.sum("n").alias("n")).orderBy("code").toPandas()
    known = counts["code"].to_numpy("i8")
    at_top, _ = context_tree.mix(known, counts["n"].to_numpy("f8"), top, context_tree.Sums(sums["code"].to_numpy("i8"), *(sums[f"s{k}"].to_numpy("f8") for k in range(3))))
    shared = windows.sparkSession.sparkContext.broadcast((known, at_top))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, at_top = shared.value
        for batch in batches:
            codes = batch["code"].to_numpy()
            if len(codes):
                at = np.searchsorted(known, codes & ((1 << 8 * deep[0]) - 1))
                chances = context_tree.of_own_bits(codes, np.stack(batch["chances"]).astype("f8"))
                yield pd.DataFrame({"code": codes, "score": context_tree.log_chances(codes, at_top[at], chances)})

    return mixed.where("chances IS NOT NULL").select("code", "chances").mapInPandas(score, "code long, score double")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` by models trained on the rows that are not ``held_out``.

    Returns ``(id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte)``.  Tokens are the words and one end per text.  ``base_score`` sums
    ``log10((c + 1) / (N + V + 1))`` over the tokens, with the token's count ``c`` in
    training, all ``N`` tokens and ``V`` distinct ones.  ``score`` is the context tree's
    log10 probability of the text and its end, ``bits_per_byte`` its code length.  A NULL
    text is empty, and a row whose ``held_out`` is NULL counts as training.  Without any
    training text, every byte has the same probability.
    """
    # Ids pass through pandas as text, which keeps NULL and large numbers as they are.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    with passing_tables(docs.sparkSession) as store:
        texts = store(in_chunks(rows), "texts")
        training = texts.where(~F.col("held_out")).select("text")
        counts = stored(count_words(training), "word-counts")
        ends = training.count()
        words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        train_tokens, floor = words + ends, float(np.log10(words + ends + distinct + (ends > 0) + 1))
        common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
        spark = docs.sparkSession
        known = spark.sparkContext.broadcast(dict(zip(map(bytes, common["word"]), np.log10(common["n"].to_numpy("f8") + 1).tolist())))
        end_score = float(np.log10(ends + 1))

        def score(batch: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
            look_up, out = known.value.get, []
            codes, first = np.unique(_unpacked(table["codes"], "i8"), return_index=True)
            places, logs = pd.Index(codes), _unpacked(table["scores"], "f4")[first].astype("f8")
            for text in _lowered(batch["text"]):
                tokens = text.split()
                scores = list(map(look_up, tokens))
                found = list(filter(None, scores))
                rare = Counter(w for w, s in zip(tokens, scores) if s is None)
                by_bytes = sum(float(logs[places.get_indexer(w)].sum()) for w in context_tree.text_windows(text))
                out.append((len(tokens) + 1, len(found) + (ends > 0), sum(found) + end_score, by_bytes, len(text), list(rare.items())))
            scored = pd.DataFrame(out, columns=["n_tokens", "n_found", "found", "score", "size", "rare"])
            return pd.concat([batch[["id", "held_out"]].reset_index(drop=True), scored], axis=1)

        scored = stored(texts.groupBy("chunk").cogroup(score_windows(texts, store).groupBy("chunk")).applyInPandas(
            score, "id string, held_out boolean, n_tokens long, n_found long, found double, score double, size long, "
            "rare array<struct<word:binary,times:long>>").withColumn("row", F.monotonically_increasing_id()), "scores")
    # Words that training has not seen add nothing to the sum, so only matches count.
    rest = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times").join(counts, "word")
            .groupBy("row").agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    plus = lambda c, more: F.col(c) + F.coalesce(F.col(more), F.lit(0))
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias("id"), "held_out", "n_tokens", plus("n_found", "times").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (plus("found", "more") - F.col("n_tokens") * floor).alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / (F.col("size") + 1)).alias("bits_per_byte"))

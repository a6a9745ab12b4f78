"""Named corpus queries, each ``(spark, folder of input tables) -> DataFrame``.

They run the operators of this package over whole tables and return per-row results
or digests of them that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import embeddings, exact, language_model, lexical, mixing, pieces, private_data, quality, repeats, simhash, url_rules
from storeline.session import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mixing.mix_to_weights(_table(spark, folder, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text measures and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    measured = stored(docs.select("doc_id", "lang", "source", quality.measures(docs.text).alias("measures")), "measures")
    return quality.judge(measured).select("doc_id", *[f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece tokens of each document, with digests of its ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, piece_model_path(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by given rules or by token combinations of badly labelled pages.

    The number in a page's URL names the document that its label belongs to.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    doc_id = F.regexp_extract(url_rules.url_path(pages.url), r"/([0-9]{1,18})(?:[./]|$)", 1).try_cast("long")
    bad = (labels.quality == 0) | (labels.toxic == 1)
    labelled = pages.select("url", doc_id.alias("doc")).join(labels, F.col("doc") == labels.doc_id).select("url", bad.alias("bad"))
    return url_rules.judge_urls(pages.select("page_id", "url"), labelled).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near-duplicates, its group and whether it stands for the group."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document: counts and a digest of the strict patterns' spans, and all spans."""
    found = private_data.find_personal_data(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("strict", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *map(count, private_data.KINDS), F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.concat("strict", "added")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a word model and a context tree, trained on six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(_table(spark, folder, "documents"), held_out).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to repeated passages, with a digest of the other words."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of all equal texts, white space aside.

    The older half of the ids makes up the register in which the younger half is looked up.
    """
    docs = _table(spark, folder, "documents")
    middle = docs.agg(F.avg("doc_id")).first()[0]
    found = exact.exact_duplicates(docs, F.col("doc_id") > F.lit(middle))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match each benchmark item by their terms."""
    found = lexical.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")

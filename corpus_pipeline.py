"""From raw documents to tokens in five stages.

Each stage takes the documents that the one before kept.  ``STAGES`` lists them in order
for callers that write and check the intermediate tables themselves; :func:`run` applies
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import mixing, pieces, private_data, quality, simhash
from storeline.llm.queries import piece_model_path
from storeline.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = private_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that each source has its target share of words; some are taken two or three times."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their number and the bytes of the text that each stands for."""
    encoded = pieces.encode_pieces(docs, piece_model_path())
    return encoded.select("doc_id", "lang", "source", "ids", "starts", "ends", F.size("ids").alias("n_tokens"))


STAGES = [("quality rules", keep_good), ("near-duplicates", drop_copies), ("personal data", mask_private),
          ("source mix", mix_sources), ("tokens", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

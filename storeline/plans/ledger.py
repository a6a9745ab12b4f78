"""The sales ledger: one trusted row per transaction, kept current drop by drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.functions.parsing import drop_name
from storeline.operators.quality import split_transactions
from storeline.operators.replaceable import ReplaceableTable
from storeline.operators.star import sale_lines, tag_batches
from storeline.schemas import LEDGER_SCHEMA
from storeline.session import stored

def ledger_table(spark: SparkSession, path: str) -> ReplaceableTable:
    """The ledger below ``path``: each transaction lies with the last drop that delivered it."""
    return ReplaceableTable(spark, path, LEDGER_SCHEMA, ["last_drop"])


def quarantine_table(spark: SparkSession, path: str, transactions: DataFrame) -> ReplaceableTable:
    """The raw rows set aside below ``path``, with the ``reason`` and their ``drop``."""
    schema = T.StructType([*transactions.schema, T.StructField("reason", T.StringType()), T.StructField("drop", T.StringType())])
    return ReplaceableTable(spark, path, schema, ["drop"])


def _latest(rows: DataFrame) -> DataFrame:
    """Per transaction the row of its last drop; of several there, the smallest in column order, NULLs first."""
    values = [c for c in LEDGER_SCHEMA.names if c not in ("transaction_id", "last_drop")]
    number = F.substring("last_drop", 2, 20).cast("bigint")
    best = rows.groupBy("transaction_id").agg(F.min(F.struct((-number).alias("_later"), *values, "last_drop")).alias("row"))
    return best.select("transaction_id", "row")


def merge_sales(ledger: ReplaceableTable, quarantine: ReplaceableTable, transactions: DataFrame) -> set[str]:
    """Merge any number of raw drops into the ledger; returns the drops whose part of it was written.

    Rows that break a quarantine rule are set aside and never touch the ledger.  For each
    other transaction the last drop wins, wherever it comes in the order of merges, so a
    drop merged again changes nothing.  Only the parts of the ledger are written that gain
    or lose a transaction: the merged drops, and those whose transactions came again.
    """
    clean, bad = split_transactions(transactions)
    bad = stored(bad.withColumn("drop", drop_name("source_file")), "set-aside")
    drops = {(r[0],) for r in transactions.select(drop_name("source_file")).distinct().collect()}
    quarantine.commit(quarantine.stage(bad.hint("rebalance", "drop")), drops)

    lines = sale_lines(tag_batches(clean)).withColumnRenamed("batch_id", "last_drop")
    arrived = stored(_latest(lines), "latest-sales")
    held = ledger.read()
    again = held.join(arrived.select("transaction_id"), "transaction_id", "left_semi")
    before = stored(_latest(again).withColumnRenamed("row", "old"), "sales-delivered-again")
    both = arrived.join(before, "transaction_id", "left")
    changed = stored(both.where("old is null or row < old"), "changed-sales")
    touched = {(r[0],) for r in changed.select(F.explode(F.array("row.last_drop", "old.last_drop"))).distinct().collect() if r[0]}
    if touched:
        new = changed.select("transaction_id", "row.*").select(*LEDGER_SCHEMA.names)
        kept = ledger.read(touched).join(changed.select("transaction_id"), "transaction_id", "left_anti").select(*LEDGER_SCHEMA.names)
        ledger.commit(ledger.stage(kept.unionByName(new).hint("rebalance", "last_drop")), touched)
    return {drop for drop, in touched}

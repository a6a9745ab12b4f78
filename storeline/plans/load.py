"""Warehouse load: raw feed batches into the star schema.

One call loads any number of batches in a single set-oriented job.  The
result equals loading the batches one by one in increasing drop number:
fact and sale-detail rows are written per batch (a reloaded batch replaces
its own partition), and each dimension keeps the first drop's row of every
key (insert-only).  Dimensions are written first, then facts, so a load that
stops half-way is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.parsing import drop_name
from storeline.operators.cleaning import dedupe_rows, null_key_check
from storeline.operators.quality import split_transactions
from storeline.operators.star import (
    DEFAULT_LOAD_DATE, DEFAULT_LOAD_SOURCE, DIMENSION_BUILDERS, dim_sales_rows, fact_rows,
    sale_lines, tag_batches,
)
from storeline.operators.warehouse import WarehouseStore

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    """What a load did: batches written, rows inserted per dimension, NULL-key warnings."""

    batches: list[str] = field(default_factory=list)
    inserted: dict[str, int] = field(default_factory=dict)
    null_keys: dict[str, int] = field(default_factory=dict)


def warehouse_load(store: WarehouseStore, transactions: DataFrame, branches: DataFrame, agents: DataFrame,
                   batch_ids: Mapping[str, str] | None = None,
                   load_date: dt.date = DEFAULT_LOAD_DATE, load_source: str = DEFAULT_LOAD_SOURCE,
                   factors: Mapping[str, str] | None = None, offer_rule: str = "true") -> LoadReport:
    """Load raw feed rows into the store.

    Besides the six warehouse tables, the parsed sale lines are kept per
    batch (``sale_lines``) so reports that need each sale's own date and
    channel run on the stored warehouse without re-joining facts to details.

    Without ``batch_ids`` every feed row carries ``source_file`` and its drop
    is the batch.  With ``batch_ids`` (feed -> 'g<N>', as ``ingest_feeds``
    reports) each feed's rows are one landed batch.
    """
    ids = batch_ids or {}
    tx = tag_batches(transactions, ids.get("transactions"))
    br = tag_batches(branches, ids.get("branches"))
    ag = tag_batches(agents, ids.get("agents"))
    report = LoadReport()

    # Warn on NULL keys in all three feeds; nothing is removed.
    for row in null_key_check(transactions, branches, agents).collect():
        report.null_keys[row["feed"]] = int(row["null_keys"])
        if row["has_nulls"]:
            log.warning("feed %s has %d rows with a NULL %s", row["feed"], row["null_keys"], row["key_column"])

    # The four dimensions are independent: their jobs are submitted together.
    feeds = {"dim_product": tx, "dim_customer": tx, "dim_branch": br, "dim_agent": ag}
    with ThreadPoolExecutor(max_workers=len(DIMENSION_BUILDERS)) as pool:
        futures = {name: pool.submit(store.insert_new, name, candidates(feeds[name], load_date, load_source), key)
                   for name, (candidates, key, _cols) in DIMENSION_BUILDERS.items()}
        for name, fut in futures.items():
            report.inserted[name] = fut.result()
            log.info("%s: %d new rows", name, report.inserted[name])

    # Exact duplicates go per batch (the batch columns are part of the row).
    lines = sale_lines(dedupe_rows(tx), factors, offer_rule).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report.batches = sorted(r["batch_id"] for r in lines.select("batch_id").distinct().collect()
                                if r["batch_id"] is not None)
        with ThreadPoolExecutor(max_workers=3) as pool:
            writes = [pool.submit(store.write_batches, "dim_sales", dim_sales_rows(lines, load_date, load_source)),
                      pool.submit(store.write_batches, "fact_sales", fact_rows(lines)),
                      pool.submit(store.write_batches, "sale_lines", lines)]
            for w in writes:
                w.result()
    finally:
        lines.unpersist()
    return report


def load_with_quarantine(store: WarehouseStore, transactions: DataFrame, branches: DataFrame, agents: DataFrame,
                         quarantine_path: str, **options) -> LoadReport:
    """Load the transactions that break no rule and set the others aside with their reason.

    The quarantine holds the raw rows per drop; a drop loaded again replaces its own.
    """
    clean, bad = split_transactions(transactions)
    (bad.withColumn("drop", drop_name("source_file")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("drop").parquet(quarantine_path))
    return warehouse_load(store, clean, branches, agents, **options)


def fact_append(store: WarehouseStore, table: str, rows: DataFrame) -> None:
    """Append batches to ``fact_sales`` or ``dim_sales``, replacing any batch loaded before."""
    if table not in ("fact_sales", "dim_sales"):
        raise ValueError(f"{table!r} is not a per-batch table")
    store.write_batches(table, rows.filter(F.col("batch_id").isNotNull()))

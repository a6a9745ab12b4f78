"""The star-schema warehouse: a lazy build over feed rows and a stored, path-based copy.

``build_warehouse`` turns any number of drops into the tables a sequence of
hourly loads would leave behind, in one set-oriented pass: fact and sale
detail rows per batch, and dimensions where each key keeps the first drop's
row.  ``WarehouseStore`` keeps the same tables as Parquet folders under one
root; fact tables are partitioned by ``batch_id`` so a reload replaces only its
own batch, and dimensions are insert-only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.cleaning import dedupe_rows
from storeline.session import path_exists
from storeline.operators.star import (
    DEFAULT_LOAD_DATE, DEFAULT_LOAD_SOURCE, DIMENSION_BUILDERS, dim_sales_rows,
    fact_rows, first_delivery, sale_lines, tag_batches,
)
from storeline.schemas import DIM_SALES_COLUMNS, DIMENSION_COLUMNS, DIMENSION_KEYS, FACT_COLUMNS

TABLES = ["fact_sales", "dim_sales", "dim_product", "dim_customer", "dim_branch", "dim_agent"]
# Parsed sale lines per batch: every fact column plus the sale's own date, channel and payment.
SALE_LINE_COLUMNS = FACT_COLUMNS + ["transaction_date", "is_online", "payment_method", "shipping_address"]
TABLE_COLUMNS = {"fact_sales": FACT_COLUMNS, "dim_sales": DIM_SALES_COLUMNS, "sale_lines": SALE_LINE_COLUMNS,
                 **DIMENSION_COLUMNS}


@dataclass
class Warehouse:
    """The six warehouse tables.  ``lines`` (optional) are the parsed sale lines
    behind the fact, each with its own date, channel and payment."""

    fact_sales: DataFrame
    dim_sales: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_branch: DataFrame
    dim_agent: DataFrame
    lines: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def build_warehouse(transactions: DataFrame, branches: DataFrame, agents: DataFrame,
                    load_date: dt.date = DEFAULT_LOAD_DATE, load_source: str = DEFAULT_LOAD_SOURCE,
                    factors: Mapping[str, str] | None = None, offer_rule: str = "true") -> Warehouse:
    """Lazy warehouse over every drop in the three raw feeds (rows with ``source_file``).

    Equal to loading the drops one by one in increasing drop number into an
    empty store, because insert-only dimensions keep each key's first drop.
    """
    lines = sale_lines(dedupe_rows(tag_batches(transactions)), factors, offer_rule)
    tx = tag_batches(transactions)
    feeds = {"dim_product": tx, "dim_customer": tx,
             "dim_branch": tag_batches(branches), "dim_agent": tag_batches(agents)}
    dims = {}
    for name, (candidates, key, columns) in DIMENSION_BUILDERS.items():
        dims[name] = first_delivery(candidates(feeds[name], load_date, load_source), key, columns)
    return Warehouse(
        fact_sales=fact_rows(lines),
        dim_sales=dim_sales_rows(lines, load_date, load_source),
        lines=lines,
        **dims,
    )


class WarehouseStore:
    """Warehouse tables as Parquet folders ``<root>/<table>``.

    The root should be on shared storage.  Writes are single-writer: each step
    is replayable (partition overwrite for facts, anti-join inserts for
    dimensions), so a failed load is repaired by running it again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table)).select(*TABLE_COLUMNS[table])

    def warehouse(self) -> Warehouse:
        """The stored tables; ``lines`` too when the load stored the parsed sale lines."""
        lines = self.read("sale_lines") if self.exists("sale_lines") else None
        return Warehouse(lines=lines, **{t: self.read(t) for t in TABLES})

    def write_batches(self, table: str, rows: DataFrame) -> None:
        """Write rows partitioned by ``batch_id``, replacing only the batches present.

        Creates the table on first use; other batches stay untouched.
        """
        # Rebalance by batch so each batch folder gets few files; adaptive
        # execution splits a batch that is too large for one task.
        (rows.select(*TABLE_COLUMNS[table]).hint("rebalance", "batch_id").write
         .mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id")
         .parquet(self.path(table)))

    def _append(self, table: str, rows: DataFrame) -> None:
        rows.select(*TABLE_COLUMNS[table]).write.mode("append").parquet(self.path(table))

    def insert_new(self, table: str, candidates: DataFrame, key: str | None = None,
                   order_col: str | None = "drop_no") -> int:
        """Insert one row per key that is not stored yet; return how many were inserted.

        Each new key gets its first-delivery row (see ``first_delivery``); NULL
        keys are never inserted and stored rows are never changed, so running
        the same batch again inserts nothing.  Columns are matched by name.
        """
        if not key:
            raise ValueError(f"no key given for dimension {table!r}; new rows are found by key")
        if key != DIMENSION_KEYS.get(table, key):
            raise ValueError(f"{table!r} is keyed by {DIMENSION_KEYS[table]!r}, not {key!r}")
        columns = TABLE_COLUMNS[table]
        if order_col is not None and order_col not in candidates.columns:
            order_col = None
        new = first_delivery(candidates, key, columns, order_col)
        if self.exists(table):
            new = new.join(self.read(table).select(key), key, "left_anti")
        # New keys are few next to the stored table; keep them for the count and the write.
        new = new.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            inserted = new.count()
            if inserted or not self.exists(table):
                self._append(table, new)
        finally:
            new.unpersist()
        return inserted


def new_keys_anti_join(batch: DataFrame, stored: DataFrame, keys: str | list[str]) -> DataFrame:
    """Batch rows whose key is absent from ``stored``; a NULL key always passes."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return batch.join(stored.select(*keys), keys, "left_anti")


class BucketedWarehouseStore(WarehouseStore):
    """Warehouse tables in the session catalog, with the two fact-sized tables bucketed.

    ``fact_sales`` and ``dim_sales`` are partitioned by ``batch_id`` and
    bucketed (and sorted) by ``transaction_id`` into the same number of
    buckets, so joining them on (batch_id, transaction_id) needs no shuffle of
    either side.  Dimensions are plain catalog tables.  ``location`` puts the
    table files under a shared folder instead of the catalog's warehouse dir.

    The join keys are a superset of the bucket key, so the store lets the
    session co-partition on a subset of join keys
    (``spark.sql.requireAllClusterKeysForCoPartition=false``).  It also makes
    inserts of the session replace only the partitions they write
    (``spark.sql.sources.partitionOverwriteMode=dynamic``).
    """

    BUCKETED = ("fact_sales", "dim_sales", "sale_lines")

    def __init__(self, spark: SparkSession, database: str, buckets: int = 64, location: str | None = None):
        super().__init__(spark, location or database)
        self.database = database
        self.buckets = buckets
        self.location = location.rstrip("/") if location else None
        where = f" LOCATION '{self.location}/_database'" if self.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        # Set once, not around each insert: loads write several tables from concurrent threads.
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table)).select(*TABLE_COLUMNS[table])

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """Rows with each batch's buckets together; else every task would write a file for every bucket of every batch."""
        bucket = F.pmod(F.hash("transaction_id"), F.lit(self.buckets))
        return rows.withColumn("_bucket", bucket).hint("rebalance", "batch_id", "_bucket").drop("_bucket")

    def _create(self, table: str, rows: DataFrame) -> None:
        writer = rows.write.format("parquet")
        if self.location:
            writer = writer.option("path", f"{self.location}/{table}")
        if table in self.BUCKETED:
            writer = (writer.partitionBy("batch_id").bucketBy(self.buckets, "transaction_id")
                      .sortBy("transaction_id"))
        writer.saveAsTable(self.name(table))

    def write_batches(self, table: str, rows: DataFrame) -> None:
        """Replace the batches present in ``rows``; other batches stay untouched."""
        rows = rows.select(*TABLE_COLUMNS[table])
        if table in self.BUCKETED:
            rows = self._by_bucket(rows)
        if not self.exists(table):
            self._create(table, rows)
            return
        # Dynamic partition overwrite replaces only the batch partitions written.
        ordered = rows.select(*[c for c in TABLE_COLUMNS[table] if c != "batch_id"], "batch_id")
        view = f"_batches_{table}_{abs(hash(self.database)) % 10**8}"
        ordered.createOrReplaceTempView(view)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (batch_id) SELECT * FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def _append(self, table: str, rows: DataFrame) -> None:
        if self.exists(table):
            rows.select(*TABLE_COLUMNS[table]).write.insertInto(self.name(table))
        else:
            self._create(table, rows.select(*TABLE_COLUMNS[table]))

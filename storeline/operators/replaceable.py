"""Stored tables whose partitions change all at once or not at all.

A partition overwrite removes the old files before the new ones are in place, so a job that
dies in between loses rows, and readers can meet half a change.  Here a change writes its
partitions into a new folder and then one small file that lists where the rows of every
partition are.  Readers follow the newest list.  A change that fails before it wrote its
list leaves only files that nobody reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.session import path_exists


def row_sums(columns: list[str]) -> list[Column]:
    """Two sums over the hashes of rows, named ``sum_1`` and ``sum_2``: the same for the same rows in any order."""
    return [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]


class ReplaceableTable:
    """A Parquet table below ``root``, partitioned by ``keys``; one writer at a time.

    The list of partitions has one row each, with its ``folder``, ``records`` and ``files``,
    and the names of the ``sources`` that its rows came from, where the writer tells them.
    It is read by the driver, as Spark itself does with the folders of a table.  Replaced
    folders stay for readers that still use them; those not in :meth:`parts` may be deleted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, keys
        self.list_schema = T.StructType([schema[k] for k in keys] + [
            T.StructField("folder", T.StringType()), T.StructField("records", T.LongType()), T.StructField("files", T.LongType()),
            T.StructField("sources", T.ArrayType(T.StringType()))])

    def _lists(self) -> DataFrame:
        numbered = T.StructType([*self.list_schema, T.StructField("change", T.LongType())])
        return self.spark.read.schema(numbered).parquet(f"{self.root}/lists")

    def _last_change(self) -> int:
        if not path_exists(self.spark, f"{self.root}/lists"):
            return 0
        return self._lists().agg(F.max("change")).first()[0] or 0

    def key(self, row: Row) -> tuple:
        """The partition that a row belongs to."""
        return tuple(row[k] for k in self.keys)

    def parts(self) -> dict[tuple, Row]:
        """Every partition with its entry in the newest list."""
        change = self._last_change()
        return {self.key(r): r for r in self._lists().where(F.col("change") == change).drop("change").collect()} if change else {}

    def summary(self) -> DataFrame:
        """``keys``, ``records`` and ``files`` of every partition."""
        return self.spark.createDataFrame([r[:-1] + (None,) for r in self.parts().values()], self.list_schema).drop("folder", "sources")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/rows").parquet(*folders)
        return rows.select(*self.schema.names)

    def read(self, only: Iterable[tuple] | None = None) -> DataFrame:
        """The rows of all partitions, or of those in ``only`` that exist."""
        parts = self.parts()
        return self._read([parts[k]["folder"] for k in (parts if only is None else only) if k in parts])

    def stage(self, rows: DataFrame, **options) -> list[Row]:
        """Write rows that nobody reads yet and return their partitions for :meth:`commit`.

        Each carries its ``folder``, ``records``, ``files`` and :func:`row_sums` as read back.
        """
        folder = f"{self.root}/rows/written={uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.names).write.options(**options).partitionBy(*self.keys).parquet(folder)
        path = F.col("_metadata.file_path")
        per_file = self._read([folder]).groupBy(*self.keys, path.alias("path")).agg(F.count("*").alias("n"), *row_sums(self.schema.names))
        return per_file.groupBy(*self.keys).agg(
            F.regexp_replace(F.min("path"), "/[^/]*$", "").alias("folder"), F.sum("n").alias("records"), F.count("*").alias("files"),
            F.sum("sum_1").alias("sum_1"), F.sum("sum_2").alias("sum_2")).collect()

    def commit(self, staged: list[Row], replaced: Iterable[tuple], sources: Mapping[tuple, list[str]] | None = None) -> None:
        """Let the staged partitions take the place of the ``replaced`` ones; those without staged rows end."""
        parts = self.parts()
        for key in replaced:
            parts.pop(key, None)
        entries = [tuple(r) for r in parts.values()]
        entries += [(*self.key(r), r["folder"], r["records"], r["files"], (sources or {}).get(self.key(r))) for r in staged]
        # The list is one file, so it appears as a whole.
        (self.spark.createDataFrame(entries, self.list_schema).coalesce(1).withColumn("change", F.lit(self._last_change() + 1))
         .write.mode("append").partitionBy("change").parquet(f"{self.root}/lists"))

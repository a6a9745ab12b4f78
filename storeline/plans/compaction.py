"""Merging of the event archive's small files while its stream goes on.

A stream leaves a few small files per event hour at every trigger and keeps a list of its own
of them, which must not be touched.  So the merged rows go to a second table
beside the archive, which also notes the archive files that each hour's rows came from.  The
whole archive is that table and the archive files not merged yet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.operators.replaceable import ReplaceableTable, row_sums
from storeline.schemas import ARCHIVE_SCHEMA
from storeline.session import path_exists, stored
from storeline.streaming.events import ARCHIVE_PARTITIONS


class DifferentRows(RuntimeError):
    """Merged files do not hold the rows that they were made from; nothing was replaced."""


def merged_table(spark: SparkSession, path: str) -> ReplaceableTable:
    """The table of merged event hours below ``path``."""
    return ReplaceableTable(spark, path, ARCHIVE_SCHEMA, ARCHIVE_PARTITIONS)


def _name(path: str) -> str:
    """A file's name with its partition folders, which is the same however the archive's own path is written."""
    return "/".join(path.split("/")[-len(ARCHIVE_PARTITIONS) - 1:])


def _new_files(archive_path: str, merged: ReplaceableTable) -> DataFrame:
    """Rows of the archive files that are not merged yet.  The driver compares the lists of files."""
    spark = merged.spark
    files = []
    if path_exists(spark, archive_path):
        done = {s for part in merged.parts().values() for s in part["sources"] or ()}
        files = [f for f in spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).inputFiles() if _name(f) not in done]
    if not files:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", archive_path).parquet(*files)


def read_archive(archive_path: str, merged: ReplaceableTable) -> DataFrame:
    """Every archived event once, from the merged hours and the files that came since."""
    return merged.read().unionByName(_new_files(archive_path, merged))


def compact_archive(archive_path: str, merged: ReplaceableTable, rows_per_file: int = 1_000_000) -> int:
    """Merge the files of each event hour into the fewest of at most ``rows_per_file`` rows.

    Only hours with new files, or with more files than needed, are written; returns their
    number.  Each row's place in its hour follows from its file and its position there, so
    rows are dealt to full files without sorting them, and a busy hour is written by many
    tasks.  The written rows are compared with their sources before they take effect.
    """
    new, parts = _new_files(archive_path, merged), merged.parts()
    crowded = {k for k, part in parts.items() if part["files"] != -(-part["records"] // rows_per_file)}
    arrived = {merged.key(r) for r in new.select(*ARCHIVE_PARTITIONS).distinct().collect()}
    touched = crowded | arrived
    if not touched:
        return 0
    located = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index")]
    read = [(part.select("*", *located, F.lit(is_new).alias("_new"))) for part, is_new in ((merged.read(touched), False), (new, True))
            if part.inputFiles()]
    rows = reduce(DataFrame.unionByName, read)
    files = stored(rows.groupBy("_file", "_new", *ARCHIVE_PARTITIONS).agg(F.count("*").alias("n"), *row_sums(ARCHIVE_SCHEMA.names)), "archive-files")
    earlier = Window.partitionBy(*ARCHIVE_PARTITIONS).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    number = F.floor((F.col("_start") + F.col("_index")) / F.lit(rows_per_file))
    # A stated number of tasks: small hours would else be put together, and one task would write thousands of files.
    tasks = int(merged.spark.conf.get("spark.sql.shuffle.partitions"))
    staged = merged.stage(rows.join(starts, "_file").repartition(tasks, *ARCHIVE_PARTITIONS, number), maxRecordsPerFile=rows_per_file)
    hours = files.groupBy(*ARCHIVE_PARTITIONS).agg(
        F.sum("n").alias("records"), F.sum("sum_1").alias("sum_1"), F.sum("sum_2").alias("sum_2"),
        F.collect_list(F.when(F.col("_new"), F.col("_file"))).alias("files")).collect()
    content = lambda found: {merged.key(r): (r["records"], r["sum_1"], r["sum_2"]) for r in found}
    if content(staged) != content(hours):
        raise DifferentRows(f"{archive_path}: the merged files differ from their sources")
    before = {k: part["sources"] or [] for k, part in parts.items()}
    merged.commit(staged, touched, {merged.key(r): before.get(merged.key(r), []) + [_name(f) for f in r["files"]] for r in hours})
    return len(touched)

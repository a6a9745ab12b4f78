"""Feed scans.

A delivery ("drop") is a folder ``g<N>`` holding one CSV per feed, named
``<stem>_SS_raw_<N>.csv``.  Feeds already collected into a table carry the
file of each row in ``source_file``.  The newest drop is the one with the
largest N compared as a number, so ``g10`` is newer than ``g9``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeline.functions.parsing import drop_name, drop_number
from storeline.schemas import FEED_SCHEMAS, FEED_TABLES


class NoDropError(LookupError):
    """Raised when a feed has no delivery at all."""


def read_input_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by (qualified) name."""
    return spark.table(name)


def latest_drop(feed_rows: DataFrame, source_col: str = "source_file") -> tuple[int, str]:
    """Number and folder name of the newest drop among a feed's rows.

    Runs one aggregate (a single scalar comes back); raises ``NoDropError`` when
    no row names a drop.
    """
    row = feed_rows.agg(F.max(drop_number(source_col)).alias("n")).first()
    if row is None or row["n"] is None:
        raise NoDropError("the feed has no delivery folder g<N>")
    return int(row["n"]), f"g{int(row['n'])}"


def latest_drop_scan(feed_rows: DataFrame, source_col: str = "source_file") -> tuple[DataFrame, str]:
    """Rows of the newest drop, all raw columns except ``source_col``.

    Returns the rows and the drop name.  Duplicates and NULLs are kept.
    """
    n, name = latest_drop(feed_rows, source_col)
    rows = feed_rows.filter(drop_number(source_col) == F.lit(n)).drop(source_col)
    return rows, name


def latest_drop_in_folder(spark: SparkSession, base_path: str, feed: str) -> tuple[str, str]:
    """Path of the newest CSV drop of a feed below ``base_path``, and the drop name.

    Lists ``g*/<stem>_SS_raw_*.csv`` (a file, or a folder of part files)
    through the binary-file source with only the path selected, so no file
    content is read.  Raises ``NoDropError`` when the feed has no drop.
    """
    stem = FEED_TABLES[feed]
    base = base_path.rstrip("/")
    try:
        listing = spark.read.format("binaryFile").load(f"{base}/g*/{stem}_SS_raw_*.csv").select("path")
    except AnalysisException as e:
        raise NoDropError(f"no drop of feed {feed!r} under {base_path}") from e
    n = F.regexp_extract("path", rf"/g([0-9]+)/{stem}_SS_raw_[0-9]+\.csv", 1)
    row = listing.agg(F.max(F.when(n != "", n).try_cast("bigint")).alias("n")).first()
    if row is None or row["n"] is None:
        raise NoDropError(f"no drop of feed {feed!r} under {base_path}")
    drop = int(row["n"])
    return f"{base}/g{drop}/{stem}_SS_raw_{drop}.csv", f"g{drop}"


def csv_scan_schema(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
                    feed: str | None = None, sep: str = ",", header: bool = True,
                    check_header: bool = False) -> DataFrame:
    """Read header CSV with a declared schema; columns bind by position.

    ``check_header=True`` rejects files whose header names differ from the
    schema.  Quoted fields may hold separators and doubled quotes; outer
    spaces are kept.
    """
    if schema is None:
        if feed is None:
            raise ValueError("give a schema or a feed name")
        schema = FEED_SCHEMAS[feed]
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header)
            .option("quote", '"').option("escape", '"')
            .option("enforceSchema", not check_header)
            .option("mode", "FAILFAST" if check_header else "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def csv_scan_inferred(spark: SparkSession, path: str | list[str], sep: str = ",",
                      header: bool = True) -> DataFrame:
    """Read header CSV with column types inferred from the data (an extra pass)."""
    return (spark.read.option("sep", sep).option("header", header)
            .option("quote", '"').option("escape", '"')
            .option("inferSchema", True).csv(path))


def with_drop_columns(feed_rows: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add ``drop_no`` (bigint) and ``batch_id`` ('g<N>') derived from the source file."""
    return feed_rows.withColumns({
        "drop_no": drop_number(source_col),
        "batch_id": drop_name(source_col),
    })

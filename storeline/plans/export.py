"""Report jobs: the daily revenue dump and the four marketing reports as CSV.

Reports read the stored warehouse.  The daily dump is small (agents x
products of one day) and is written as exactly one file; marketing reports
are written in parallel, already globally sorted, so part files read in name
order give the report order.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import reports
from storeline.operators.warehouse import Warehouse, WarehouseStore
from storeline.plans.ingest import csv_writer

# Marketing report folder names and the reports behind them.
MARKETING_REPORTS = {
    "most_selling_products": reports.best_selling_products,
    "most_redeemed_offers": reports.offer_redemptions,
    "most_redeemed_offers_per_product": reports.offer_redemptions_by_product,
    "lowest_cities_online_sales": reports.lowest_online_sales,
}


def report_csv_single(df: DataFrame, out_root: str, run_date: dt.date) -> str:
    """Write a small report as one header CSV file in ``daily_dump_<yyyy-MM-dd>``, overwriting."""
    path = f"{out_root.rstrip('/')}/daily_dump_{run_date:%Y-%m-%d}"
    csv_writer(df.repartition(1)).mode("overwrite").csv(path)
    return path


def report_csv_dated(df: DataFrame, out_root: str, name: str, run_date: dt.date,
                     mode: str = "overwrite") -> tuple[str, int]:
    """Write a (sorted) report at ``<name>_<dd-MM-yyyy>`` and return the path and rows written.

    Reports are aggregates, so the rows are kept for the count and the write.  ``mode='errorifexists'``
    refuses to replace an earlier run of the same day.
    """
    path = f"{out_root.rstrip('/')}/{name}_{run_date:%d-%m-%Y}"
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = rows.count()
        csv_writer(rows).mode(mode).csv(path)
    finally:
        rows.unpersist()
    return path, written


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a written report back with its declared column types."""
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .csv(path))


def daily_revenue_job(store: WarehouseStore | Warehouse, out_root: str, run_date: dt.date) -> str:
    """Export the previous day's revenue per agent and product as one CSV file."""
    w = store.warehouse() if isinstance(store, WarehouseStore) else store
    return report_csv_single(reports.daily_agent_product_revenue(w, run_date), out_root, run_date)


def marketing_reports_job(store: WarehouseStore | Warehouse, out_root: str, run_date: dt.date,
                          mode: str = "overwrite") -> dict[str, tuple[str, int]]:
    """Write the four marketing reports over all history; returns path and rows per report."""
    w = store.warehouse() if isinstance(store, WarehouseStore) else store
    # The reports are independent; their jobs are submitted together.
    with ThreadPoolExecutor(max_workers=len(MARKETING_REPORTS)) as pool:
        futures = {name: pool.submit(report_csv_dated, build(w), out_root, name, run_date, mode)
                   for name, build in MARKETING_REPORTS.items()}
        return {name: fut.result() for name, fut in futures.items()}


def publish_corrections(store: WarehouseStore, corrections: DataFrame, root: str, drop: str) -> dict[dt.date, str]:
    """Write the daily report anew for each day that ``drop`` corrected; returns the paths by day.

    Files of other days stay as they are.  A drop changes the days of its late sales only,
    so these are few.
    """
    days = [r[0] for r in corrections.filter(F.col("drop") == drop).select("sales_date").distinct().orderBy("sales_date").collect()]
    return {day: daily_revenue_job(store, root, day + dt.timedelta(days=1)) for day in days}

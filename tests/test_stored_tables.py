"""The sales ledger and the merged event archive: repeated, partial and failed runs."""

import datetime as dt

import pytest
from tests.conftest import duck_rows
from pyspark.sql import functions as F

from storeline import queries as Q
from storeline import queries_sql as SQL
from storeline.functions.parsing import drop_number
from storeline.operators import reports
from storeline.operators.replaceable import ReplaceableTable
from storeline.plans import compaction, export, ledger
from storeline.session import passing_tables, path_exists, stored, work_dir
from storeline.streaming.events import start_event_archive


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def books(spark, small):
    tx = Q.read_input_table(spark, small, "sales_transactions")
    root = work_dir(spark, "ledger")
    return tx, ledger.ledger_table(spark, f"{root}/sales"), ledger.quarantine_table(spark, f"{root}/quarantine", tx)


def test_ledger_is_the_same_in_any_order_of_merges(books, small):
    tx, sales, quarantine = books
    number = drop_number("source_file")
    drops = sorted(r[0] for r in tx.select(number).distinct().collect())
    for part in (tx.filter(number == drops[-1]), tx.filter(number < drops[-1]), tx.filter(number == drops[0])):
        ledger.merge_sales(sales, quarantine, part)
    expected = sorted(duck_rows(small, SQL.SALES_LEDGER_SQL), key=str)
    assert _rows(sales.read()) == expected
    folders = {k: part["folder"] for k, part in sales.parts().items()}
    assert ledger.merge_sales(sales, quarantine, tx) == set()
    assert {k: part["folder"] for k, part in sales.parts().items()} == folders
    assert _rows(quarantine.read().select("transaction_id", "source_file", "reason")) == sorted(
        duck_rows(small, SQL.QUARANTINED_TRANSACTIONS_SQL), key=str)


def test_a_merge_writes_only_the_drops_it_changes(books):
    tx, sales, quarantine = books
    ledger.merge_sales(sales, quarantine, tx)
    drop, sale = sales.read().select("last_drop", "transaction_id").orderBy("transaction_id").first()
    before = sales.parts()
    again = tx.filter(F.trim("transaction_id") == sale).limit(1).withColumn("source_file", F.lit("g900/sales_transactions_SS_raw_900.csv"))
    assert ledger.merge_sales(sales, quarantine, again) == {drop, "g900"}
    after = sales.parts()
    assert {k for k in before if before[k]["folder"] != after[k]["folder"]} == {(drop,)}
    assert sales.read().count() == sum(part["records"] for part in before.values())


def _archive(spark, small, root, arrival):
    """Let ``arrival`` of three parts of the topic reach the archive."""
    msgs = Q.read_input_table(spark, small, "event_messages")
    msgs.filter(F.col("offset") % 3 == arrival).coalesce(1).write.mode("append").parquet(f"{root}/topic")
    stream = Q.message_file_source(spark, f"{root}/topic", file_glob="*.parquet")
    query = start_event_archive(stream, f"{root}/archive", f"{root}/_checkpoint", partition_by=["event_date", "event_hour"],
                                trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


def test_archive_keeps_its_rows_while_files_are_merged(spark, small, monkeypatch):
    root = work_dir(spark, "archive")
    merged = compaction.merged_table(spark, f"{root}/merged")
    # A few event hours are enough.
    real = Q.read_input_table
    monkeypatch.setattr(Q, "read_input_table", lambda *a: real(*a).filter("timestamp < '2024-03-01 12:00:00' or value is null"))
    assert compaction.compact_archive(f"{root}/archive", merged) == 0
    for arrival in (0, 1):
        _archive(spark, small, root, arrival)
    everything = _rows(spark.read.parquet(f"{root}/archive"))

    with monkeypatch.context() as broken:
        broken.setattr(ReplaceableTable, "commit", lambda *a: (_ for _ in ()).throw(OSError("made up: the disk is full")))
        with pytest.raises(OSError):
            compaction.compact_archive(f"{root}/archive", merged)
    assert _rows(compaction.read_archive(f"{root}/archive", merged)) == everything

    assert compaction.compact_archive(f"{root}/archive", merged, rows_per_file=4) > 0
    assert all(part["files"] == -(-part["records"] // 4) for part in merged.parts().values())
    assert _rows(merged.read()) == everything
    assert compaction.compact_archive(f"{root}/archive", merged, rows_per_file=4) == 0

    _archive(spark, small, root, 2)
    everything = _rows(spark.read.parquet(f"{root}/archive"))
    assert _rows(compaction.read_archive(f"{root}/archive", merged)) == everything
    compaction.compact_archive(f"{root}/archive", merged)
    assert _rows(merged.read()) == everything
    assert all(part["files"] == 1 for part in merged.parts().values())


def test_different_rows_are_not_taken_over(spark, small, monkeypatch):
    root = work_dir(spark, "archive")
    rows = spark.createDataFrame([("view", dt.date(2024, 3, 1), 5)] * 3, "eventType string, event_date date, event_hour int")
    rows.write.partitionBy("event_date", "event_hour").parquet(f"{root}/archive")
    merged = compaction.merged_table(spark, f"{root}/merged")
    real = ReplaceableTable.stage
    monkeypatch.setattr(ReplaceableTable, "stage", lambda self, rows, **options: real(self, rows.limit(2), **options))
    with pytest.raises(compaction.DifferentRows):
        compaction.compact_archive(f"{root}/archive", merged)
    assert merged.parts() == {}


def test_only_corrected_days_are_published_anew(spark, small):
    store = Q.loaded_store(spark, small)
    w = store.warehouse()
    found = reports.daily_report_corrections(w, Q.read_input_table(spark, small, "sales_agents"))
    assert _rows(found) == sorted(duck_rows(small, SQL.DAILY_REPORT_CORRECTIONS_SQL), key=str)
    drop = found.orderBy(F.desc("sales_date")).first()["drop"]
    written = export.publish_corrections(store, found, f"{store.root}/reports", drop)
    assert set(written) == {r.sales_date for r in found.filter(F.col("drop") == drop).collect()}
    day, path = max(written.items())
    expected = reports.daily_revenue_backfill(w).filter(F.col("sales_date") == day).drop("sales_date")
    assert _rows(export.read_report(spark, path, Q.DAILY_REPORT_SCHEMA)) == _rows(expected)
    assert export.publish_corrections(store, found, f"{store.root}/reports", "g999") == {}


def test_passing_tables_are_deleted_after_use(spark):
    with passing_tables(spark) as store:
        table = store(spark.range(5).toDF("n"), "numbers")
        folder = table.inputFiles()[0].rsplit("/", 1)[0]
        assert table.count() == 5 and path_exists(spark, folder)
    assert not path_exists(spark, folder)


def test_storing_leaves_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in files.getAllFiles().mkString("\n").splitlines() if "/shuffle_" in f}
    before, table = shuffles(), stored(spark.range(1000).repartition(3, "id"), "numbers")
    assert not shuffles() - before
    assert table.count() == 1000

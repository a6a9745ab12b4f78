import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeline.operators.cleaning import audit_stamp, dedupe_rows
from storeline.schemas import FEED_SCHEMAS
from storeline.session import work_dir
from storeline.sources.feeds import NoDropError, csv_scan_schema, latest_drop_in_folder, latest_drop_scan


def _rows(spark, address):
    cols = FEED_SCHEMAS["transactions"].fieldNames()
    values = {c: f"v_{c}" for c in cols}
    values["shipping_address"] = address
    return spark.createDataFrame([tuple(values[c] for c in cols)], FEED_SCHEMAS["transactions"])


def test_newest_drop_is_numeric(spark):
    base = work_dir(spark, "test-drops")
    for n in (2, 9, 10):
        (_rows(spark, f"drop {n}").write.option("header", True)
         .csv(f"{base}/g{n}/sales_transactions_SS_raw_{n}.csv"))
    path, name = latest_drop_in_folder(spark, base, "transactions")
    assert name == "g10"
    assert csv_scan_schema(spark, path, feed="transactions").first()["shipping_address"] == "drop 10"
    with pytest.raises(NoDropError):
        latest_drop_in_folder(spark, base, "branches")


def test_latest_drop_scan_from_source_file(spark):
    df = spark.createDataFrame([("a", "g9/x.csv"), ("b", "g10/x.csv"), ("c", "g10/x.csv")], "v string, source_file string")
    rows, name = latest_drop_scan(df)
    assert name == "g10" and sorted(r["v"] for r in rows.collect()) == ["b", "c"]
    with pytest.raises(NoDropError):
        latest_drop_scan(df.filter(F.lit(False)))


def test_header_check_rejects_other_names(spark):
    base = work_dir(spark, "test-header")
    spark.createDataFrame([("1", "x")], "a string, b string").write.option("header", True).csv(f"{base}/f.csv")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("branch_id", T.StringType()), T.StructField("location", T.StringType())])
    assert csv_scan_schema(spark, f"{base}/f.csv", schema).collect()[0]["location"] == "x"
    with pytest.raises(Exception):
        csv_scan_schema(spark, f"{base}/f.csv", schema, check_header=True).collect()


def test_daily_dump_is_one_file_and_reports_keep_order(spark):
    import glob
    import os
    from storeline.plans.export import read_report, report_csv_dated, report_csv_single
    base = work_dir(spark, "test-reports")
    rows = spark.range(0, 5000).select((F.col("id") % 997).alias("k"), (F.col("id") * 7 % 1013).alias("v"))
    single = report_csv_single(rows.limit(50), base, dt.date(2024, 7, 2))
    local = single.removeprefix("file:")
    assert single.endswith("daily_dump_2024-07-02")
    assert len(glob.glob(os.path.join(local, "part-*"))) == 1
    report_csv_single(rows.limit(10), base, dt.date(2024, 7, 2))
    assert read_report(spark, single, "k bigint, v bigint").count() == 10
    ordered = rows.repartition(8).orderBy(F.col("v").desc(), "k")
    path, written = report_csv_dated(ordered, base, "most_selling_products", dt.date(2024, 7, 2))
    assert path.endswith("most_selling_products_02-07-2024") and written == 5000
    parts = sorted(glob.glob(os.path.join(path.removeprefix("file:"), "part-*")))
    assert len(parts) > 1
    seen = []
    for part in parts:
        with open(part) as fh:
            seen += [tuple(int(x) for x in line.strip().split(",")) for line in fh.readlines()[1:]]
    assert seen == [(r["k"], r["v"]) for r in ordered.collect()]

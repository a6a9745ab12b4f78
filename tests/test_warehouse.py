import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline import queries as Q
from storeline import queries_sql as SQL
from storeline.operators import reports, star
from storeline.operators.warehouse import WarehouseStore, build_warehouse
from storeline.plans import load
from storeline.session import work_dir
from tests.conftest import duck_rows


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(float(v) if isinstance(v, Decimal) else v for v in r))
    return Counter(out)


CHECKS = [
    (Q.daily_agent_product_revenue, SQL.DAILY_AGENT_PRODUCT_REVENUE_SQL),
    (Q.dim_product, SQL.STORED_DIM_PRODUCT_SQL),
    (Q.dim_customer, SQL.STORED_DIM_CUSTOMER_SQL),
    (Q.dim_branch, SQL.STORED_DIM_BRANCH_SQL),
    (Q.dim_agent, SQL.STORED_DIM_AGENT_SQL),
    (Q.dim_sales, SQL.STORED_DIM_SALES_SQL),
    (Q.sales_star_join, SQL.SALES_STAR_JOIN_SQL),
    (Q.best_selling_products, SQL.BEST_SELLING_PRODUCTS_SQL),
    (Q.lowest_online_sales, SQL.LOWEST_ONLINE_SALES_SQL),
    (Q.offer_redemptions_by_product, SQL.OFFER_REDEMPTIONS_PER_PRODUCT_SQL),
    (Q.customer_rfm, SQL.CUSTOMER_RFM_SQL),
    (Q.agent_monthly_leaderboard, SQL.AGENT_MONTHLY_LEADERBOARD_SQL),
    (Q.category_revenue_rollup, SQL.CATEGORY_REVENUE_ROLLUP_SQL),
    (Q.data_quality_report, SQL.DROP_QUALITY_SQL),
    (Q.dim_product_history, SQL.PRODUCT_VERSIONS_SQL),
    (Q.quarantine_bad_transactions, SQL.QUARANTINED_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_expected_sql(spark, query, sql, folder):
    from tests.conftest import DATA
    path = f"{DATA}/{folder}"
    assert _norm(query(spark, path).collect()) == _norm(duck_rows(path, sql))


def test_reports_are_sorted_last(spark, small):
    rows = Q.offer_redemptions(spark, small).collect()
    counts = [r["total_redemptions"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert rows[-1]["offer"] is None and rows[-1]["total_redemptions"] == 0
    low = [r["total_online_sales"] for r in Q.lowest_online_sales(spark, small).collect()]
    non_null = [v for v in low if v is not None]
    assert non_null == sorted(non_null)


def test_drop_by_drop_loads_equal_one_set_load(spark, small):
    tx, br, ag = Q.feeds(spark, small)
    store = WarehouseStore(spark, work_dir(spark, "test-wh"))
    drops = sorted(r[0] for r in star.tag_batches(tx).select("drop_no").distinct().collect())
    small_drops = {n: sorted(r[0] for r in star.tag_batches(f).select("drop_no").distinct().collect()) for n, f in
                   (("br", br), ("ag", ag))}
    for n in drops:
        one = star.tag_batches(tx).filter(F.col("drop_no") == n)
        b = star.tag_batches(br).filter(F.col("drop_no") == n)
        a = star.tag_batches(ag).filter(F.col("drop_no") == n)
        load.warehouse_load(store, one, b, a)
    for n in small_drops["br"] + small_drops["ag"]:
        if n not in drops:
            load.warehouse_load(store, star.tag_batches(tx).limit(0), star.tag_batches(br).filter(F.col("drop_no") == n),
                                star.tag_batches(ag).filter(F.col("drop_no") == n))
    lazy = build_warehouse(tx, br, ag)
    stored = store.warehouse()
    for t in ["fact_sales", "dim_sales", "dim_product", "dim_customer", "dim_branch", "dim_agent"]:
        assert Counter(stored.table(t).collect()) == Counter(lazy.table(t).collect()), t
    # Replaying the whole load changes nothing.
    report = load.warehouse_load(store, tx, br, ag)
    assert all(v == 0 for v in report.inserted.values())
    assert store.read("fact_sales").count() == lazy.fact_sales.count()


def test_insert_new_needs_a_key_and_is_idempotent(spark, small):
    tx = star.tag_batches(Q.read_input_table(spark, small, "sales_transactions"))
    store = WarehouseStore(spark, work_dir(spark, "test-dim"))
    cand = star.product_candidates(tx)
    with pytest.raises(ValueError):
        store.insert_new("dim_product", cand)
    with pytest.raises(ValueError):
        store.insert_new("dim_product", cand, "customer_id")
    first = store.insert_new("dim_product", cand, "product_id")
    assert first == cand.filter(F.col("product_id").isNotNull()).select("product_id").distinct().count()
    assert store.insert_new("dim_product", cand, "product_id") == 0


def test_previous_day_filter_reaches_the_scan(spark, small):
    store = WarehouseStore(spark, work_dir(spark, "test-scan"))
    load.warehouse_load(store, *Q.feeds(spark, small))
    plan = reports.daily_agent_product_revenue(store.warehouse(), dt.date(2024, 3, 1))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_identity_resolution_matches_union_find(spark):
    from tests.conftest import DATA
    path = f"{DATA}/odd"
    pairs = duck_rows(path, f"""
        SELECT {SQL._id('customer_id')} AS cid, lower(trim(cusomter_email)) AS email FROM sales_transactions""")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, email in pairs:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        if email:
            by_email.setdefault(email, []).append(cid)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    want = {cid: (min(g), len(g)) for g in groups.values() for cid in g}
    got = {r["customer_id"]: (r["person_id"], r["group_size"]) for r in Q.customer_identity_resolution(spark, path).collect()}
    assert got == want


def test_bucketed_store_joins_facts_without_shuffle(spark, small):
    import uuid
    from storeline.operators.warehouse import BucketedWarehouseStore
    tx, br, ag = Q.feeds(spark, small)
    db = f"wh_{uuid.uuid4().hex[:8]}"
    store = BucketedWarehouseStore(spark, db, buckets=4, location=work_dir(spark, "test-bucketed"))
    load.warehouse_load(store, tx, br, ag)
    load.warehouse_load(store, tx.filter(F.col("source_file").startswith("g2/")), br, ag)
    lazy = build_warehouse(tx, br, ag)
    for t in ["fact_sales", "dim_sales", "dim_product", "dim_customer", "dim_branch", "dim_agent"]:
        assert Counter(store.read(t).collect()) == Counter(lazy.table(t).collect()), t
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = reports.sale_detail_join(store.warehouse())
        assert joined.count() == reports.sale_detail_join(lazy).count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_stored_warehouse_serves_line_reports(spark, small):
    from storeline.operators import analytics
    tx, br, ag = Q.feeds(spark, small)
    store = WarehouseStore(spark, work_dir(spark, "test-lines"))
    load.warehouse_load(store, tx, br, ag)
    load.warehouse_load(store, tx.filter(F.col("source_file").startswith("g2/")), br, ag)
    stored, lazy = store.warehouse(), build_warehouse(tx, br, ag)
    for report in (analytics.customer_rfm, analytics.branch_daily_revenue, analytics.payment_mix_by_channel):
        assert Counter(report(stored).collect()) == Counter(report(lazy).collect()), report.__name__


def test_drops_merged_one_by_one_or_again_give_the_same_customers(spark, small):
    from storeline.functions.parsing import drop_number
    from storeline.operators.quality import dim_customer_upsert, merge_stored_customers
    from storeline.session import work_dir
    tx = spark.read.parquet(f"{small}/sales_transactions.parquet").withColumn("_n", drop_number("source_file")).persist()
    drops = sorted(r[0] for r in tx.select("_n").distinct().collect())
    middle = drops[len(drops) // 2]
    folder = work_dir(spark, "customers")
    for part in ("_n >= {}", "_n < {}", "_n >= {}"):
        table = merge_stored_customers(tx.filter(part.format(middle)).drop("_n"), folder)
    assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, dim_customer_upsert(tx.drop("_n")).collect()), key=str)


def test_quarantined_sales_stay_out_of_the_facts(spark, small):
    from storeline import queries as Q
    from storeline.operators.quality import split_transactions
    from storeline.operators.warehouse import WarehouseStore
    from storeline.plans.load import load_with_quarantine
    from storeline.session import work_dir
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    tx, branches, agents = Q.feeds(spark, small)
    for _ in range(2):
        load_with_quarantine(store, tx, branches, agents, f"{store.root}/bad")
    clean, bad = split_transactions(tx)
    assert spark.read.parquet(f"{store.root}/bad").count() == bad.count() > 0
    assert store.read("fact_sales").count() == clean.distinct().count()


def test_a_bucket_of_a_batch_is_one_file_however_many_tasks_write(spark):
    from storeline.operators.warehouse import BucketedWarehouseStore
    from storeline.schemas import FACT_COLUMNS
    location = work_dir(spark, "database")
    store = BucketedWarehouseStore(spark, "few_files_" + location[-12:], buckets=4, location=location)
    known = {"batch_id": F.lit("g1"), "transaction_id": F.col("id").cast("string")}
    rows = spark.range(0, 400, 1, 8).select(*[known.get(c, F.lit(1)).alias(c) for c in FACT_COLUMNS])
    for _ in range(2):
        store.write_batches("fact_sales", rows)
        assert store.read("fact_sales").count() == 400
        assert len(spark.table(store.name("fact_sales")).inputFiles()) == 4

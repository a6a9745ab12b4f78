"""Expected-result SQL (DuckDB dialect) for the named queries in ``storeline.queries``.

Each constant states what one query returns, over views named after the
input tables, so tests can compare the Spark result with an independent
engine.  Parameters are the queries' defaults (run date 2024-03-01, as-of
date 2024-04-01, load date 2024-07-01, load source 'source1').
"""

from storeline.operators.warehouse_sql import WAREHOUSE_CTES, _DATE, _id, _ts

_BLANK_HIRE_SQL = "NULLIF(hire_date, '')"

_RUN_DAY = "transaction_date >= TIMESTAMP '2024-02-29 00:00:00' AND transaction_date < TIMESTAMP '2024-03-01 00:00:00'"
_GROSS = "CAST(units * unit_price AS DECIMAL(38,2))"

DEDUPED_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM sales_transactions"

AGENTS_BLANK_HIRE_DATE_NULLED_SQL = (
    "SELECT sales_person_id, name, NULLIF(hire_date, '') AS hire_date, source_file FROM sales_agents")

TRANSACTION_KEYS_SQL = f"""
SELECT trim(transaction_id) AS transaction_id, {_id('customer_id')} AS customer_id,
  {_id('sales_agent_id')} AS sales_agent_id, {_id('branch_id')} AS branch_id,
  {_id('product_id')} AS product_id, source_file
FROM sales_transactions"""

TRANSACTION_TIMESTAMPS_SQL = f"SELECT transaction_id, {_ts('transaction_date')} AS transaction_ts FROM sales_transactions"

NULL_KEYS_PER_FEED_SQL = f"""
SELECT 'transactions' AS feed, 'transaction_id' AS key_column,
  CAST(count(*) FILTER (WHERE transaction_id IS NULL OR trim(transaction_id) = '') AS BIGINT) AS null_keys,
  count(*) FILTER (WHERE transaction_id IS NULL OR trim(transaction_id) = '') > 0 AS has_nulls FROM sales_transactions
UNION ALL
SELECT 'branches', 'branch_id', CAST(count(*) FILTER (WHERE {_id('branch_id')} IS NULL) AS BIGINT),
  count(*) FILTER (WHERE {_id('branch_id')} IS NULL) > 0 FROM branches
UNION ALL
SELECT 'agents', 'sales_person_id', CAST(count(*) FILTER (WHERE {_id('sales_person_id')} IS NULL) AS BIGINT),
  count(*) FILTER (WHERE {_id('sales_person_id')} IS NULL) > 0 FROM sales_agents"""

AUDIT_STAMPED_AGENTS_SQL = "SELECT *, DATE '2024-07-01' AS load_date, 'source1' AS load_source FROM sales_agents"

_OFFER = ("(CASE WHEN lower(trim(offer_1)) = 'true' THEN '1' WHEN lower(trim(offer_2)) = 'true' THEN '2' "
          "WHEN lower(trim(offer_3)) = 'true' THEN '3' WHEN lower(trim(offer_4)) = 'true' THEN '4' "
          "WHEN lower(trim(offer_5)) = 'true' THEN '5' END)")

OFFER_CODES_SQL = f"SELECT transaction_id, {_OFFER} AS offer FROM sales_transactions"

PAID_PRICES_SQL = f"""
SELECT transaction_id, offer, unit_price,
  CAST(CASE offer WHEN '1' THEN unit_price * 0.15 WHEN '2' THEN unit_price * 0.25 WHEN '3' THEN unit_price * 0.35
    WHEN '4' THEN unit_price * 0.45 WHEN '5' THEN unit_price * 0.50 ELSE unit_price END AS DECIMAL(38,4))
    AS total_paid_price_after_discount
FROM (SELECT transaction_id, {_OFFER} AS offer, TRY_CAST(trim(unit_price) AS DECIMAL(18,2)) AS unit_price
      FROM sales_transactions)"""

NEWEST_DROP_FACT_ROWS_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, customer_id, sales_agent_id, branch_id, product_id, offer, units, unit_price,
  total_paid_price_after_discount
FROM priced WHERE drop_no = (SELECT max(drop_no) FROM tx)"""

STORED_FACT_SALES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_sales"
STORED_DIM_SALES_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_sales"
STORED_DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
STORED_DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
STORED_DIM_BRANCH_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_branch"
STORED_DIM_AGENT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_agent"
SALES_STAR_JOIN_SQL = WAREHOUSE_CTES + "SELECT * FROM star"

FACT_ROWS_PER_PRODUCT_SQL = WAREHOUSE_CTES + """
SELECT a.product_id, a.fact_rows, p.product_name, p.product_category, p.load_date, p.load_source
FROM (SELECT product_id, count(*) AS fact_rows FROM fact_sales WHERE product_id IS NOT NULL GROUP BY 1) a
JOIN dim_product p ON a.product_id = p.product_id"""

SALE_DETAILS_WITH_FACTS_SQL = WAREHOUSE_CTES + """
SELECT s.batch_id, s.transaction_id, s.is_online, s.shipping_address, f.units, f.unit_price,
  f.total_paid_price_after_discount
FROM dim_sales s JOIN fact_sales f ON s.batch_id = f.batch_id AND s.transaction_id = f.transaction_id"""

LINE_AMOUNTS_SQL = WAREHOUSE_CTES + f"SELECT batch_id, transaction_id, {_GROSS} AS total_sales_amount FROM fact_sales"

PREVIOUS_DAY_SALES_SQL = WAREHOUSE_CTES + f"""
SELECT batch_id, transaction_id, transaction_date, is_online, payment_method, shipping_address
FROM dim_sales WHERE {_RUN_DAY}"""

ONLINE_SALES_SQL = WAREHOUSE_CTES + """
SELECT batch_id, transaction_id, transaction_date, is_online, payment_method, shipping_address
FROM dim_sales WHERE is_online"""

WAREHOUSE_ROW_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales
UNION ALL SELECT 'dim_sales', count(*) FROM dim_sales
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_branch', count(*) FROM dim_branch
UNION ALL SELECT 'dim_agent', count(*) FROM dim_agent
UNION ALL SELECT 'sales_star_join', count(*) FROM star"""

DAILY_AGENT_PRODUCT_REVENUE_SQL = WAREHOUSE_CTES + f"""
SELECT sales_agent_name, product_name, CAST(sum(total_paid_price_after_discount) AS DECIMAL(38,4)) AS total_revenue
FROM star WHERE {_RUN_DAY} GROUP BY 1, 2"""

DAILY_REVENUE_EVERY_DAY_SQL = WAREHOUSE_CTES + """
SELECT CAST(transaction_date AS DATE) AS sales_date, sales_agent_name, product_name,
  CAST(sum(total_paid_price_after_discount) AS DECIMAL(38,4)) AS total_revenue
FROM star WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3"""

BEST_SELLING_PRODUCTS_SQL = WAREHOUSE_CTES + f"""
SELECT a.product_id, a.total_sales_amount, p.product_name, p.product_category, p.load_date, p.load_source
FROM (SELECT product_id, CAST(sum({_GROSS}) AS DECIMAL(38,2)) AS total_sales_amount FROM fact_sales GROUP BY 1) a
JOIN dim_product p ON a.product_id = p.product_id
ORDER BY total_sales_amount DESC NULLS LAST, product_id"""

OFFER_REDEMPTIONS_SQL = WAREHOUSE_CTES + """
SELECT offer, count(offer) AS total_redemptions FROM fact_sales GROUP BY 1
ORDER BY total_redemptions DESC, offer NULLS LAST"""

OFFER_REDEMPTIONS_PER_PRODUCT_SQL = WAREHOUSE_CTES + """
SELECT a.product_id, a.offer, a.total_redemptions, p.product_name, p.product_category, p.load_date, p.load_source
FROM (SELECT product_id, offer, count(offer) AS total_redemptions FROM fact_sales GROUP BY 1, 2) a
JOIN dim_product p ON a.product_id = p.product_id
ORDER BY total_redemptions DESC, product_id, offer NULLS LAST"""

LOWEST_ONLINE_SALES_SQL = WAREHOUSE_CTES + """
SELECT s.shipping_address, CAST(sum(f.unit_price) AS DECIMAL(38,2)) AS total_online_sales
FROM dim_sales s JOIN fact_sales f ON s.batch_id = f.batch_id AND s.transaction_id = f.transaction_id
WHERE s.is_online GROUP BY 1 ORDER BY total_online_sales NULLS FIRST, shipping_address NULLS LAST"""

MARKETING_REPORT_SIZES_SQL = WAREHOUSE_CTES + """
SELECT 'most_selling_products' AS report, count(*) AS rows_written
  FROM (SELECT DISTINCT f.product_id FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id)
UNION ALL SELECT 'most_redeemed_offers', count(*) FROM (SELECT DISTINCT offer FROM fact_sales)
UNION ALL SELECT 'most_redeemed_offers_per_product', count(*)
  FROM (SELECT DISTINCT f.product_id, f.offer FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id)
UNION ALL SELECT 'lowest_cities_online_sales', count(*) FROM (SELECT DISTINCT s.shipping_address
  FROM dim_sales s JOIN fact_sales f ON s.batch_id = f.batch_id AND s.transaction_id = f.transaction_id
  WHERE s.is_online)"""

CUSTOMER_RFM_SQL = WAREHOUSE_CTES + f"""
SELECT customer_id, max(transaction_date) AS last_purchase,
  CAST(date_diff('day', CAST(max(transaction_date) AS DATE), DATE '2024-04-01') AS INTEGER) AS recency_days,
  count(DISTINCT CAST(transaction_date AS DATE)) AS purchase_days, count(*) AS sales,
  CAST(sum({_GROSS}) AS DECIMAL(38,2)) AS gross_amount,
  CAST(sum(total_paid_price_after_discount) AS DECIMAL(38,4)) AS paid_amount
FROM priced WHERE customer_id IS NOT NULL AND transaction_date < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY 1"""

MONTHLY_RETENTION_SQL = WAREHOUSE_CTES + """,
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month
        FROM priced WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
coh AS (SELECT customer_id, min(activity_month) AS cohort_month FROM act GROUP BY 1)
SELECT cohort_month, activity_month, count(*) AS customers FROM act JOIN coh USING (customer_id) GROUP BY 1, 2"""

PAYMENT_MIX_SQL = WAREHOUSE_CTES + f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS sales_month, is_online,
  lower(trim(payment_method)) AS payment_method, count(*) AS sales, CAST(sum({_GROSS}) AS DECIMAL(38,2)) AS gross_amount
FROM priced GROUP BY 1, 2, 3"""

OFFER_EFFECTIVENESS_SQL = WAREHOUSE_CTES + f"""
SELECT p.product_category, f.offer, count(*) AS sales,
  CAST(sum(f.units) AS DOUBLE) / count(f.units) AS avg_units,
  CAST(sum(CAST(f.units * f.unit_price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS gross_amount,
  CAST(sum(f.total_paid_price_after_discount) AS DECIMAL(38,4)) AS paid_amount,
  CAST(sum(f.unit_price - f.total_paid_price_after_discount) AS DECIMAL(38,4)) AS discount_given
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2"""

BRANCH_DAILY_REVENUE_SQL = WAREHOUSE_CTES + f"""
SELECT l.branch_id, CAST(l.transaction_date AS DATE) AS sales_date, b.location, b.class, count(*) AS sales,
  CAST(sum(l.total_paid_price_after_discount) AS DECIMAL(38,4)) AS paid_revenue,
  CAST(sum(CAST(l.units * l.unit_price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS gross_amount
FROM priced l JOIN dim_branch b ON l.branch_id = b.branch_id
GROUP BY 1, 2, 3, 4"""

AGENT_MONTHLY_LEADERBOARD_SQL = WAREHOUSE_CTES + """,
m AS (SELECT l.sales_agent_id AS sales_person_id, CAST(date_trunc('month', l.transaction_date) AS DATE) AS sales_month,
        CAST(sum(l.total_paid_price_after_discount) AS DECIMAL(38,4)) AS paid_revenue, count(*) AS sales
      FROM priced l WHERE l.sales_agent_id IS NOT NULL AND l.transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT m.sales_month, m.sales_person_id, a.sales_agent_name, m.paid_revenue, m.sales,
  CAST(rank() OVER (PARTITION BY m.sales_month ORDER BY m.paid_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM m JOIN dim_agent a ON m.sales_person_id = a.sales_person_id"""

CATEGORY_REVENUE_ROLLUP_SQL = WAREHOUSE_CTES + f"""
SELECT CASE grouping(p.product_category, f.product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
  p.product_category, f.product_id, CAST(sum({_GROSS.replace('units', 'f.units').replace('unit_price', 'f.unit_price')}) AS DECIMAL(38,2)) AS gross_amount,
  count(*) AS sales
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY ROLLUP (p.product_category, f.product_id)"""

TOP_PRODUCTS_PER_CATEGORY_SQL = WAREHOUSE_CTES + f""",
best AS (SELECT a.product_id, a.total_sales_amount, p.product_name, p.product_category
  FROM (SELECT product_id, CAST(sum({_GROSS}) AS DECIMAL(38,2)) AS total_sales_amount FROM fact_sales GROUP BY 1) a
  JOIN dim_product p ON a.product_id = p.product_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category
    ORDER BY total_sales_amount DESC NULLS LAST, product_id) AS INTEGER) AS category_rank FROM best)
SELECT product_category, category_rank, product_id, product_name, total_sales_amount FROM ranked WHERE category_rank <= 10"""

_DROPNO = "TRY_CAST(regexp_extract(source_file, '(^|/)g([0-9]+)/[^/]*$', 2) AS BIGINT)"

NEWEST_TRANSACTION_DROP_SQL = f"""
SELECT * EXCLUDE (source_file) FROM sales_transactions
WHERE {_DROPNO} = (SELECT max({_DROPNO}) FROM sales_transactions)"""

LANDED_NEWEST_DROP_SQL = f"""
SELECT {', '.join(f"NULLIF({c}, '') AS {c}" for c in [
    'transaction_date', 'transaction_id', 'customer_id', 'customer_fname', 'cusomter_lname', 'cusomter_email',
    'sales_agent_id', 'branch_id', 'product_id', 'product_name', 'product_category', 'offer_1', 'offer_2',
    'offer_3', 'offer_4', 'offer_5', 'units', 'unit_price', 'is_online', 'payment_method', 'shipping_address'])},
  2024 AS "year", '183' AS "day", 14 AS "hour"
FROM sales_transactions WHERE {_DROPNO} = (SELECT max({_DROPNO}) FROM sales_transactions)"""


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def _bad_id(c: str) -> str:
    return f"CAST((NOT {_blank(c)} AND {_id(c)} IS NULL) AS INTEGER)"


def _bad_date(c: str) -> str:
    return f"CAST((NOT {_blank(c)} AND NOT coalesce(regexp_matches({c}, {_DATE}) AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL, false)) AS INTEGER)"


def _bad_flag(c: str) -> str:
    return f"CAST(({c} IS NOT NULL AND lower(trim({c})) NOT IN ('true', 'false')) AS INTEGER)"


def _quality(feed: str, table: str, key: str, ids: list[str], dates: list[str], flags: list[str]) -> str:
    bad_ids = " + ".join(_bad_id(c) for c in ids)
    bad_dates = " + ".join(_bad_date(c) for c in dates)
    bad_flags = " + ".join(_bad_flag(c) for c in flags) if flags else "0"
    drop = "'g' || regexp_extract(source_file, '(^|/)g([0-9]+)/[^/]*$', 2)"
    return f"""
SELECT '{feed}' AS feed, t."drop", count(*) AS "rows", count(*) - max(d.n) AS duplicate_rows,
  CAST(sum(CAST({_blank(key)} AS INTEGER)) AS BIGINT) AS null_keys,
  CAST(sum({bad_ids}) AS BIGINT) AS bad_ids, CAST(sum({bad_dates}) AS BIGINT) AS bad_dates,
  CAST(sum({bad_flags}) AS BIGINT) AS bad_flags
FROM (SELECT *, {drop} AS "drop" FROM {table}) t
JOIN (SELECT "drop", count(*) AS n FROM (SELECT DISTINCT *, {drop} AS "drop" FROM {table}) GROUP BY 1) d
  ON t."drop" = d."drop"
GROUP BY 1, 2"""


_QUARANTINE_REASON = f"""CASE
    WHEN {_blank('transaction_id')} THEN 'no_transaction_id'
    WHEN {' OR '.join(f"(NOT {_blank(c)} AND {_id(c)} IS NULL)" for c in ['customer_id', 'sales_agent_id', 'branch_id', 'product_id'])} THEN 'bad_id'
    WHEN {_id('product_id')} IS NULL THEN 'no_product'
    WHEN {_ts('transaction_date')} IS NULL THEN 'bad_date'
    WHEN TRY_CAST(trim(unit_price) AS DECIMAL(18,2)) IS NULL THEN 'bad_price'
    WHEN {_id('units', 'INTEGER')} IS NULL THEN 'bad_units' END"""

QUARANTINED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, source_file, reason FROM (
  SELECT transaction_id, source_file, {_QUARANTINE_REASON} AS reason
  FROM sales_transactions) WHERE reason IS NOT NULL"""

CURRENT_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_fname, customer_lname, customer_email, 'g' || CAST(drop_no AS VARCHAR) AS last_drop
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY drop_no DESC, customer_fname NULLS FIRST,
        customer_lname NULLS FIRST, customer_email NULLS FIRST) AS rn
      FROM (SELECT {_id('customer_id')} AS customer_id, {_DROPNO} AS drop_no, customer_fname,
              cusomter_lname AS customer_lname, cusomter_email AS customer_email FROM sales_transactions)
      WHERE customer_id IS NOT NULL) WHERE rn = 1"""

PRODUCT_VERSIONS_SQL = f"""
WITH per_drop AS (
  SELECT product_id, drop_no, product_name, product_category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, drop_no ORDER BY product_name NULLS FIRST,
             product_category NULLS FIRST) AS rn
    FROM (SELECT {_id('product_id')} AS product_id, {_DROPNO} AS drop_no, product_name, product_category
          FROM sales_transactions) WHERE product_id IS NOT NULL) WHERE rn = 1),
flagged AS (
  SELECT *, CASE WHEN lag(drop_no) OVER w IS NULL THEN 1
    WHEN (lag(product_name) OVER w IS NOT DISTINCT FROM product_name)
     AND (lag(product_category) OVER w IS NOT DISTINCT FROM product_category) THEN 0 ELSE 1 END AS is_new
  FROM per_drop WINDOW w AS (PARTITION BY product_id ORDER BY drop_no)),
versions AS (
  SELECT product_id, CAST(sum(is_new) OVER (PARTITION BY product_id ORDER BY drop_no) AS INTEGER) AS version,
    product_name, product_category, drop_no AS valid_from_drop, is_new FROM flagged)
SELECT product_id, version, product_name, product_category, valid_from_drop,
  lead(valid_from_drop) OVER (PARTITION BY product_id ORDER BY version) AS valid_to_drop,
  lead(valid_from_drop) OVER (PARTITION BY product_id ORDER BY version) IS NULL AS is_current
FROM versions WHERE is_new = 1"""

FIRST_COPY_OF_EACH_MESSAGE_SQL = """
SELECT "partition", "offset", decode(value) AS value, copies FROM (
  SELECT value, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
    arg_min("offset", ("timestamp", "partition", "offset")) AS "offset", count(*) AS copies
  FROM event_messages WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value)
UNION ALL
SELECT "partition", "offset", decode(value), 1 FROM event_messages
WHERE value IS NULL OR octet_length(value) = 0"""

DROP_QUALITY_SQL = " UNION ALL ".join([
    _quality("transactions", "sales_transactions", "transaction_id",
             ["customer_id", "sales_agent_id", "branch_id", "product_id"], ["transaction_date"],
             ["offer_1", "offer_2", "offer_3", "offer_4", "offer_5", "is_online"]),
    _quality("branches", "branches", "branch_id", ["branch_id"], ["establish_date"], []),
    _quality("agents", "sales_agents", "sales_person_id", ["sales_person_id"], ["hire_date"], []),
])

FIRST_TWO_DROPS_FACT_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_sales WHERE batch_id IN ('g1', 'g2')"

NEWEST_BATCH_FACT_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_sales WHERE drop_no = (SELECT max(drop_no) FROM tx)".replace(
    "SELECT * FROM fact_sales WHERE drop_no", "SELECT * EXCLUDE (drop_no) FROM (SELECT f.*, l.drop_no FROM fact_sales f "
    "JOIN (SELECT DISTINCT batch_id, drop_no FROM lines) l USING (batch_id)) WHERE drop_no")


# ---------------------------------------------------------------- events

_EVENT_TIME = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$'"


def _jstr(path: str) -> str:
    return f"json_extract_string(js, '{path}')"


EVENTS_CTES = f"""
WITH m AS (
  SELECT "partition", "offset", "timestamp" AS broker_timestamp, decode(value) AS v FROM event_messages),
j AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS js FROM m),
decoded AS (
  SELECT "partition", "offset", broker_timestamp, v, js IS NOT NULL AS is_object,
    {_jstr('$.eventType')} AS eventType, {_jstr('$.customerId')} AS customerId,
    {_jstr('$.productId')} AS productId, {_jstr('$.timestamp')} AS "timestamp",
    CASE WHEN json_type(js, '$.metadata') = 'OBJECT' THEN {_jstr('$.metadata.category')} END AS category,
    CASE WHEN json_type(js, '$.metadata') = 'OBJECT' THEN {_jstr('$.metadata.source')} END AS source,
    CASE WHEN json_type(js, '$.quantity') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(js, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(js, '$.totalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(js, '$.totalAmount') AS DOUBLE) END AS totalAmount,
    {_jstr('$.paymentMethod')} AS paymentMethod, {_jstr('$.recommendedProductId')} AS recommendedProductId,
    {_jstr('$.algorithm')} AS algorithm,
    js IS NOT NULL AND (
      (json_type(js, '$.quantity') IS NOT NULL AND json_type(js, '$.quantity') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
      OR (json_type(js, '$.totalAmount') IS NOT NULL AND json_type(js, '$.totalAmount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
      OR (json_type(js, '$.metadata') IS NOT NULL AND json_type(js, '$.metadata') NOT IN ('OBJECT', 'NULL'))) AS bad_field
  FROM j),
timed AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", {_EVENT_TIME})
    THEN TRY_CAST(regexp_replace("timestamp", 'Z$', '') AS TIMESTAMP) END AS event_time FROM decoded),
ev AS (
  SELECT "partition", "offset", broker_timestamp, eventType, customerId, productId, event_time,
    CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS event_hour, category, source,
    coalesce(quantity, 0) AS quantity, coalesce(totalAmount, 0.0) AS totalAmount, totalAmount AS amount,
    coalesce(paymentMethod, '') AS paymentMethod, coalesce(recommendedProductId, '') AS recommendedProductId,
    coalesce(algorithm, '') AS algorithm
  FROM timed)
"""

DECODED_EVENT_FIELDS_SQL = EVENTS_CTES + """
SELECT "partition", "offset", eventType, customerId, productId, "timestamp",
  CASE WHEN category IS NOT NULL OR source IS NOT NULL OR json_type(js, '$.metadata') = 'OBJECT'
       THEN {'category': category, 'source': source} END AS metadata,
  quantity, totalAmount, paymentMethod, recommendedProductId, algorithm
FROM decoded JOIN (SELECT "partition" AS p2, "offset" AS o2, js FROM j) jj ON p2 = "partition" AND o2 = "offset\""""

FLAT_EVENT_FIELDS_SQL = EVENTS_CTES + """
SELECT "partition", "offset", eventType, customerId, productId, "timestamp", category, source, quantity,
  totalAmount, paymentMethod, recommendedProductId, algorithm FROM decoded"""

EVENT_TIME_COLUMNS_SQL = EVENTS_CTES + 'SELECT "partition", "offset", event_time, event_date, event_hour FROM ev'

DEFAULTED_EVENTS_SQL = EVENTS_CTES + """
SELECT "partition", "offset", eventType, customerId, productId, event_time, category, source, quantity,
  totalAmount, paymentMethod, recommendedProductId, algorithm FROM ev"""

FLOAT_AMOUNTS_SQL = EVENTS_CTES + 'SELECT "partition", "offset", CAST(totalAmount AS FLOAT) AS totalAmount FROM ev'

ARCHIVE_ROWS_SQL = EVENTS_CTES + """
SELECT eventType, customerId, productId, event_time AS "timestamp", category, source, quantity,
  CAST(totalAmount AS FLOAT) AS totalAmount, paymentMethod, recommendedProductId, algorithm, event_date, event_hour
FROM ev"""

BROKER_RECORDS_SQL = 'SELECT "key", value, topic, "partition", "offset", "timestamp" FROM event_messages'

QUARANTINED_EVENTS_SQL = EVENTS_CTES + """
SELECT "partition", "offset", v AS raw_value, reason FROM (
  SELECT t."partition", t."offset", t.v, CASE
    WHEN t.v IS NULL THEN 'null_value'
    WHEN trim(t.v) = '' THEN 'empty_value'
    WHEN NOT t.is_object THEN 'malformed_json'
    WHEN t.bad_field THEN 'bad_field'
    WHEN t.event_time IS NULL THEN 'bad_timestamp'
    WHEN t.eventType IS NULL OR t.eventType NOT IN ('productView', 'addToCart', 'purchase', 'recommendationClick')
      THEN 'unknown_event_type' END AS reason
  FROM timed t) WHERE reason IS NOT NULL"""

LATE_EVENT_STATS_SQL = EVENTS_CTES + """,
d AS (SELECT event_date,
        (epoch_us(broker_timestamp) - epoch_us(event_time)) / 1000000.0 AS delay FROM ev WHERE event_time IS NOT NULL)
SELECT event_date, count(*) AS records, count(*) FILTER (WHERE delay > 3600) AS late_records,
  max(delay) AS max_delay_seconds, quantile_disc(delay, 0.5) AS p50_delay_seconds
FROM d GROUP BY 1"""

CONVERSION_FUNNEL_SQL = EVENTS_CTES + """
SELECT event_date, productId,
  count(*) FILTER (WHERE eventType = 'productView') AS views,
  count(*) FILTER (WHERE eventType = 'addToCart') AS carts,
  count(*) FILTER (WHERE eventType = 'purchase') AS purchases,
  count(*) FILTER (WHERE eventType = 'recommendationClick') AS recommendation_clicks,
  count(DISTINCT customerId) FILTER (WHERE eventType = 'productView') AS viewers,
  count(DISTINCT customerId) FILTER (WHERE eventType = 'addToCart') AS carters,
  count(DISTINCT customerId) FILTER (WHERE eventType = 'purchase') AS buyers
FROM ev WHERE event_time IS NOT NULL AND productId IS NOT NULL GROUP BY 1, 2"""

CART_ABANDONMENT_SQL = EVENTS_CTES + """,
k AS (SELECT * FROM ev WHERE customerId IS NOT NULL AND productId IS NOT NULL AND event_time IS NOT NULL),
carts AS (SELECT customerId, productId, event_time AS cart_time, max(quantity) AS quantity
          FROM k WHERE eventType = 'addToCart' GROUP BY 1, 2, 3)
SELECT c.customerId, c.productId, c.cart_time, c.quantity FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM k p WHERE p.eventType = 'purchase' AND p.customerId = c.customerId
  AND p.productId = c.productId AND p.event_time >= c.cart_time AND p.event_time <= c.cart_time + INTERVAL 24 HOUR)"""

RECOMMENDATION_CLICK_THROUGH_SQL = EVENTS_CTES + """,
k AS (SELECT * FROM ev WHERE event_time IS NOT NULL),
clicks AS (SELECT *, EXISTS (SELECT 1 FROM k p WHERE p.eventType = 'purchase' AND p.customerId = c.customerId
    AND p.productId = c.recommendedProductId AND p.event_time >= c.event_time
    AND p.event_time <= c.event_time + INTERVAL 24 HOUR) AS converted
  FROM k c WHERE c.eventType = 'recommendationClick')
SELECT event_date, algorithm, count(*) AS clicks, count(DISTINCT customerId) AS customers,
  count(*) FILTER (WHERE converted) AS conversions FROM clicks GROUP BY 1, 2"""

EVENTS_PER_MINUTE_SQL = EVENTS_CTES + """
SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
  eventType, count(*) AS events FROM ev WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""

PURCHASES_PER_HOUR_SQL = EVENTS_CTES + """
SELECT event_date, event_hour, count(*) AS purchases, sum(totalAmount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM ev WHERE event_time IS NOT NULL AND eventType = 'purchase' GROUP BY 1, 2"""

CUSTOMER_SESSIONS_SQL = EVENTS_CTES + """,
k AS (SELECT customerId, event_time, eventType, totalAmount, "partition", "offset" FROM ev
      WHERE event_time IS NOT NULL AND customerId IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
      THEN 1 ELSE 0 END AS is_new FROM k WINDOW w AS (PARTITION BY customerId ORDER BY event_time, "partition", "offset")),
s AS (SELECT *, sum(is_new) OVER (PARTITION BY customerId ORDER BY event_time, "partition", "offset"
      ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customerId, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE eventType = 'purchase') AS purchases,
  coalesce(sum(totalAmount) FILTER (WHERE eventType = 'purchase'), 0.0) AS purchase_amount
FROM s GROUP BY customerId, sid"""

PRODUCT_PAIRS_SQL = EVENTS_CTES + """,
b AS (SELECT DISTINCT customerId, event_date, productId FROM ev
      WHERE eventType = 'purchase' AND customerId IS NOT NULL AND productId IS NOT NULL AND event_date IS NOT NULL)
SELECT x.productId AS product_a, y.productId AS product_b, count(*) AS baskets
FROM b x JOIN b y ON x.customerId = y.customerId AND x.event_date = y.event_date AND x.productId < y.productId
GROUP BY 1, 2 HAVING count(*) >= 2"""


# ---------------------------------------------------------------- files, inserts and stream de-duplication

_TX_TEXT = ['transaction_date', 'transaction_id', 'customer_id', 'customer_fname', 'cusomter_lname', 'cusomter_email',
            'sales_agent_id', 'branch_id', 'product_id', 'product_name', 'product_category', 'offer_1', 'offer_2',
            'offer_3', 'offer_4', 'offer_5', 'units', 'unit_price', 'is_online', 'payment_method', 'shipping_address']
_CSV_TEXT = ", ".join(f"NULLIF({c}, '') AS {c}" for c in _TX_TEXT)

CSV_ROUND_TRIP_SQL = f"SELECT {_CSV_TEXT} FROM sales_transactions"

LANDED_NEWEST_DROP_STAMPED_SQL = f"""
SELECT {_CSV_TEXT}, DATE '2024-07-01' AS load_date, 'source1' AS load_source,
  2024 AS "year", '183' AS "day", 14 AS "hour"
FROM sales_transactions WHERE {_DROPNO} = (SELECT max({_DROPNO}) FROM sales_transactions)"""

PRODUCTS_AFTER_INSERT_SQL = f"""
WITH c AS (SELECT {_DROPNO} AS drop_no, {_id('product_id')} AS product_id, product_name, product_category,
             TIMESTAMP '2024-07-01 00:00:00' AS load_date, 'source1' AS load_source FROM sales_transactions),
stored AS (SELECT product_id, product_name, product_category, load_date, load_source FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY drop_no, load_date, product_name NULLS FIRST,
      product_category NULLS FIRST, load_source NULLS FIRST) AS rn
    FROM c WHERE drop_no % 2 = 0 AND product_id IS NOT NULL) WHERE rn = 1),
added AS (SELECT product_id, product_name, product_category, load_date, load_source FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_date, product_name NULLS FIRST,
      product_category NULLS FIRST, load_source NULLS FIRST) AS rn
    FROM c WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stored)) WHERE rn = 1)
SELECT * FROM stored UNION ALL SELECT * FROM added"""

_AGENT_CANDIDATES = (f"SELECT {_DROPNO} AS drop_no, {_id('sales_person_id')} AS sales_person_id, "
                     f"name AS sales_agent_name, {_ts(_BLANK_HIRE_SQL)} AS hire_date, "
                     "TIMESTAMP '2024-07-01 00:00:00' AS load_date, 'source1' AS load_source FROM sales_agents")

NEW_AGENT_KEYS_SQL = f"""
WITH c AS ({_AGENT_CANDIDATES}),
stored AS (SELECT sales_person_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_person_id ORDER BY sales_agent_name NULLS FIRST,
      hire_date NULLS FIRST) AS rn
    FROM c WHERE drop_no = (SELECT min(drop_no) FROM c) AND sales_person_id IS NOT NULL) WHERE rn = 1),
batch AS (SELECT DISTINCT sales_person_id, sales_agent_name, hire_date, load_date, load_source
          FROM c WHERE drop_no = (SELECT max(drop_no) FROM c))
SELECT * FROM batch b WHERE b.sales_person_id IS NULL
  OR NOT EXISTS (SELECT 1 FROM stored s WHERE s.sales_person_id = b.sales_person_id)"""

FIRST_COPIES_WITHIN_TEN_MINUTES_SQL = EVENTS_CTES + """,
r AS (SELECT "partition", "offset", "timestamp", value FROM event_messages),
keep AS (
  SELECT "partition", "offset" FROM (
    SELECT *, lag("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS prev
    FROM r WHERE value IS NOT NULL AND octet_length(value) > 0)
  WHERE prev IS NULL OR prev < "timestamp" - INTERVAL 10 MINUTE
  UNION ALL
  SELECT "partition", "offset" FROM r WHERE value IS NULL OR octet_length(value) = 0)
SELECT t."partition", t."offset", t.eventType, t.customerId, t.event_time
FROM timed t JOIN keep k ON t."partition" = k."partition" AND t."offset" = k."offset\""""


TRANSACTION_CORRECTIONS_SQL = f"""
WITH r AS (SELECT trim(transaction_id) AS transaction_id, {_DROPNO} AS drop_no, {_id('customer_id')} AS customer_id,
             {_id('product_id')} AS product_id, {_id('units', 'INTEGER')} AS units,
             TRY_CAST(trim(unit_price) AS DECIMAL(18,2)) AS unit_price FROM sales_transactions
           WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''),
v AS (SELECT transaction_id, count(*) AS versions FROM (
        SELECT DISTINCT transaction_id, customer_id, product_id, units, unit_price FROM r) GROUP BY 1),
f AS (SELECT transaction_id, units AS first_units FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY drop_no, units NULLS FIRST) AS rn FROM r) WHERE rn = 1),
l AS (SELECT transaction_id, units AS last_units FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY drop_no DESC, units NULLS FIRST) AS rn FROM r) WHERE rn = 1)
SELECT v.transaction_id, v.versions, count(DISTINCT r.drop_no) AS drops, min(r.drop_no) AS first_drop,
  max(r.drop_no) AS last_drop, any_value(f.first_units) AS first_units, any_value(l.last_units) AS last_units
FROM v JOIN r USING (transaction_id) JOIN f USING (transaction_id) JOIN l USING (transaction_id)
WHERE v.versions > 1 GROUP BY v.transaction_id, v.versions"""

LATE_SALES_BY_DROP_SQL = f"""
WITH r AS (SELECT {_DROPNO} AS drop_no, CAST({_ts('transaction_date')} AS DATE) AS sale_date FROM sales_transactions),
d AS (SELECT drop_no, sale_date, count(*) AS n FROM r WHERE sale_date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT drop_no, sale_date AS main_day FROM (SELECT *, row_number() OVER (PARTITION BY drop_no
        ORDER BY n DESC, sale_date DESC) AS rn FROM d) WHERE rn = 1),
e AS (SELECT drop_no, min(sale_date) AS earliest FROM d GROUP BY 1),
t AS (SELECT drop_no, count(*) AS sales, count(*) FILTER (WHERE sale_date IS NULL) AS undated_sales FROM r GROUP BY 1)
SELECT 'g' || CAST(t.drop_no AS VARCHAR) AS "drop", t.sales, t.undated_sales, m.main_day,
  CAST(coalesce((SELECT sum(n) FROM d WHERE d.drop_no = t.drop_no AND d.sale_date < m.main_day), 0) AS BIGINT) AS late_sales,
  CAST(date_diff('day', e.earliest, m.main_day) AS INTEGER) AS max_days_early
FROM t LEFT JOIN m USING (drop_no) LEFT JOIN e USING (drop_no)"""


# ---------------------------------------------------------------- ledger, reconciliation and targets

SALES_LEDGER_SQL = WAREHOUSE_CTES.replace(
    "FROM (SELECT DISTINCT * FROM tx)", f"FROM (SELECT DISTINCT * FROM tx WHERE {_QUARANTINE_REASON} IS NULL)") + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY drop_no DESC, transaction_date, customer_id NULLS FIRST,
    sales_agent_id NULLS FIRST, branch_id NULLS FIRST, product_id NULLS FIRST, offer NULLS FIRST, units, unit_price,
    total_paid_price_after_discount, is_online NULLS FIRST, payment_method NULLS FIRST, shipping_address NULLS FIRST) AS rn
  FROM priced)
SELECT transaction_id, transaction_date, customer_id, sales_agent_id, branch_id, product_id, offer, units, unit_price,
  total_paid_price_after_discount, is_online, payment_method, shipping_address, batch_id AS last_drop
FROM ranked WHERE rn = 1"""

REVENUE_RECONCILIATION_SQL = WAREHOUSE_CTES + """,
f AS (
  SELECT CAST(l.transaction_date AS DATE) AS sales_date, coalesce(l.total_paid_price_after_discount, 0) AS paid, l.sales_agent_id,
    l.transaction_date IS NULL OR l.transaction_id IS NULL OR a.sales_person_id IS NULL OR p.product_id IS NULL AS lost
  FROM priced l LEFT JOIN dim_agent a ON l.sales_agent_id = a.sales_person_id LEFT JOIN dim_product p ON l.product_id = p.product_id),
days AS (
  SELECT sales_date, sum(paid) AS fact_revenue, coalesce(sum(paid) FILTER (WHERE sales_agent_id IS NULL), 0) AS no_agent_revenue,
    coalesce(sum(paid) FILTER (WHERE sales_agent_id IS NOT NULL AND lost), 0) AS unmatched_revenue FROM f GROUP BY 1),
reported AS (SELECT CAST(transaction_date AS DATE) AS sales_date, sum(total_paid_price_after_discount) AS total FROM star
  WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT d.sales_date, fact_revenue, no_agent_revenue, unmatched_revenue, coalesce(r.total, 0) AS reported_revenue,
  coalesce(r.total, 0) - fact_revenue + no_agent_revenue + unmatched_revenue AS repeated_revenue
FROM days d LEFT JOIN reported r ON d.sales_date = r.sales_date"""

BRANCH_TARGET_ATTAINMENT_SQL = WAREHOUSE_CTES + """,
sales AS (
  SELECT l.branch_id, CAST(date_trunc('month', l.transaction_date) AS DATE) AS sales_month,
    coalesce(sum(l.total_paid_price_after_discount), 0) AS paid
  FROM priced l JOIN dim_branch b ON l.branch_id = b.branch_id WHERE l.transaction_date IS NOT NULL GROUP BY 1, 2),
targets AS (
  SELECT branch_id, CAST(date_trunc('month', target_month) AS DATE) AS sales_month, revenue_target,
    row_number() OVER (PARTITION BY branch_id, date_trunc('month', target_month)
      ORDER BY set_on DESC NULLS LAST, revenue_target DESC NULLS LAST) AS rn
  FROM branch_targets WHERE target_month IS NOT NULL)
SELECT branch_id, sales_month, b.location, coalesce(s.paid, 0) AS paid_revenue, t.revenue_target,
  CASE WHEN t.revenue_target > 0 THEN CAST(coalesce(s.paid, 0) AS DOUBLE) / t.revenue_target END AS attainment
FROM sales s FULL JOIN (SELECT * FROM targets WHERE rn = 1) t USING (branch_id, sales_month) LEFT JOIN dim_branch b USING (branch_id)"""

# Both sides have CTEs of their own, so each one is nested as a whole.
PRODUCT_INTEREST_AND_SALES_SQL = f"""
WITH seen AS ({EVENTS_CTES}
  SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, {_id('productId')} AS product_id,
    count(*) FILTER (WHERE eventType = 'productView') AS views, count(*) FILTER (WHERE eventType = 'addToCart') AS cart_adds,
    count(*) FILTER (WHERE eventType = 'purchase') AS stream_purchases
  FROM ev WHERE event_time IS NOT NULL AND {_id('productId')} IS NOT NULL AND eventType IN ('productView', 'addToCart', 'purchase')
  GROUP BY 1, 2),
sold AS ({WAREHOUSE_CTES}
  SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, product_id, count(*) AS sales, sum(units) AS units,
    sum({_GROSS}) AS gross FROM priced WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
names AS ({WAREHOUSE_CTES} SELECT product_id, product_name FROM dim_product)
SELECT week_start, product_id, product_name, coalesce(views, 0) AS views, coalesce(cart_adds, 0) AS cart_adds,
  coalesce(stream_purchases, 0) AS stream_purchases, coalesce(sales, 0) AS sales, coalesce(units, 0) AS units, coalesce(gross, 0) AS gross_amount
FROM seen FULL JOIN sold USING (week_start, product_id) LEFT JOIN names USING (product_id)"""

PURCHASES_PER_SOURCE_SQL = EVENTS_CTES + """,
buys AS (SELECT min("partition") AS p, min("offset") AS o, v, any_value(customerId) AS customerId, any_value(event_time) AS event_time,
  any_value(coalesce(totalAmount, 0)) AS amount FROM timed WHERE eventType = 'purchase' AND event_time IS NOT NULL GROUP BY v),
credited AS (
  SELECT b.*, e.source, row_number() OVER (PARTITION BY b.v ORDER BY e.event_time DESC NULLS LAST, e.source) AS rn
  FROM buys b LEFT JOIN ev e ON e.customerId = b.customerId AND e.eventType = 'productView' AND e.source IS NOT NULL
    AND e.event_time <= b.event_time AND e.event_time >= b.event_time - INTERVAL 7 DAY)
SELECT CAST(event_time AS DATE) AS event_date, source, count(*) AS purchases, count(DISTINCT customerId) AS customers, sum(amount) AS revenue
FROM credited WHERE rn = 1 GROUP BY 1, 2"""

SCANNED_FACT_TABLE_SQL = WAREHOUSE_CTES + "SELECT * EXCLUDE (batch_id), batch_id FROM fact_sales"

FINAL_SESSIONS_SQL = CUSTOMER_SESSIONS_SQL + """
HAVING max(event_time) + INTERVAL 30 MINUTE <= (SELECT max(event_time) FROM k) - INTERVAL 72 HOUR"""

EVENTS_PER_ARCHIVED_HOUR_SQL = EVENTS_CTES + "SELECT event_date, event_hour, count(*) AS records, 1 AS files FROM ev GROUP BY 1, 2"

EVENT_FIELDS_AND_TYPES_SQL = EVENTS_CTES + """,
top AS (SELECT broker_timestamp, js, unnest(json_keys(js)) AS k FROM j WHERE js IS NOT NULL),
found AS (
  SELECT broker_timestamp, k AS field, json_type(js, '$."' || k || '"') AS t FROM top
  UNION ALL
  SELECT broker_timestamp, 'metadata.' || k, json_type(js, '$.metadata."' || k || '"')
  FROM (SELECT broker_timestamp, js, unnest(json_keys(js, '$.metadata')) AS k FROM j WHERE json_type(js, '$.metadata') = 'OBJECT')),
typed AS (
  SELECT field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type, broker_timestamp,
    CASE WHEN field IN ('quantity', 'totalAmount') THEN 'number' WHEN field = 'metadata' THEN 'object'
      WHEN field IN ('eventType', 'customerId', 'productId', 'timestamp', 'paymentMethod', 'recommendedProductId', 'algorithm',
        'metadata.category', 'metadata.source') THEN 'string' END AS declared FROM found)
SELECT field, json_type, CASE WHEN declared IS NULL THEN 'unknown' WHEN json_type NOT IN (declared, 'null') THEN 'wrong_type' ELSE 'declared' END
  AS status, count(*) AS messages, min(broker_timestamp) AS first_seen, max(broker_timestamp) AS last_seen
FROM typed GROUP BY 1, 2, 3"""

# Every report is computed from scratch for each drop and compared with the one before.
DAILY_REPORT_CORRECTIONS_SQL = WAREHOUSE_CTES + f""",
agent_drops AS (SELECT {_id('sales_person_id')} AS id, {_DROPNO} AS drop_no FROM sales_agents),
drops AS (SELECT drop_no, lag(drop_no) OVER (ORDER BY drop_no) AS before FROM (SELECT drop_no FROM tx UNION SELECT drop_no FROM agent_drops)),
parts AS (
  SELECT CAST(s.transaction_date AS DATE) AS sales_date, a.sales_agent_name, p.product_name, f.total_paid_price_after_discount AS paid,
    CAST(substr(f.batch_id, 2) AS BIGINT) AS came, (SELECT min(drop_no) FROM agent_drops d WHERE d.id = f.sales_agent_id) AS known
  FROM fact_sales f JOIN dim_sales s ON f.batch_id = s.batch_id AND f.transaction_id = s.transaction_id
  JOIN dim_agent a ON f.sales_agent_id = a.sales_person_id JOIN dim_product p ON f.product_id = p.product_id
  WHERE s.transaction_date IS NOT NULL),
reports AS (
  SELECT d.drop_no, sales_date, sales_agent_name, product_name, sum(paid) AS total
  FROM drops d JOIN parts x ON x.came <= d.drop_no AND x.known <= d.drop_no GROUP BY ALL)
SELECT 'g' || d.drop_no AS "drop", r.sales_date, r.sales_agent_name, r.product_name, b.total AS previous_revenue, r.total AS total_revenue
FROM reports r JOIN drops d ON r.drop_no = d.drop_no
LEFT JOIN reports b ON b.drop_no = d.before AND b.sales_date = r.sales_date AND b.sales_agent_name IS NOT DISTINCT FROM r.sales_agent_name
  AND b.product_name IS NOT DISTINCT FROM r.product_name
WHERE (d.before, r.sales_date) IN (SELECT (drop_no, sales_date) FROM reports)
  AND (b.drop_no IS NULL OR b.total IS DISTINCT FROM r.total)"""

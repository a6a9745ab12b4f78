"""Expected-result SQL (DuckDB dialect) for the warehouse tables, used to test the Spark build.

``WAREHOUSE_CTES`` defines ``tx`` (raw rows tagged with their drop), ``lines``
(parsed, de-duplicated sale lines), ``fact_sales``, ``dim_sales`` and the four
dimensions over views named after the input tables.  Report SQL appends a
final SELECT to it.
"""

_WHOLE = r"'^([+-]?[0-9]+)(\.0*)?$'"
_DATE = r"'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$'"
_DROP = r"'(^|/)g([0-9]+)/[^/]*$'"


def _id(c: str, t: str = "BIGINT") -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(trim({c}), {_WHOLE}, 1), '') AS {t})"


def _ts(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {_DATE}) THEN TRY_CAST({c} AS TIMESTAMP) END)"


def _flag(c: str) -> str:
    return f"(CASE lower(trim({c})) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def _tag(table: str) -> str:
    return (f"SELECT *, 'g' || regexp_extract(source_file, {_DROP}, 2) AS batch_id, "
            f"TRY_CAST(regexp_extract(source_file, {_DROP}, 2) AS BIGINT) AS drop_no FROM {table}")


_OFFER = ("(CASE WHEN lower(trim(offer_1)) = 'true' THEN '1' WHEN lower(trim(offer_2)) = 'true' THEN '2' "
          "WHEN lower(trim(offer_3)) = 'true' THEN '3' WHEN lower(trim(offer_4)) = 'true' THEN '4' "
          "WHEN lower(trim(offer_5)) = 'true' THEN '5' END)")

_BLANK_HIRE = "NULLIF(hire_date, '')"
_AUDIT = "TIMESTAMP '2024-07-01 00:00:00' AS load_date, 'source1' AS load_source"


def _first(key: str, cols: list[str], source: str) -> str:
    order = ", ".join(["drop_no", "load_date NULLS FIRST"] + [f"{c} NULLS FIRST" for c in cols if c not in (key, "load_date")])
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
            f"FROM ({source}) WHERE {key} IS NOT NULL) WHERE rn = 1")


WAREHOUSE_CTES = f"""
WITH tx AS ({_tag('sales_transactions')}),
lines AS (
  SELECT batch_id, drop_no, trim(transaction_id) AS transaction_id,
    {_id('customer_id')} AS customer_id, {_id('sales_agent_id')} AS sales_agent_id,
    {_id('branch_id')} AS branch_id, {_id('product_id')} AS product_id,
    {_OFFER} AS offer, {_id('units', 'INTEGER')} AS units,
    TRY_CAST(trim(unit_price) AS DECIMAL(18,2)) AS unit_price,
    {_ts('transaction_date')} AS transaction_date, {_flag('is_online')} AS is_online,
    payment_method, shipping_address
  FROM (SELECT DISTINCT * FROM tx)
),
priced AS (
  SELECT *, CAST(CASE offer WHEN '1' THEN unit_price * 0.15 WHEN '2' THEN unit_price * 0.25
      WHEN '3' THEN unit_price * 0.35 WHEN '4' THEN unit_price * 0.45 WHEN '5' THEN unit_price * 0.50
      ELSE unit_price END AS DECIMAL(38,4)) AS total_paid_price_after_discount
  FROM lines
),
fact_sales AS (
  SELECT batch_id, transaction_id, customer_id, sales_agent_id, branch_id, product_id, offer,
         units, unit_price, total_paid_price_after_discount FROM priced
),
dim_sales AS (
  SELECT batch_id, transaction_id, transaction_date, is_online, payment_method, shipping_address, {_AUDIT}
  FROM priced
),
dim_product AS ({_first('product_id', ['product_id', 'product_name', 'product_category', 'load_date', 'load_source'],
    f"SELECT drop_no, {_id('product_id')} AS product_id, product_name, product_category, {_AUDIT} FROM tx")}),
dim_customer AS ({_first('customer_id', ['customer_id', 'customer_fname', 'customer_lname', 'customer_email', 'load_date', 'load_source'],
    f"SELECT drop_no, {_id('customer_id')} AS customer_id, customer_fname, cusomter_lname AS customer_lname, "
    f"cusomter_email AS customer_email, {_AUDIT} FROM tx")}),
dim_branch AS ({_first('branch_id', ['branch_id', 'location', 'establish_date', 'class', 'load_date', 'load_source'],
    f"SELECT drop_no, {_id('branch_id')} AS branch_id, location, {_ts('establish_date')} AS establish_date, class, {_AUDIT} "
    f"FROM ({_tag('branches')})")}),
dim_agent AS ({_first('sales_person_id', ['sales_person_id', 'sales_agent_name', 'hire_date', 'load_date', 'load_source'],
    f"SELECT drop_no, {_id('sales_person_id')} AS sales_person_id, name AS sales_agent_name, "
    f"{_ts(_BLANK_HIRE)} AS hire_date, {_AUDIT} FROM ({_tag('sales_agents')})")}),
star AS (
  SELECT a.sales_agent_name, p.product_name, f.total_paid_price_after_discount, s.transaction_date
  FROM fact_sales f
  JOIN dim_sales s ON f.batch_id = s.batch_id AND f.transaction_id = s.transaction_id
  JOIN dim_agent a ON f.sales_agent_id = a.sales_person_id
  JOIN dim_product p ON f.product_id = p.product_id
)
"""

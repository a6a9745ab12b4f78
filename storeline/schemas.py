"""Declared schemas of the feeds, the warehouse tables and the event topic."""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction feed columns in file order.  Two headers are misspelt at the
# source and are accepted as delivered; the warehouse stores corrected names.
TRANSACTION_COLUMNS = [
    "transaction_date", "transaction_id", "customer_id", "customer_fname",
    "cusomter_lname", "cusomter_email", "sales_agent_id", "branch_id",
    "product_id", "product_name", "product_category",
    "offer_1", "offer_2", "offer_3", "offer_4", "offer_5",
    "units", "unit_price", "is_online", "payment_method", "shipping_address",
]
BRANCH_COLUMNS = ["branch_id", "location", "establish_date", "class"]
AGENT_COLUMNS = ["sales_person_id", "name", "hire_date"]

FEED_COLUMNS = {
    "transactions": TRANSACTION_COLUMNS,
    "branches": BRANCH_COLUMNS,
    "agents": AGENT_COLUMNS,
}

# Table name of each feed in an input folder, and the file-name stem of its drops.
FEED_TABLES = {
    "transactions": "sales_transactions",
    "branches": "branches",
    "agents": "sales_agents",
}

# Key column of each feed.
FEED_KEYS = {
    "transactions": "transaction_id",
    "branches": "branch_id",
    "agents": "sales_person_id",
}


def all_string_schema(columns: list[str]) -> T.StructType:
    """A nullable all-string schema; feeds are read as text and typed later."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


FEED_SCHEMAS = {feed: all_string_schema(cols) for feed, cols in FEED_COLUMNS.items()}

PRICE_TYPE = T.DecimalType(18, 2)
PAID_TYPE = T.DecimalType(38, 4)
AMOUNT_TYPE = T.DecimalType(38, 2)

FACT_COLUMNS = [
    "batch_id", "transaction_id", "customer_id", "sales_agent_id", "branch_id",
    "product_id", "offer", "units", "unit_price", "total_paid_price_after_discount",
]
DIM_SALES_COLUMNS = [
    "batch_id", "transaction_id", "transaction_date", "is_online",
    "payment_method", "shipping_address", "load_date", "load_source",
]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "product_category", "load_date", "load_source"]
DIM_CUSTOMER_COLUMNS = [
    "customer_id", "customer_fname", "customer_lname", "customer_email",
    "load_date", "load_source",
]
DIM_BRANCH_COLUMNS = ["branch_id", "location", "establish_date", "class", "load_date", "load_source"]
DIM_AGENT_COLUMNS = ["sales_person_id", "sales_agent_name", "hire_date", "load_date", "load_source"]

DIMENSION_KEYS = {
    "dim_product": "product_id",
    "dim_customer": "customer_id",
    "dim_branch": "branch_id",
    "dim_agent": "sales_person_id",
}
DIMENSION_COLUMNS = {
    "dim_product": DIM_PRODUCT_COLUMNS,
    "dim_customer": DIM_CUSTOMER_COLUMNS,
    "dim_branch": DIM_BRANCH_COLUMNS,
    "dim_agent": DIM_AGENT_COLUMNS,
}

# The event JSON: one all-nullable superset of the four event shapes.
METADATA_SCHEMA = T.StructType([
    T.StructField("category", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
])
EVENT_SCHEMA = T.StructType([
    T.StructField("eventType", T.StringType(), True),
    T.StructField("customerId", T.StringType(), True),
    T.StructField("productId", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("metadata", METADATA_SCHEMA, True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("totalAmount", T.DoubleType(), True),
    T.StructField("paymentMethod", T.StringType(), True),
    T.StructField("recommendedProductId", T.StringType(), True),
    T.StructField("algorithm", T.StringType(), True),
])
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# The four event types a producer sends.
EVENT_TYPES = ["productView", "addToCart", "purchase", "recommendationClick"]

# Broker record layout of the topic (as a Kafka source delivers it).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

ARCHIVE_COLUMNS = [
    "eventType", "customerId", "productId", "timestamp", "category", "source",
    "quantity", "totalAmount", "paymentMethod", "recommendedProductId",
    "algorithm", "event_date", "event_hour",
]

# Archive rows with their types, as read back from the archive.
ARCHIVE_SCHEMA = T.StructType([T.StructField(name, {
    "timestamp": T.TimestampNTZType(), "quantity": T.IntegerType(), "totalAmount": T.FloatType(), "event_date": T.DateType(),
    "event_hour": T.IntegerType()}.get(name, T.StringType())) for name in ARCHIVE_COLUMNS])

# The sales ledger: one row per transaction, with the last drop that delivered it.
LEDGER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("sales_agent_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("offer", T.StringType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("total_paid_price_after_discount", T.DecimalType(38, 4)),
    T.StructField("is_online", T.BooleanType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_address", T.StringType()),
    T.StructField("last_drop", T.StringType()),
])

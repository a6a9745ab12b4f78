"""Star-schema builders: parsed sale lines, fact rows, sale details and dimension rows.

Products and customers have no feed of their own; they are cut out of the
denormalised transaction feed.  Dimensions are insert-only: a key keeps the
row of the first drop that delivered it, and within that drop its smallest
row, so a later rename never overwrites the stored one.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.parsing import (
    drop_name, drop_number, parse_date_text, parse_flag, parse_id, parse_int, parse_price, wall_clock,
)
from storeline.functions.pricing import offer_code, paid_price
from storeline.schemas import (
    DIM_AGENT_COLUMNS, DIM_BRANCH_COLUMNS, DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS,
    DIM_SALES_COLUMNS, FACT_COLUMNS,
)

DEFAULT_LOAD_DATE = dt.date(2024, 7, 1)
DEFAULT_LOAD_SOURCE = "source1"


def _audit(rows: DataFrame, load_date: dt.date, load_source: str) -> list[Column]:
    """``load_date`` and ``load_source`` as stamped on landed rows, else the given ones."""
    given = {"load_date": wall_clock(load_date), "load_source": F.lit(load_source)}
    kind = {"load_date": "timestamp_ntz", "load_source": "string"}
    return [(F.coalesce(F.col(c).cast(kind[c]), v) if c in rows.columns else v).alias(c) for c, v in given.items()]


def tag_batches(feed_rows: DataFrame, batch_id: str | None = None,
                source_col: str = "source_file") -> DataFrame:
    """Add ``batch_id`` ('g<N>') and ``drop_no`` (N) to raw feed rows.

    Without ``batch_id`` both come from each row's source file folder (rows
    that already carry both columns are returned as they are); with it (a
    landed hour whose drop name is known) every row gets that batch.
    """
    if batch_id is None and {"batch_id", "drop_no"} <= set(feed_rows.columns):
        return feed_rows
    if batch_id is None:
        return feed_rows.withColumns({"batch_id": drop_name(source_col), "drop_no": drop_number(source_col)})
    m = re.fullmatch(r"g([0-9]+)", batch_id)
    if m is None:
        raise ValueError(f"batch id must look like g<N>, got {batch_id!r}")
    return feed_rows.withColumns({"batch_id": F.lit(batch_id), "drop_no": F.lit(int(m.group(1))).cast("bigint")})


def sale_lines(transactions: DataFrame, factors: Mapping[str, str] | None = None,
               offer_rule: str = "true", price_basis: str = "rate") -> DataFrame:
    """Parse batch-tagged transaction rows (see ``tag_batches``) into typed sale lines.

    One output row per input row; the caller removes exact duplicates first.
    Carries every fact and sale-detail column plus ``drop_no``.
    """
    offer = offer_code(rule=offer_rule)
    lines = transactions.select(
        F.col("batch_id"),
        F.col("drop_no"),
        F.trim("transaction_id").alias("transaction_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_id("sales_agent_id").alias("sales_agent_id"),
        parse_id("branch_id").alias("branch_id"),
        parse_id("product_id").alias("product_id"),
        offer.alias("offer"),
        parse_int("units").alias("units"),
        parse_price("unit_price").alias("unit_price"),
        parse_date_text("transaction_date").alias("transaction_date"),
        parse_flag("is_online").alias("is_online"),
        "payment_method",
        "shipping_address",
        *[c for c in ("load_date", "load_source") if c in transactions.columns],
    )
    return lines.withColumn(
        "total_paid_price_after_discount",
        paid_price(F.col("unit_price"), F.col("offer"), factors, price_basis, F.col("units")))


def fact_rows(lines: DataFrame, with_batch: bool = True) -> DataFrame:
    """fact_sales rows: keys, offer and measures, no audit columns and no distinct."""
    cols = FACT_COLUMNS if with_batch else FACT_COLUMNS[1:]
    return lines.select(*cols)


def dim_sales_rows(lines: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE,
                   load_source: str = DEFAULT_LOAD_SOURCE) -> DataFrame:
    """dim_sales rows: each sale line's date, channel, payment and address, stamped."""
    own = [c for c in DIM_SALES_COLUMNS if c not in ("load_date", "load_source")]
    return lines.select(*own, *_audit(lines, load_date, load_source)).select(*DIM_SALES_COLUMNS)


def product_candidates(transactions: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE,
                       load_source: str = DEFAULT_LOAD_SOURCE) -> DataFrame:
    """Product rows cut from the transaction feed, with the drop they came in."""
    return transactions.select(
        F.col("drop_no"),
        parse_id("product_id").alias("product_id"),
        "product_name", "product_category",
        *_audit(transactions, load_date, load_source),
    )


def customer_candidates(transactions: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE,
                        load_source: str = DEFAULT_LOAD_SOURCE) -> DataFrame:
    """Customer rows cut from the transaction feed, with corrected column names."""
    return transactions.select(
        F.col("drop_no"),
        parse_id("customer_id").alias("customer_id"),
        "customer_fname",
        F.col("cusomter_lname").alias("customer_lname"),
        F.col("cusomter_email").alias("customer_email"),
        *_audit(transactions, load_date, load_source),
    )


def branch_candidates(branches: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE,
                      load_source: str = DEFAULT_LOAD_SOURCE) -> DataFrame:
    """Branch rows with typed key and establish date."""
    return branches.select(
        F.col("drop_no"),
        parse_id("branch_id").alias("branch_id"),
        "location",
        parse_date_text("establish_date").alias("establish_date"),
        "class",
        *_audit(branches, load_date, load_source),
    )


def agent_candidates(agents: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE,
                     load_source: str = DEFAULT_LOAD_SOURCE) -> DataFrame:
    """Agent rows: blank hire dates nulled, ``name`` renamed, typed key and hire date."""
    return agents.select(
        F.col("drop_no"),
        parse_id("sales_person_id").alias("sales_person_id"),
        F.col("name").alias("sales_agent_name"),
        parse_date_text(F.nullif(F.col("hire_date"), F.lit(""))).alias("hire_date"),
        *_audit(agents, load_date, load_source),
    )


DIMENSION_BUILDERS = {
    "dim_product": (product_candidates, "product_id", DIM_PRODUCT_COLUMNS),
    "dim_customer": (customer_candidates, "customer_id", DIM_CUSTOMER_COLUMNS),
    "dim_branch": (branch_candidates, "branch_id", DIM_BRANCH_COLUMNS),
    "dim_agent": (agent_candidates, "sales_person_id", DIM_AGENT_COLUMNS),
}


def first_delivery(candidates: DataFrame, key: str, columns: list[str],
                   order_col: str | None = "drop_no") -> DataFrame:
    """One row per non-NULL key: the first drop's smallest row.

    Rows are ordered by (``order_col``, load_date, then the other columns in
    order), NULLs first.  ``min`` over a struct is a combinable aggregate, so
    Spark reduces each key map-side before the shuffle and a hot key costs one
    row per task, not one row per sale.
    """
    others = [c for c in columns if c not in (key, "load_date")]
    order = ([order_col] if order_col else []) + ["load_date"] + others
    rows = candidates.filter(F.col(key).isNotNull())
    if order_col:
        earliest = F.when(F.count_if(F.col(order_col).isNull()) == 0, F.min(order_col))
        rows = rows.groupBy(key, "load_date", *others).agg(earliest.alias(order_col))
    else:
        rows = rows.select(key, *order).distinct()
    picked = (rows.groupBy(key)
              .agg(F.min(F.struct(*order)).alias("_row")))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns if c != key]).select(*columns)

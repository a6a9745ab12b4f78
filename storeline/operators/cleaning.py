"""Cleaning of raw feed rows: dedupe, blanks, typed keys and dates, audit columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.parsing import parse_date_text, parse_id


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows; NULL equals NULL, text compares byte for byte.

    Keep ``source_file`` (or the batch column) in ``df`` so a row re-delivered in
    another drop survives once per drop.
    """
    return df.dropDuplicates()


def blank_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn exactly-empty strings into NULL in ``columns``; no trimming."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def cast_keys(transactions: DataFrame) -> DataFrame:
    """Transaction ids: trimmed text key plus four 64-bit integer ids."""
    return transactions.select(
        F.trim("transaction_id").alias("transaction_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_id("sales_agent_id").alias("sales_agent_id"),
        parse_id("branch_id").alias("branch_id"),
        parse_id("product_id").alias("product_id"),
        "source_file",
    )


def cast_timestamps(transactions: DataFrame) -> DataFrame:
    """Transaction dates parsed to timestamps; unreadable text gives NULL."""
    return transactions.select(
        "transaction_id",
        parse_date_text("transaction_date").alias("transaction_ts"),
    )


def null_key_check(transactions: DataFrame, branches: DataFrame, agents: DataFrame) -> DataFrame:
    """Per feed, how many raw rows have a NULL key after parsing.  Removes nothing.

    The transaction key is text (NULL or blank after trimming counts); branch
    and agent keys are NULL when they do not parse as integers.
    """
    def one(feed: str, df: DataFrame, key: str, is_null) -> DataFrame:
        return df.agg(F.count_if(is_null).alias("null_keys")).select(
            F.lit(feed).alias("feed"), F.lit(key).alias("key_column"),
            F.col("null_keys"), (F.col("null_keys") > 0).alias("has_nulls"))

    tx_null = F.col("transaction_id").isNull() | (F.trim("transaction_id") == "")
    return (one("transactions", transactions, "transaction_id", tx_null)
            .unionByName(one("branches", branches, "branch_id", parse_id("branch_id").isNull()))
            .unionByName(one("agents", agents, "sales_person_id", parse_id("sales_person_id").isNull())))


def audit_stamp(df: DataFrame, load_date: dt.date = dt.date(2024, 7, 1),
                load_source: str = "source1") -> DataFrame:
    """Add the constant audit columns ``load_date`` (a date) and ``load_source``."""
    return df.withColumns({
        "load_date": F.lit(load_date).cast("date"),
        "load_source": F.lit(load_source),
    })

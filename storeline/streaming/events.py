"""Streaming jobs over the shopper event topic.

All jobs take a streaming DataFrame of broker records (Kafka or a file
replay) and a checkpoint folder.  Stateful aggregates bound their state with
a watermark on event time (allowed lateness, 72 hours by default) and keep
their results current in an upsert log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.operators.events import archive_rows, clean_messages, decoded_events, event_quarantine
from storeline.streaming.sinks import instant_from_utc, start_upsert_stream, utc_from_instant

DEFAULT_LATENESS = "72 hours"
ARCHIVE_PARTITIONS = ["event_date", "event_hour"]


def start_event_archive(messages: DataFrame, archive_path: str, checkpoint: str,
                        partition_by: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Decode, flatten, default and archive every record as partitioned Parquet.

    Message repeats are kept; undecodable records become rows of NULLs with the
    five defaults.  The file sink's commit log plus the checkpoint make a
    restart resume without loss or repeats.
    """
    parts = ARCHIVE_PARTITIONS if partition_by is None else partition_by
    rows = archive_rows(messages).hint("rebalance", *parts)
    trig = trigger if trigger is not None else {"processingTime": "60 seconds"}
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", archive_path).option("checkpointLocation", checkpoint)
            .partitionBy(*parts)
            .trigger(**trig).start())


def start_clean_archive(messages: DataFrame, archive_path: str, quarantine_path: str, checkpoint: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Archive the usable records and set the others aside with their reason, as two queries."""
    trig = trigger if trigger is not None else {"processingTime": "60 seconds"}
    bad = (event_quarantine(messages).writeStream.format("parquet").outputMode("append").option("path", quarantine_path)
           .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trig).start())
    return [start_event_archive(clean_messages(messages), archive_path, f"{checkpoint}/archive", trigger=trig), bad]


def start_record_copy(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy broker records unchanged (key, value, topic, partition, offset, timestamp) to Parquet."""
    rows = messages.select("key", "value", "topic", "partition", "offset", "timestamp")
    trig = trigger if trigger is not None else {"processingTime": "60 seconds"}
    return (rows.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trig).start())


def start_decoded_copy(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded, defaulted events (double amounts, parsed times) to Parquet by event date."""
    rows = decoded_events(messages, keep=["partition", "offset"])
    trig = trigger if trigger is not None else {"processingTime": "60 seconds"}
    return (rows.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).partitionBy("event_date")
            .trigger(**trig).start())


def _timed_events(messages: DataFrame, lateness: str, counted: Column | None = None) -> DataFrame:
    """Events with a time and a watermark; only those that are ``counted`` (default: all) move it."""
    ev = decoded_events(messages, keep=[]).filter(F.col("event_time").isNotNull())
    return ((ev if counted is None else ev.filter(counted))
            .withColumn("_instant", instant_from_utc(F.col("event_time")))
            .withWatermark("_instant", lateness))


def event_counts_per_minute(messages: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Events per one-minute event-time window and event type (update-mode aggregate)."""
    ev = _timed_events(messages, lateness)
    return (ev.groupBy(F.window("_instant", "1 minute").alias("_w"), "eventType")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(utc_from_instant(F.col("_w.start")).alias("window_start"),
                    utc_from_instant(F.col("_w.end")).alias("window_end"), "eventType", "events"))


def purchase_revenue_hourly(messages: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Purchases, revenue and units per event hour (update-mode aggregate)."""
    ev = _timed_events(messages, lateness).filter(F.col("eventType") == "purchase")
    agg = (ev.groupBy(F.window("_instant", "1 hour").alias("_w"))
           .agg(F.count(F.lit(1)).alias("purchases"),
                F.sum("totalAmount").alias("revenue"),
                F.sum("quantity").cast("bigint").alias("units")))
    start = utc_from_instant(F.col("_w.start"))
    return agg.select(F.to_date(start).alias("event_date"), F.hour(start).alias("event_hour"),
                      "purchases", "revenue", "units")


def customer_sessions_live(messages: DataFrame, gap: str = "30 minutes", lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Final sessions per customer, for a sink in append mode.

    A session ends ``gap`` after its last event and is final once the latest event time seen
    lies ``lateness`` beyond that end; its state is dropped then.  Only events that count
    for sessions move that time.  Open sessions are not in the result; for them see
    ``behaviour.customer_sessions`` over the archive.
    """
    ev = _timed_events(messages, lateness, F.col("customerId").isNotNull())
    is_buy = F.col("eventType") == "purchase"
    agg = (ev.groupBy("customerId", F.session_window("_instant", gap).alias("_s"))
           .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                F.count(F.lit(1)).alias("events"), F.count_if(is_buy).alias("purchases"),
                F.sum(F.when(is_buy, F.col("totalAmount")).otherwise(F.lit(0.0))).alias("purchase_amount")))
    return agg.select("customerId", "session_start", "session_end", "events", "purchases", "purchase_amount")


def start_live_sessions(messages: DataFrame, path: str, checkpoint: str, gap: str = "30 minutes",
                        lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Append each customer session to Parquet once it is final.

    A written session never changes.  A restart on the same checkpoint goes on with the open
    sessions and repeats none.  For state beyond the executors' memory, let
    ``spark.sql.streaming.stateStore.providerClass`` name Spark's RocksDB provider.
    """
    trig = trigger if trigger is not None else {"processingTime": "60 seconds"}
    return (customer_sessions_live(messages, gap, lateness).writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trig).start())


def fraud_signals(messages: DataFrame, window: str = "10 minutes", max_purchases: int = 5,
                  max_amount: float = 1500.0, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Purchase bursts per customer and tumbling window, flagged when over either limit.

    A window is suspicious when one customer makes more than ``max_purchases``
    purchases or spends more than ``max_amount`` in it.
    """
    ev = (_timed_events(messages, lateness)
          .filter((F.col("eventType") == "purchase") & F.col("customerId").isNotNull()))
    agg = (ev.groupBy("customerId", F.window("_instant", window).alias("_w"))
           .agg(F.count(F.lit(1)).alias("purchases"), F.sum("totalAmount").alias("amount"),
                F.approx_count_distinct("paymentMethod").alias("payment_methods")))
    reason = F.concat_ws(",",
                         F.when(F.col("purchases") > max_purchases, F.lit("many_purchases")),
                         F.when(F.col("amount") > max_amount, F.lit("high_amount")))
    return agg.select("customerId", utc_from_instant(F.col("_w.start")).alias("window_start"),
                      utc_from_instant(F.col("_w.end")).alias("window_end"),
                      "purchases", "amount", "payment_methods", reason.alias("reasons"))


__all__ = [
    "start_event_archive", "start_clean_archive", "start_record_copy", "event_counts_per_minute", "purchase_revenue_hourly",
    "customer_sessions_live", "start_live_sessions", "fraud_signals", "start_upsert_stream",
]

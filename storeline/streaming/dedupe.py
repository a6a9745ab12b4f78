"""Dropping re-sent messages from the live stream before archiving.

Copies are messages with identical non-empty value bytes.  Ordered by broker
time, then partition and offset, a message is dropped when the last *kept* copy
lies at most ``within`` before it, so the records kept do not depend on how the
stream is cut into micro-batches.  The kept copies that can still match are the
state: each micro-batch reads the state its predecessor wrote and writes its own
without the expired copies, to two folders in turn.  A replayed micro-batch finds
its predecessor's state untouched and overwrites its own output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.functions.events import parse_event_time
from storeline.operators.events import event_decode

_COPY = "value binary, micros bigint, partition int, offset bigint, kept_before boolean"


def first_copies(batch: DataFrame, state: DataFrame | None, within_seconds: int) -> DataFrame:
    """Kept copies of the batch's non-empty values and of ``state``, which is always kept.

    Copies of one broker instant are reduced to the first before the shuffle, so
    a value's rows are bounded by the instants the batch spans.  The sorted rows
    then stream through the task, which remembers one kept copy at a time.
    """
    copies = (batch.filter(F.length("value") > 0)
              .groupBy("value", F.unix_micros("timestamp").alias("micros"))
              .agg(F.min(F.struct("partition", "offset")).alias("_first"))
              .select("value", "micros", "_first.partition", "_first.offset", F.lit(False).alias("kept_before")))
    if state is not None:
        copies = copies.unionByName(state.withColumn("kept_before", F.lit(True)))
    within = within_seconds * 1_000_000

    def keep(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        value, micros = None, 0
        for rows in parts:
            kept = []
            for v, m, before in zip(rows["value"], rows["micros"], rows["kept_before"]):
                kept.append(before or v != value or m - micros > within)
                if kept[-1]:
                    value, micros = v, m
            yield rows[kept]

    return (copies.repartition("value").sortWithinPartitions("value", "micros", F.desc("kept_before"))
            .mapInPandas(keep, _COPY))


def start_dedupe_stream(messages: DataFrame, out_path: str, state_path: str, checkpoint: str,
                        within: dt.timedelta = dt.timedelta(minutes=10), lateness: dt.timedelta = dt.timedelta(hours=1),
                        trigger: dict | None = None) -> StreamingQuery:
    """Run the de-duplicating stream; kept records land in ``out_path`` decoded.

    ``lateness`` is how far one topic partition may be read behind another; kept
    copies expire ``within`` plus ``lateness`` before the newest record.
    Output columns: partition, offset, eventType, customerId, event_time.
    """
    within_s = int(within.total_seconds())
    live = (within + lateness) // dt.timedelta(microseconds=1)

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = spark.read.parquet(f"{state_path}/{(epoch_id - 1) % 2}") if epoch_id else None
        kept = first_copies(batch, state, within_s).persist()
        try:
            newest = kept.agg(F.max("micros")).first()[0] or 0
            (kept.filter(F.col("micros") >= newest - live).drop("kept_before")
             .write.mode("overwrite").parquet(f"{state_path}/{epoch_id % 2}"))
            empty = batch.filter(F.coalesce(F.length("value"), F.lit(0)) == 0).select("partition", "offset", "value")
            records = kept.filter(~F.col("kept_before")).select("partition", "offset", "value").unionByName(empty)
            (event_decode(records).select("partition", "offset", "eventType", "customerId",
                                          parse_event_time(F.col("timestamp")).alias("event_time"))
             .withColumn("_epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(out_path))
        finally:
            kept.unpersist()

    trig = trigger if trigger is not None else {"processingTime": "60 seconds"}
    return (messages.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(process).trigger(**trig).start())

"""Exactly-once sinks for streaming queries.

``archive`` queries append to Parquet through Spark's file sink, whose commit
log makes restarts add nothing.  Aggregates that change as late events
arrive run in update mode into an *upsert log*: every micro-batch writes its
changed rows under its own epoch folder (a replayed epoch overwrites itself),
and readers take the latest row per key.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.functions.parsing import epoch_micros

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def instant_from_utc(ts_ntz: Column) -> Column:
    """A zone-less UTC timestamp as an instant (TIMESTAMP), independent of the session zone.

    Watermarks and time windows need instants; this conversion goes through
    epoch microseconds so no session time zone is involved.
    """
    return F.timestamp_micros(epoch_micros(ts_ntz))


def utc_from_instant(ts: Column) -> Column:
    """An instant back to a zone-less UTC timestamp, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def publish_to_topic(messages: DataFrame, options: Mapping[str, str]) -> None:
    """Send each row's ``value`` to a Kafka topic; ``options`` name the servers and the topic."""
    messages.select("value").write.format("kafka").options(**options).save()


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write each row's ``value`` as one line of a text file in a new folder."""
    messages.select("value").write.text(path)


def upsert_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch's changed rows under ``_epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_epoch").parquet(path))
    return write


def start_upsert_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an update-mode aggregate into an upsert log at ``path``."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_log_writer(path)))
    trig = trigger if trigger is not None else {"processingTime": "60 seconds"}
    return writer.trigger(**trig).start()


def read_upsert_log(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current state of an upsert log: per key, the row of the latest epoch."""
    log = spark.read.parquet(path)
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), "_epoch").alias("_r")))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns if c not in keys]).select(*columns)

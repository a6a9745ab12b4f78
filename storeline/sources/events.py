"""The shopper event topic.

``event_source`` subscribes to the topic through Spark's Kafka source (the
``spark-sql-kafka-0-10`` package must be on the classpath).  Broker address,
topic and credentials are always caller parameters.  ``message_file_source``
reads broker records already exported with the same layout, for replays and
tests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from storeline.schemas import MESSAGE_SCHEMA


def kafka_options(servers: str, topic: str, username: str | None = None,
                  password: str | None = None, starting_offsets: str = "earliest",
                  security_protocol: str = "SASL_SSL", sasl_mechanism: str = "PLAIN",
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for a Kafka subscription; SASL settings only when credentials are given."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if username is not None:
        opts["kafka.security.protocol"] = security_protocol
        opts["kafka.sasl.mechanism"] = sasl_mechanism
        opts["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password}";')
    if extra:
        opts.update(extra)
    return opts


def event_source(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Streaming DataFrame of broker records (key, value, topic, partition, offset, timestamp, ...)."""
    return spark.readStream.format("kafka").options(**options).load()


def message_file_source(spark: SparkSession, folder: str, file_glob: str | None = None,
                        streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records stored as Parquet files in the Kafka source's layout.

    ``folder`` is watched for new files; ``file_glob`` restricts which file
    names belong to the topic.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)

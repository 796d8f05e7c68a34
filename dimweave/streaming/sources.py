"""Streaming sources: files in a folder, or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimweave.sources.schemas import INPUTS


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet files of input ``name`` from ``folder`` with its declared schema.

    ``folder`` may be a path pattern; new files are picked up as they appear.
    """
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_options(bootstrap_servers: str, topic: str, group_prefix: str, username: str | None = None,
                  password: str | None = None, starting_offsets: str = "latest") -> dict[str, str]:
    """Options of a Kafka source over SASL_SSL with the PLAIN mechanism.

    Credentials have no defaults: without them the connection is plain.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "groupIdPrefix": group_prefix}
    if username is not None:
        jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{username}" password="{password}";')
        opts.update({"kafka.security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "PLAIN",
                     "kafka.sasl.jaas.config": jaas})
    return opts


def kafka_messages(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Topic messages shaped like ``raw_hits``: partition, offset, arrival time, text value.

    Needs the Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.selectExpr("CAST(partition AS INT) AS kafka_partition", "offset AS kafka_offset",
                          "timestamp AS kafka_ts", "CAST(value AS STRING) AS value")

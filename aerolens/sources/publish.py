"""Publishing poll responses to the state topic.

The vectors of stored responses that lie inside the polling box become keyed
JSON messages, one ingest time per response.  The sink is Kafka when a
bootstrap server is given and a Parquet folder of ``key``/``value`` rows
otherwise; either way Spark fails the write when a send fails, so no message is
silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolens.config import DEFAULT_CONFIG, AirportConfig
from aerolens.sources.messages import decode_messages, encode_messages, iso_utc_sql
from aerolens.sources.snapshots import decode_snapshots, filter_bbox, snapshot_rejects


def snapshot_messages(stored: DataFrame, cfg: AirportConfig = DEFAULT_CONFIG,
                      ingested_at: str = "current_timestamp()") -> DataFrame:
    """``snapshot_id``, ``key`` and ``value`` of every in-box vector.

    The ingest time is the publish time unless SQL for another is given, one value
    for every vector of a response; empty responses publish nothing.
    """
    vectors = filter_bbox(decode_snapshots(stored), cfg)
    return encode_messages(vectors, iso_utc_sql(ingested_at)) \
        .select("snapshot_id", "key", "value")


def write_messages(msgs: DataFrame, path: str | None = None, topic: str | None = None,
                   kafka_options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` rows to Kafka, or append them to a Parquet folder."""
    if kafka_options:
        (msgs.select("key", "value").write.format("kafka")
         .option("topic", topic).option("kafka.acks", "all")
         .option("kafka.compression.type", "lz4").option("kafka.retries", "5")
         .options(**kafka_options).save())
    else:
        msgs.write.mode("append").parquet(path)


def publish_snapshots(stored: DataFrame, topic_path: str, quarantine_path: str,
                      cfg: AirportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish in-box vectors to a file topic, quarantine unparseable responses,
    and return the published messages decoded again."""
    spark = stored.sparkSession
    snapshot_rejects(stored).write.mode("append").parquet(quarantine_path)
    write_messages(snapshot_messages(stored, cfg), topic_path)
    published = spark.read.parquet(topic_path)
    decoded = decode_messages(published, "value", keep=["snapshot_id", "key"])
    return decoded.selectExpr("snapshot_id", "CAST(key AS STRING) AS msg_key",
                              *[c for c in decoded.columns if c not in ("snapshot_id", "key")])

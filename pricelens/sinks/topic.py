"""Keyed message output: Kafka, or a folder of (key, value) rows standing for
a topic where no broker is reachable."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(messages: DataFrame, topic: str, kafka_options: dict | None = None,
                   folder: str | None = None, batch_id: int | None = None) -> None:
    """Publish (key, value) rows once.  With ``kafka_options`` (at least
    ``kafka.bootstrap.servers``) they go to Kafka topic ``topic``; otherwise
    they are appended to ``folder/topic``.  With a ``batch_id``, a batch that is
    published again replaces its rows in the folder; Kafka gets them twice.  An
    empty input publishes nothing."""
    out = messages.select("key", "value")
    if kafka_options:
        (out.write.format("kafka").options(**kafka_options).option("topic", topic).save())
    elif folder and batch_id is not None:
        out.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{topic}/batch_id={batch_id}")
    elif folder:
        out.write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")
    else:
        raise ValueError("give kafka_options or a folder")


def stream_messages(messages: DataFrame, topic: str, checkpoint: str, kafka_options: dict | None = None,
                    folder: str | None = None, output_mode: str = "append", trigger_once: bool = True):
    """Continuous form of ``write_messages``; returns the started query."""
    out = messages.select("key", "value").writeStream.outputMode(output_mode) \
        .option("checkpointLocation", checkpoint)
    if trigger_once:
        out = out.trigger(availableNow=True)
    if kafka_options:
        return out.format("kafka").options(**kafka_options).option("topic", topic).start()
    return out.format("parquet").start(f"{folder.rstrip('/')}/{topic}")

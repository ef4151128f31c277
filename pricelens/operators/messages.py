"""Price-topic messages: decoding, bad messages, de-duplication and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import decode as D
from pricelens.schemas import PRICE_FIELDS

META = ("msg_key", "topic_partition", "msg_offset", "publish_time")
DECODED = ("ts_seconds", "product_id", "competitor_id", "platform", "competitor_price")
# Arrival order of messages: broker time, then partition and offset.
MESSAGE_ORDER = ("publish_time", "topic_partition", "msg_offset")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each message once: metadata, raw value, ``reason`` (null when the
    message decodes) and the five typed fields."""
    usual = F.col("_usual").isNotNull()
    parsed = (messages.select(*META, "value", D.parse_usual_json(F.col("value")).alias("_usual"))
              .select(*META, "value", "_usual", F.when(~usual, D.parse_price_json(F.col("value"))).alias("_j")))
    # The derived fields leave through a one-row generator: later filters on
    # them cannot be pushed below it, so each message is parsed exactly once
    # instead of once per predicate that mentions a field.
    rec = F.struct(F.when(~usual, D.bad_reason(F.col("value"), F.col("_j"))).alias("reason"),
                   *[F.when(usual, F.col("_usual")[own]).otherwise(checked).alias(name)
                     for own, name, checked in zip(PRICE_FIELDS, DECODED, D.decoded_fields(F.col("_j")))])
    return parsed.select(*META, "value", F.inline(F.array(rec)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every decodable message with its metadata and five typed fields."""
    ok = classify_messages(messages).where(F.col("reason").isNull())
    return ok.select("topic_partition", "msg_offset", "msg_key", "publish_time", *DECODED)


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the raw value and a reason.  Only
    those whose text leaves a doubt are parsed."""
    doubtful = messages.where(~D.is_usual_json(F.col("value")))
    bad = classify_messages(doubtful).where(F.col("reason").isNotNull())
    return bad.select("topic_partition", "msg_offset", "msg_key", "value", "reason")


def set_bad_messages_aside(messages: DataFrame, folder: str) -> DataFrame:
    """Decode every message once.  Bad ones are stored with their reason in
    ``folder/bad=true``, and the decoded ones in ``folder/bad=false`` are returned."""
    found = classify_messages(messages).withColumn("bad", F.col("reason").isNotNull())
    raw = F.when(F.col("bad"), F.col("value")).alias("value")
    found.select(*META, raw, "reason", *DECODED, "bad").write.partitionBy("bad").parquet(folder)
    stored = messages.sparkSession.read.schema(found.schema).parquet(folder).where("not bad")
    return stored.select("topic_partition", "msg_offset", "msg_key", "publish_time", *DECODED)


def order_struct(prefix: str = "") -> Column:
    """Struct that sorts rows in message order."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in MESSAGE_ORDER])


def dedup_observations(decoded: DataFrame) -> DataFrame:
    """One row per observation (equal five decoded fields, nulls equal): the
    earliest delivery in message order, whether redelivered under the same key
    or replayed under a new one.

    A single grouping with map-side partial aggregation, so a hot observation
    costs one row per map task before the shuffle.
    """
    cols = decoded.columns
    first = F.min_by(F.struct(*cols), order_struct())
    return decoded.groupBy(*DECODED).agg(first.alias("_r")).select("_r.*")


def _json_number(x: Column) -> Column:
    """JSON text of a double, keeping NaN and infinities as bare literals
    (readable with non-numeric numbers allowed)."""
    return (F.when(x.isNull(), F.lit("null"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .otherwise(x.cast("string")))


def encode_price_messages(decoded: DataFrame, prefix: str = config.PRICE_KEY_PREFIX) -> DataFrame:
    """Keyed JSON messages for the price topic, one per decoded row.

    The key is ``prefix`` + partition + '-' + offset of the source message:
    unique per row and stable across reruns.  The value holds exactly the five
    fields in feed order; nulls are JSON null and numbers stay numbers.
    """
    head = F.to_json(F.struct(
        F.col("ts_seconds").alias("timestamp"), "product_id", "competitor_id", "platform"),
        {"ignoreNullFields": "false"})
    value = F.concat(F.expr("substring(`__h`, 1, length(`__h`) - 1)"),
                     F.lit(',"competitor_price":'), _json_number(F.col("competitor_price")), F.lit("}"))
    return (decoded
            .withColumn("__h", head)
            .select("topic_partition", "msg_offset",
                    F.concat(F.lit(prefix), F.col("topic_partition").cast("string"), F.lit("-"),
                             F.col("msg_offset").cast("string")).alias("key"),
                    value.alias("value")))

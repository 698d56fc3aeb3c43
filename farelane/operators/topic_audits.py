"""Topic audits: message previews, partition statistics, schema drift and ingestion counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    octet_length,
    substring,
)

from farelane.functions.columns import (
    all_not_null,
    alias_columns,
    percent,
    share_of_total,
)
from farelane.functions.json_text import json_type, parse_object_variant
from farelane.functions.numbers import or_zero
from farelane.functions.times import minute_start
from farelane.operators.decoding import STRING_TIME_SCHEMA, decode_messages
from farelane.operators.running import with_running_totals
from farelane.schemas import MESSAGE_POSITION_COLUMNS
from farelane.session import bind_to_session, with_settings
from farelane.workspace import materialize


def preview_messages(messages: DataFrame, length: int = 200) -> DataFrame:
    """Return each message's position, key and timestamp, with its value truncated to ``length`` for inspection."""
    preview = substring("msg_value", 1, length).alias("value_preview")
    return messages.select(
        "msg_topic", *MESSAGE_POSITION_COLUMNS, "msg_key", preview, "msg_timestamp"
    )


def audit_partitions(messages: DataFrame, offsets_per_block: int = 2**16) -> DataFrame:
    """Report each topic partition's share of messages, offset gaps, and unkeyed and out-of-order message counts.

    The gap and timestamp checks need a running maximum over the whole partition. A skewed partition may hold much
    of the topic, so the maximum is computed in blocks of offsets.
    """
    metadata = messages.select(
        *MESSAGE_POSITION_COLUMNS,
        "msg_timestamp",
        isnull("msg_key").alias("is_unkeyed"),
        octet_length("msg_value").alias("bytes"),
    )
    running_aggregates = {"msg_offset": F.max, "msg_timestamp": F.max}
    metrics = {
        "first_offset": F.min("msg_offset"),
        "last_offset": F.max("msg_offset"),
        "offset_gaps": count_if(col("msg_offset") - col("running_msg_offset") > 1),
        "out_of_order": count_if(col("msg_timestamp") < col("running_msg_timestamp")),
        "unkeyed": count_if("is_unkeyed"),
        "value_bytes": or_zero(F.sum("bytes")),
    }
    return (
        with_running_totals(
            metadata,
            ["msg_partition"],
            "msg_offset",
            offsets_per_block,
            running_aggregates,
            before_only=True,
        )
        .groupBy("msg_partition")
        .agg(count("*").alias("messages"), *alias_columns(metrics))
        .select("msg_partition", "messages", share_of_total("messages"), *metrics)
    )


def _count_field_types(messages: DataFrame) -> DataFrame:
    """Count messages per field and JSON type. Each object, even ``{}``, is also counted once in ``objects_begun``."""
    objects = messages.select(
        "msg_timestamp",
        explode(array(parse_object_variant("msg_value"))).alias("object"),
    )
    return (
        objects.where(all_not_null("object"))
        .lateralJoin(
            messages.sparkSession.tvf.variant_explode_outer(col("object").outer())
        )
        .withColumns({"field_name": col("key"), "json_type": json_type("value")})
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            count_if(or_zero("pos") == 0).alias("objects_begun"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report how often each top-level field occurs with each JSON type, and when it was first and last seen.

    If an object has duplicate keys, the last value is used. Shares are relative to all JSON objects, including ``{}``.
    """
    lenient_messages = with_settings(
        messages, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    field_counts = bind_to_session(
        materialize(_count_field_types(lenient_messages), "message-fields"),
        messages.sparkSession,
    )
    share = percent(
        "messages", field_counts.agg(F.sum("objects_begun")).scalar()
    ).alias("share_pct")
    named_fields = field_counts.where(all_not_null("field_name"))
    return named_fields.select(
        "field_name", "json_type", "messages", share, "first_seen", "last_seen"
    )


def compute_ingest_counts(messages: DataFrame) -> DataFrame:
    """Count the messages that the warehouse consumer accepts and rejects, per minute of message timestamp."""
    numeric_fields = {
        name: data_type
        for name, data_type in STRING_TIME_SCHEMA.items()
        if data_type != "string"
    }
    return (
        decode_messages(messages, numeric_fields)
        .groupBy(minute_start("msg_timestamp").alias("minute_start"))
        .agg(
            (count("*") - count("reason")).alias("accepted"),
            count("reason").alias("failed"),
        )
    )

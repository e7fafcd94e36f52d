"""Parse sign-up and submission messages from the website."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace

from blendbook.functions.parsing import decode_base64, json_string, parse_json_object
from blendbook.sources.objects import PLATFORM_BUCKET, named


def decode_messages(objects_df: DataFrame) -> DataFrame:
    """Decode each message (base64-encoded, single-quoted JSON) and flag whether it requires a notification."""
    json_text = replace(decode_base64(col("content")), lit("'"), lit('"'))
    body = parse_json_object(json_text, "event: variant, email: variant, user: variant")
    topic = col("topic")
    return (
        named(objects_df, "messages/<topic>/<message_id>", PLATFORM_BUCKET)
        .withColumn("body", body)
        .select(
            "topic",
            "message_id",
            col("body").isNotNull().alias("readable"),
            json_string(col("body.event")).alias("event"),
            json_string(col("body.email")).alias("email"),
            json_string(col("body.user")).alias("user_id"),
        )
        .withColumn(
            "notify",
            ((topic == "new_user") & col("email").isNotNull())
            | ((topic == "new_submission") & col("user_id").isNotNull()),
        )
    )

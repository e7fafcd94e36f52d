"""Helpers for the object store listing, where path segments encode ids and dates."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    instr,
    lit,
    octet_length,
    regexp_extract,
    split,
    substr,
    try_element_at,
    zeroifnull,
)

from blendbook.functions.times import timestamp_literal

PLATFORM_BUCKET = "platform"


def filter_by_prefix(
    objects: DataFrame, prefix: str, bucket: str | None = None
) -> DataFrame:
    """Return the objects whose name starts with `prefix`, optionally restricted to one bucket."""
    matched = objects.filter(col("object_name").startswith(prefix))
    return matched.filter(col("bucket") == bucket) if bucket else matched


def named(objects: DataFrame, template: str, bucket: str | None = None) -> DataFrame:
    """Return the objects matching a template such as "evaluation/<user_id>/<file>", with a column per placeholder.

    A placeholder matches non-empty text without a slash. The filter on the template's literal prefix is
    pushed down to the scan.
    """
    parts = re.split(r"<(\w+)>", template)
    literals, placeholders = parts[0::2], parts[1::2]
    pattern = "^" + "([^/]+)".join(re.escape(literal) for literal in literals) + r"\z"
    matched = filter_by_prefix(objects, literals[0], bucket).filter(
        col("object_name").rlike(pattern)
    )
    return matched.select(
        "*",
        *(
            regexp_extract("object_name", pattern, n).alias(name)
            for n, name in enumerate(placeholders, 1)
        )
    )


def parent_folder() -> Column:
    """Return the name of an object's parent folder, which identifies the owner in per-user folders."""
    return try_element_at(split("object_name", "/"), lit(-2))


def listed(
    df: DataFrame,
    bucket: Column,
    object_name: Column,
    updated: datetime,
    content: Column | None = None,
) -> DataFrame:
    """Build an object listing entry for each row. An entry without content only records that the file exists."""
    content = lit(None).cast("string") if content is None else content
    return df.select(
        object_name.alias("object_name"),
        bucket.alias("bucket"),
        zeroifnull(octet_length(content)).alias("size_bytes"),
        timestamp_literal(updated).alias("updated"),
        content.alias("content"),
    )


def list_folder(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """List a folder's files recursively using the objects table schema. Files are read only if `content` is used."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    root = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    return files.select(
        substr("path", instr("path", root) + len(root)).alias("object_name"),
        lit(bucket).alias("bucket"),
        col("length").alias("size_bytes"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("updated"),
        col("content").cast("string"),
    )

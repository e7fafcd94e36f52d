"""JSON and text files consumed by external systems: run requests, user lists, reports and mixtures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    forall,
    lit,
    map_from_entries,
    map_values,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from blendbook.functions.logic import is_true, all_not_null
from blendbook.functions.parsing import json_number, parse_date, parse_json_object
from blendbook.sources.objects import named

MIXTURE_SCHEMA = "performance double, weights map<string, double>"
WEIGHTS_PER_DOCUMENT = 100_000


def write_requests(requests: DataFrame, folder: str) -> None:
    """Write each request's `configuration` to its own JSON file, partitioned by dag_id and run_id."""
    n_partitions = requests.sparkSession.sparkContext.defaultParallelism
    requests.repartition(n_partitions, "dag_id", "run_id").write.partitionBy(
        "dag_id", "run_id"
    ).text(folder)


def write_user_lists(users: DataFrame, folder: str) -> None:
    """Write one user id per line, partitioned by challenge."""
    users.select("challenge", "user_id").write.partitionBy("challenge").text(folder)


def read_user_lists(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.schema("value string, challenge string").text(folder)
    return lines.select("challenge", col("value").alias("user_id"))


def write_user_documents(documents: DataFrame, folder: str) -> None:
    """Write one JSON line per user, partitioned by challenge. A file per user would mean millions of small files."""
    documents.write.partitionBy("challenge").option("ignoreNullFields", False).json(
        folder
    )


def write_mixtures(weights: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write each mixture as JSON, with its `performance` and its `weights` keyed by user id.

    Output is always paginated: a mixture has `n_pages` documents, one per line, each with a one-based `page`
    number and the weights of up to about 100,000 users.
    """
    n_pages = ceil(count("*") / WEIGHTS_PER_DOCUMENT).alias("n_pages")
    page_counts = weights.groupBy(*by).agg(n_pages)
    with_n_pages = (
        weights.join(page_counts, list(by))
        if by
        else weights.withColumn("n_pages", lit(page_counts.first().n_pages))
    )
    page = pmod(xxhash64("user_id"), "n_pages") + 1
    documents = with_n_pages.groupBy(*by, page.alias("page"), "n_pages").agg(
        F.max("fit_loss").alias("performance"),
        map_from_entries(sort_array(collect_list(struct("user_id", "weight")))).alias(
            "weights"
        ),
    )
    documents.write.partitionBy(*by).json(folder)


def read_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_mixtures` back into one row per mixture and user."""
    documents = (
        spark.read.schema(MIXTURE_SCHEMA).option("mode", "FAILFAST").json(folder)
    )
    entries = documents.select("*", explode("weights").alias("user_id", "weight"))
    return entries.drop("weights").withColumnRenamed("performance", "fit_loss")


def parse_saved_mixtures(objects: DataFrame) -> DataFrame:
    """Parse past rounds' mixture documents from the object store, flagging those with valid weights as `readable`."""
    document = parse_json_object(
        col("content"), "performance: variant, weights: map<string, double>"
    )
    parsed = (
        named(objects, "metamodel/<round>/metamodel.json")
        .select(
            "object_name",
            col("bucket").alias("challenge"),
            parse_date(col("round")).alias("round_date"),
            document.alias("document"),
        )
        .filter(all_not_null("round_date"))
    )
    return parsed.withColumns(
        {
            "performance": json_number(col("document.performance")),
            "weights": col("document.weights"),
            "readable": is_true(
                forall(
                    map_values("document.weights"), lambda weight: weight.isNotNull()
                )
            ),
        }
    ).drop("document")


def explode_mixture_weights(mixtures: DataFrame) -> DataFrame:
    """Explode each readable document into one row per user, keeping the last entry for duplicate user ids."""
    entries = posexplode(when(col("readable"), col("weights"))).alias(
        "position", "user_id", "weight"
    )
    return (
        mixtures.select("challenge", "round_date", "performance", entries)
        .groupBy("challenge", "round_date", "user_id")
        .agg(
            max_by("weight", "position").alias("weight"),
            F.max("performance").alias("performance"),
        )
    )

"""Parsing, retries and status tracking for the run request queue."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    format_string,
    from_json,
    get_json_object,
    length,
    lit,
    map_filter,
    nullif,
    struct,
    substr,
    to_json,
    when,
)

from blendbook import settings
from blendbook.functions.parsing import json_string, parse_json_object
from blendbook.operators.guards import filter_by_batch_keys
from blendbook.operators.joins import lookup_join, union_all
from blendbook.operators.runs import workflow_suffix
from blendbook.sources.objects import PLATFORM_BUCKET, listed, named

REQUEST_KEY = ("dag_id", "run_id")
TRIGGERED = "triggered"
MALFORMED = "malformed"


def read_requests(objects: DataFrame) -> DataFrame:
    """Read the request files. `user_id` is null unless the file is a JSON object that specifies one."""
    request = parse_json_object(col("content"), "user_id: variant")
    return (
        named(objects, "user_requests/<dag_id>/<run_id>")
        .select(
            *REQUEST_KEY,
            "bucket",
            col("content").alias("configuration"),
            request.alias("request"),
        )
        .withColumn("user_id", json_string(col("request.user_id")))
        .drop("request")
    )


def get_retried_runs(objects: DataFrame) -> DataFrame:
    """Return the (dag_id, run_id) of runs that already have a retry request."""
    requests = named(objects, "user_requests/<dag_id>/<run_id>").filter(
        col("content").contains("retry_of")
    )
    return requests.select(
        "dag_id", get_json_object("content", "$.retry_of").alias("run_id")
    )


def with_configuration(
    requests: DataFrame, inherited: Column | None = None
) -> DataFrame:
    """Serialize the non-key columns into the run's JSON `configuration`.

    Column values override the settings in the JSON string `inherited`; a null value removes the setting.
    """
    config_cols = [
        column
        for column in requests.columns
        if column not in (*REQUEST_KEY, "configuration")
    ]
    json_objects = [to_json(struct(*config_cols))]
    if inherited is not None:
        inherited_settings = from_json(inherited, "map<string, variant>")
        json_objects.append(
            to_json(
                map_filter(inherited_settings, lambda name, _: ~name.isin(config_cols))
            )
        )
    members = (
        nullif(substr(text, lit(2), length(text) - 2), lit("")) for text in json_objects
    )
    return requests.select(
        *REQUEST_KEY,
        format_string("{%s}", concat_ws(",", *members)).alias("configuration"),
    )


def build_retry_configurations(retries: DataFrame, queue: DataFrame) -> DataFrame:
    """Build retry requests with a new zone and retry count, based on the failed run's request if it is in `queue`."""
    original_requests = (
        filter_by_batch_keys(queue, retries, REQUEST_KEY)
        .filter(col("user_id").isNotNull())
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min(struct("user_id", "configuration"))["configuration"].alias(
                "configuration"
            )
        )
    )
    retry_requests = retries.join(
        original_requests, list(REQUEST_KEY), "left"
    ).selectExpr(
        "dag_id",
        "new_run_id AS run_id",
        "user_id",
        "zone",
        "dag_retries",
        "run_id AS retry_of",
        "configuration",
    )
    return with_configuration(retry_requests, inherited=col("configuration"))


def to_object_listing(requests: DataFrame, requested_at: datetime) -> DataFrame:
    """Convert requests to object listing rows, with the configuration as the object content."""
    object_name = concat_ws("/", lit("user_requests"), *REQUEST_KEY)
    return listed(
        requests, lit(PLATFORM_BUCKET), object_name, requested_at, col("configuration")
    )


def compute_run_statuses(
    requests: DataFrame,
    previous_statuses: DataFrame,
    tasks: DataFrame,
    challenges: Sequence[str],
) -> DataFrame:
    """Compute the status of each requested run, taking `previous_statuses` into account.

    `starts_now` flags the runs newly triggered by these requests. A triggered run keeps that status after its
    own tasks appear in the log.
    """
    new_requests = requests.select(
        *REQUEST_KEY,
        "user_id",
        lit(1).alias("n_requests"),
        col("user_id").isNotNull().cast("int").alias("n_valid"),
        when(col("user_id").isNotNull(), struct("user_id", "configuration")).alias(
            "request"
        ),
    )
    existing_runs = filter_by_batch_keys(tasks, requests, REQUEST_KEY).select(
        *REQUEST_KEY, lit(True).alias("has_run")
    )
    valid_dag_ids = [
        challenge + workflow_suffix(mode)
        for challenge in challenges
        for mode in settings.JOB_MODES
    ]
    was_triggered = count_if(col("status") == TRIGGERED) > 0
    status = (
        when(F.sum("n_valid") == 0, MALFORMED)
        .when(~col("dag_id").isin(valid_dag_ids), "unknown_dag")
        .when(bool_or("has_run") & ~was_triggered, "already_run")
        .otherwise(TRIGGERED)
    )
    return (
        union_all(
            [
                new_requests,
                filter_by_batch_keys(previous_statuses, requests, REQUEST_KEY),
                existing_runs,
            ]
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_valid").alias("n_valid"),
            F.min("user_id").alias("user_id"),
            status.alias("status"),
            ((status == TRIGGERED) & ~was_triggered).alias("starts_now"),
            F.min("request")["configuration"].alias("configuration"),
        )
    )


def failed_requests(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw configuration and rejection `reason`."""
    reason = when(col("user_id").isNull(), MALFORMED).otherwise(col("status"))
    requests_with_status = lookup_join(
        requests, statuses.select(*REQUEST_KEY, "status"), REQUEST_KEY
    )
    return requests_with_status.filter(reason != TRIGGERED).select(
        *REQUEST_KEY, "bucket", "configuration", reason.alias("reason")
    )

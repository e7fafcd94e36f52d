"""Lifetimes of the disks and VMs that a run creates and deletes."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from blendbook.functions.logic import is_true, map_lookup, all_not_null
from blendbook.functions.times import seconds_between, timestamp_literal
from blendbook.operators.ordered import with_running_totals
from blendbook.operators.runs import RUN_KEY

# Map each resource's create task to its delete task.
DISK_TASKS = {"create-user-disk": "delete-user-disk"}
MACHINE_TASKS = {
    "create-disk-prep-vm": "delete-disk-prep-vm",
    "create-vault-vm": "delete-vault-vm",
    "create-eval-vault-vm": "delete-eval-vault-vm",
    "create-data-extraction-vm": "delete-extraction-vm",
}
RESOURCE_TASKS = DISK_TASKS | MACHINE_TASKS


def _resource_name() -> Column:
    disk_name = concat("xcom.disk_type", lit("-"), col("xcom.disk_size").cast("string"))
    return when(col("task_id").isin(*DISK_TASKS), disk_name).otherwise(
        col("xcom.machine_type")
    )


def _filter_resource_tasks(
    tasks: DataFrame, task_pairs: Mapping[str, str]
) -> DataFrame:
    return tasks.filter(col("task_id").isin(*task_pairs, *task_pairs.values()))


def pair_resource_tasks(tasks: DataFrame, task_pairs: Mapping[str, str]) -> DataFrame:
    """Return one row per run and task pair, with `created` and `deleted` structs (null if the task is missing).

    A single aggregation builds all pairs of a run, so the task log needs one shuffle and no self-join.
    """
    create_struct = struct(
        "state", "end_date", "xcom.zone", _resource_name().alias("resource")
    )
    delete_struct = struct("state", "end_date")
    resources = [
        struct(
            lit(create_task).alias("create_task"),
            F.max(when(col("task_id") == create_task, create_struct)).alias("created"),
            F.max(when(col("task_id") == delete_task, delete_struct)).alias("deleted"),
        )
        for create_task, delete_task in task_pairs.items()
    ]
    per_run = tasks.groupBy(*RUN_KEY).agg(array(*resources).alias("resources"))
    return per_run.select(*RUN_KEY, inline("resources"))


def _get_created_resources(
    tasks: DataFrame, task_pairs: Mapping[str, str]
) -> DataFrame:
    return pair_resource_tasks(
        _filter_resource_tasks(tasks, task_pairs), task_pairs
    ).filter(col("created.state") == "success")


def find_leaked_resources(
    tasks: DataFrame, now: datetime, grace_period: timedelta
) -> DataFrame:
    """Return resources created more than `grace_period` ago whose delete task has not succeeded."""
    created_at = col("created.end_date")
    delete_state = when(col("deleted").isNull(), "absent").otherwise(
        coalesce("deleted.state", lit("not_started"))
    )
    return (
        _get_created_resources(tasks, RESOURCE_TASKS)
        .filter(
            (created_at < timestamp_literal(now - grace_period))
            & ~is_true(col("deleted.state") == "success")
        )
        .select(
            *RUN_KEY,
            "create_task",
            "created.zone",
            created_at.alias("created_at"),
            seconds_between(created_at, timestamp_literal(now)).alias("seconds_alive"),
            delete_state.alias("delete_state"),
        )
    )


def compute_peak_concurrency(tasks: DataFrame, now: datetime) -> DataFrame:
    """Compute the peak number of concurrent VMs per zone. Undeleted VMs count as running until `now`."""
    created_at = col("created.end_date")
    ended_at = coalesce(
        when(col("deleted.state") == "success", col("deleted.end_date")),
        timestamp_literal(now),
    )
    events = array(
        struct(created_at.alias("moment"), lit(1).alias("change")),
        struct(ended_at.alias("moment"), lit(-1).alias("change")),
    )
    # Sum the changes per timestamp first so that a VM never overlaps its replacement.
    net_changes = (
        _get_created_resources(tasks, MACHINE_TASKS)
        .filter(all_not_null("created.zone") & (created_at < ended_at))
        .select("created.zone", inline(events))
        .groupBy("zone", "moment")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
    )
    return (
        with_running_totals(net_changes, ["zone"], ["moment"], {"alive": col("change")})
        .groupBy("zone")
        .agg(
            F.sum("started").alias("n_machines"),
            F.max("alive").alias("peak"),
            min_by("moment", struct(-col("alive"), "moment")).alias("peak_at"),
        )
    )


def compute_completed_lifetimes(tasks: DataFrame) -> DataFrame:
    """Compute the uptime of each resource whose create and delete tasks both succeeded.

    When streaming in update mode, each resource is emitted exactly once, when the second of its tasks arrives.
    """
    task_id = col("task_id")
    is_create_task = task_id.isin(*RESOURCE_TASKS)
    matching_create_task = map_lookup(
        task_id, {delete: create for create, delete in RESOURCE_TASKS.items()}
    )
    return (
        _filter_resource_tasks(tasks, RESOURCE_TASKS)
        .filter((col("state") == "success") & all_not_null("end_date"))
        .groupBy(
            "dag_id",
            "run_id",
            coalesce(matching_create_task, task_id).alias("create_task"),
        )
        .agg(
            F.max(
                when(is_create_task, struct("end_date", "user_id", "xcom.zone"))
            ).alias("created"),
            F.max(when(~is_create_task, col("end_date"))).alias("deleted_at"),
        )
        .filter(all_not_null("created", "deleted_at"))
        .select(
            "dag_id",
            "run_id",
            "create_task",
            "created.user_id",
            "created.zone",
            seconds_between(col("created.end_date"), col("deleted_at")).alias(
                "uptime_seconds"
            ),
        )
    )

"""Tests for metering and operations jobs. The task logs are synthetic."""

import re

import pytest

from blendbook.plans import billing, metering, operations
from blendbook.sources.schemas import SANDBOX_USAGE, USAGE
from tests.support import account, at, day, price_row, rows, task, collect_sorted_tuples

SMALL_MACHINE = {"zone": "north", "machine_type": "small"}


def machine(run_id: str, created: str, deleted: str | None, **columns) -> list[dict]:
    return [
        task(
            run_id,
            "create-vault-vm",
            end_date=at(created),
            xcom=SMALL_MACHINE,
            **columns,
        ),
        task(
            run_id,
            "delete-vault-vm",
            "success" if deleted else None,
            end_date=deleted and at(deleted),
            **columns,
        ),
    ]


def job(job_id: str, created: str = "2024-06-01", **columns) -> dict:
    timestamps = {
        "created": at(created),
        "ended": at(created).replace(second=2, microsecond=1),
    }
    defaults = {
        "user_email": "ann@example.org",
        "location": "EU",
        "job_type": "query",
        "state": "done",
    }
    return (
        {"job_id": job_id, "total_bytes_billed": 3 * 10**9}
        | timestamps
        | defaults
        | columns
    )


def test_uptime_end_defaults_to_now_and_unknown_resources_get_placeholders(data, run):
    data.add(
        dim_cloud_resource=[
            price_row(3, 1, resource_desc="small"),
            price_row(101, 1, resource_desc="ssd-10"),
        ],
        task_instances=[
            *machine("r", "2024-06-30 23:00", None),
            task(
                "r",
                "create-user-disk",
                end_date=at("2024-06-01"),
                xcom={"zone": "z", "disk_type": "ssd", "disk_size": 10},
            ),
            task(
                "r", "delete-user-disk", "failed", end_date=at("2024-06-01 00:00:10.2")
            ),
            task(
                "r",
                "create-disk-prep-vm",
                end_date=at("2024-06-01"),
                xcom={"zone": "z", "machine_type": "unheard-of"},
            ),
            task("r", "delete-disk-prep-vm", end_date=at("2024-06-02")),
            task(
                "r",
                "create-data-extraction-vm",
                end_date=at("2024-06-01"),
                xcom=SMALL_MACHINE,
            ),
        ],
    )
    assert collect_sorted_tuples(
        run(metering.resource_uptime),
        "task_id",
        "resource_id",
        "zone",
        "uptime_seconds",
    ) == [
        ("extraction-compute", 1, "no zone", 0),
        ("user-disk", 101, "z", 11),
        ("user-disk-prep", 1, "no zone", 0),
        ("vault-compute", 3, "north", 3600),
    ]


def test_transfer_volume_is_parsed_from_log_tail(data, run):
    volume_by_log = {
        "a/9 GiB.\n" * 50_000 + "Moved 3 objects/1.5 GiB.   \r\n": 1.5,
        "Moved 1 objects/20 MiB.": 0.02,
        "3 Ki\nB.": 3e-6,
        "x/0 B.": 0.0,
    }
    unparseable_logs = [
        "x/2 TiB.",
        "x/2 gib.",
        "x/2  GiB.",
        "x/2 GiB",
        "x/.5 GiB.",
        "x/2 GiB. Done.",
        "",
        None,
    ]
    logs = [*volume_by_log, *unparseable_logs]
    data.add(
        task_instances=[
            task(f"{n:02}", "sync-code", transfer_log=log, duration=2.5)
            for n, log in enumerate(logs)
        ]
    )
    actual = collect_sorted_tuples(
        run(metering.transfer_metering),
        "workflow_id",
        "uptime_seconds",
        "parsed",
        "volume_gb",
    )
    assert actual == [
        (f"{n:02}", 3, log in volume_by_log, volume_by_log.get(log, 0))
        for n, log in enumerate(logs)
    ]


def test_job_ids_are_normalized_and_deduplicated(data, run):
    job_refs = [
        {"job_id": "'a'\n", "num_bytes": None},
        {"job_id": '"a"', "num_bytes": 5},
        {"job_id": "unknown"},
        None,
    ]
    data.add(
        warehouse_jobs=[job("a"), job("a")],
        task_instances=[
            task("r", task_id, jobs=job_refs)
            for task_id in ("bq-execution-eval", "sync-eval-data-user-bq-gcs")
        ],
    )
    assert collect_sorted_tuples(
        run(metering.query_job_metering),
        "task_id",
        "job_id",
        "uptime_seconds",
        "volume_gb",
    ) == [
        ("bq-execution-eval", "a", 3, 3.0),
        ("bq-extraction-eval-user", "a", 3, None),
    ]


def test_runs_are_metered_once_by_mode_and_then_billed(data, run, warehouse):
    data.add(
        user_registry=[account("ann")],
        dim_cloud_resource=[
            price_row(3, 2.0, resource_desc="small"),
            price_row(1, 0.0, "no zone"),
        ],
        warehouse_jobs=[job("unfinished", ended=None)],
        cloud_usage=[
            {
                "task_id": "user-disk",
                "user_id": "ann",
                "workflow_id": "r",
                "job_id": "#",
            }
        ],
        task_instances=[
            *machine("r", "2024-06-01 10:00", "2024-06-01 11:30"),
            task("r", "bq-execution-train", jobs=[{"job_id": "unfinished"}]),
            *machine(
                "i",
                "2024-06-01 10:00",
                "2024-06-01 10:30",
                dag_id="stocks_inference_job",
            ),
        ],
    )
    assert collect_sorted_tuples(
        run(metering.usage_metering, mode="user"), "workflow_id", "task_id"
    ) == [
        ("r", "extraction-compute"),
        ("r", "user-disk-prep"),
        ("r", "vault-compute"),
    ]
    assert (
        collect_sorted_tuples(
            run(metering.usage_metering, now=at("2024-07-02")), "workflow_id"
        )
        == [("i",)] * 4
    )
    assert warehouse.table(USAGE).count() == 8
    assert collect_sorted_tuples(
        warehouse.table("cloud_usage_quarantine"), "task_id", "verdict"
    ) == [
        ("bq-execution-train", "incomplete"),
        ("user-disk", "key_clash"),
    ]
    assert collect_sorted_tuples(run(billing.billing_cycle), "n_booked", "charged") == [
        (2, 4)
    ]
    with pytest.raises(ValueError):
        run(metering.usage_metering, mode="training")


def test_sandbox_metering_is_idempotent_per_day(data, run, warehouse):
    table_info = {
        "location": "US",
        "created": at("2024-06-01"),
        "expires": at("2024-06-09"),
        "num_bytes": 7,
    }
    data.add(
        warehouse_jobs=[
            *[job("kept", destination="anonymous", table_info=table_info)] * 2,
            job("temporary", destination="anon" + "0" * 40, table_info=table_info),
            job("dropped", destination="t", job_type="copy"),
            job(
                "forever",
                destination="t",
                table_info=table_info | {"expires": None},
                total_bytes_billed=None,
            ),
            job("backend", user_email="operator@backend.example"),
            job("running", state="running"),
            job("next day", "2024-06-02"),
        ]
    )
    assert collect_sorted_tuples(
        run(metering.sandbox_metering, first_day=day("2024-06-01")),
        "job_id",
        "resource_id",
        "total_bytes",
    ) == [
        ("dropped", 301, 0),
        ("forever", 301, 0),
        ("kept", 301, 3e9),
        ("kept", 302, 7),
        ("temporary", 301, 3e9),
    ]
    rerun_df = run(
        metering.sandbox_metering,
        first_day=day("2024-06-01"),
        last_day=day("2024-06-02"),
    )
    assert collect_sorted_tuples(rerun_df, "job_id") == [("next day",)]
    assert warehouse.table(SANDBOX_USAGE).count() == 6
    assert collect_sorted_tuples(
        warehouse.table("bq_sandbox_usage_quarantine"), "job_id", "resource_id"
    ) == [("forever", 302)]


def test_daily_storage_counts_tables_existing_at_midnight(data, run):
    lifetimes = [
        ("2024-06-01", "2024-06-03"),
        ("2024-06-01 00:01", "2024-06-02 00:01"),
        ("2024-06-05 01:00", "2024-06-05 23:00"),
    ]
    lifetimes += [("2024-06-09", "2024-06-07"), ("2024-06-29 12:00", "2099-01-01")]
    storage_usage = {"resource_id": 302, "total_bytes": 5}
    data.add(
        bq_sandbox_usage=[
            {"job_id": start, "start_timestamp": at(start), "end_timestamp": at(end)}
            | storage_usage
            for start, end in lifetimes
        ]
    )
    assert collect_sorted_tuples(
        run(metering.sandbox_storage_daily).drop("user_email")
    ) == [
        (day("2024-06-01"), 1, 5),
        (day("2024-06-02"), 2, 10),
        (day("2024-06-30"), 1, 5),
    ]


def test_run_outcome_uses_first_matching_rule(data, run):
    data.add(
        task_instances=[
            task("fine", "a", xcom={"exhausted_zone": ""}),
            task("fine", "b", "skipped"),
            task("broken", "a", "upstream_failed"),
            task("going", "a", "failed"),
            task("going", "b", None),
            task("retried", "a", "failed", xcom={"quota_exceeded_zone": "north"}),
            task("retried", "b", "running"),
        ]
    )
    assert dict(
        collect_sorted_tuples(run(operations.run_outcome_notices), "run_id", "outcome")
    ) == {
        "fine": "user_job_success",
        "broken": "user_job_failure",
        "going": "unfinished",
        "retried": "suppressed",
    }


def test_retries_change_zone_only_after_exhaustion_and_stop_at_max_retries(
    spark, data, run, warehouse
):
    def make_failed_run(
        run_id: str, retry_count: int | None, *failure_xcoms: dict
    ) -> list[dict]:
        parameters_task = task(
            run_id,
            "publish-run-parameters",
            xcom={"zone": "own", "dag_retries": retry_count},
        )
        return [
            parameters_task,
            *(
                task(run_id, f"t{n}", "failed", xcom=xcom)
                for n, xcom in enumerate(failure_xcoms)
            ),
        ]

    data.add(
        dim_cloud_resource=[
            price_row(1, 1, zone) for zone in ("north", "south", "no zone")
        ]
        + [price_row(2, 1, "west")],
        task_instances=[
            *make_failed_run(
                "full",
                2,
                {"exhausted_zone": "south"},
                {"exhausted_zone": "north"},
                {"quota_exceeded_zone": "east"},
            ),
            *make_failed_run(
                "quota", None, {"quota_exceeded_zone": "east", "exhausted_zone": ""}
            ),
            *make_failed_run("spent", 3, {"exhausted_zone": "north"}),
            *make_failed_run("other failure", 0, {}),
            *make_failed_run("bare", 0, {"quota_exceeded_zone": "east"})[1:],
        ],
    )
    retries_df = run(operations.retry_requests)
    assert collect_sorted_tuples(
        retries_df, "run_id", "reason", "failed_zone", "dag_retries", "zone"
    ) == [
        ("bare", "quota", "east", 1, None),
        ("full", "exhausted", "north", 3, "south"),
        ("quota", "quota", "east", 1, "own"),
    ]
    new_ids = {row["new_run_id"] for row in rows(retries_df)}
    assert len(new_ids) == 3 and all(
        re.fullmatch(r"ann-\d{14}", new_id) for new_id in new_ids
    )
    published_df = spark.read.json(
        warehouse.published("user_requests", "retries", "20240701000000")
    )
    assert collect_sorted_tuples(
        published_df, "dag_id", "run_id", "zone"
    ) == collect_sorted_tuples(retries_df, "dag_id", "new_run_id", "zone")
    assert run(operations.retry_requests, now=at("2024-07-02")).isEmpty()


def test_adjacent_vm_intervals_do_not_overlap_and_leak_threshold_is_six_hours(
    data, run
):
    data.add(
        task_instances=[
            *machine("first", "2024-06-01 10:00", "2024-06-01 11:00"),
            *machine("successor", "2024-06-01 11:00", "2024-06-01 12:00"),
            *machine("backwards", "2024-06-01 11:30", "2024-06-01 10:30"),
            *machine("leaked", "2024-06-30 17:59:59.5", None),
            *machine("recent", "2024-06-30 18:00", None),
        ]
    )
    assert collect_sorted_tuples(run(operations.zone_peak_concurrency)) == [
        ("north", 4, 2, at("2024-06-30 18:00"))
    ]
    assert collect_sorted_tuples(
        run(operations.leaked_resources), "run_id", "seconds_alive", "delete_state"
    ) == [("leaked", 21601, "not_started")]


def test_finished_only_meters_runs_once_and_picks_up_late_arriving_tasks(data, run):
    data.add(
        task_instances=[
            task("done", "sync-code"),
            task("busy", "sync-code"),
            task("busy", "sync-logs", None),
        ]
    )
    assert set(
        collect_sorted_tuples(
            run(metering.usage_metering, finished_only=True), "workflow_id"
        )
    ) == {("done",)}
    assert run(metering.usage_metering, finished_only=True).isEmpty()
    data.add(task_instances=[task("done", "sync-logs")])
    assert collect_sorted_tuples(
        run(metering.usage_metering, finished_only=True), "task_id"
    ) == [("sync-logs",)]

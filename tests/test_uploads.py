"""Test loading and validation of uploaded files. The malformed files are synthetic test data."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from blendbook.operators.quality import Check
from blendbook.operators.scoring import mean_metric
from blendbook.operators.uploads import parse_upload_lines
from blendbook.plans import uploads
from blendbook.sources.objects import list_folder
from tests.support import (
    HOLDOUT_DATE,
    account,
    holdout_prediction,
    read_json_documents,
    storage_object_row,
    target_row,
    collect_sorted_tuples,
)

HEADER = "OBS_DATE,Ticker,pred\n"
DATA_LINE = "2024-03-08,A,0.25\n"


def upload_row(
    user_id: str,
    content: str | None,
    name: str = "predictions.csv",
    bucket: str = "stocks",
) -> dict:
    return storage_object_row(f"evaluation/{user_id}/{name}", content, bucket)


def model(user_id: str, name: str = "model.pkl") -> dict:
    return storage_object_row(f"artifacts/{user_id}/{name}")


def test_file_load_is_all_or_nothing(data, run, warehouse):
    data.add(
        storage_objects=[
            upload_row("good", "\r\nany header\r\n2024-03-08, A ,1e1\r\n\n,,\n"),
            upload_row("header only", HEADER),
            upload_row("bad date", HEADER + DATA_LINE + "2024-02-30,A,0.5\n"),
            upload_row("bad number", HEADER + "2024-03-08,A,NA\n"),
            upload_row("four fields", HEADER + "2024-03-08,A,0.5,\n"),
            upload_row("not fetched", None),
            upload_row("other name", HEADER + DATA_LINE, "draft.csv"),
        ]
    )
    expected = [
        ("stocks", "good", 1, HOLDOUT_DATE, " A ", 10.0),
        ("stocks", "good", 2, None, None, None),
    ]
    assert collect_sorted_tuples(run(uploads.typed_prediction_load)) == expected
    assert (
        collect_sorted_tuples(warehouse.table(uploads.LOADED_PREDICTIONS_TABLE))
        == expected
    )
    assert collect_sorted_tuples(
        warehouse.table(uploads.REJECTED_UPLOADS_TABLE), "user_id", "first_bad_line"
    ) == [
        ("bad date", 2),
        ("bad number", 1),
        ("four fields", 1),
        ("not fetched", None),
    ]


def test_large_files_preserve_line_numbers_and_are_fully_validated(data, run):
    content = HEADER + "".join(
        f"2024-03-08,A,{line_no}\n" for line_no in range(1, 6001)
    )
    data.add(
        storage_objects=[
            upload_row("good", content),
            upload_row("bad", content + "oops"),
        ]
    )
    assert collect_sorted_tuples(
        run(uploads.typed_prediction_load), "user_id", "line_no", "pred"
    ) == [("good", line_no, line_no) for line_no in range(1, 6001)]


def test_lists_and_parses_files_from_disk(spark, tmp_path):
    csv_path = Path(tmp_path, "evaluation", "ann", "predictions.csv")
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text(HEADER + DATA_LINE)
    assert collect_sorted_tuples(
        parse_upload_lines(list_folder(spark, str(tmp_path), "stocks"))
    ) == [("stocks", "ann", 1, HOLDOUT_DATE, "A", 0.25, True)]


def test_folder_scan_resolves_columns_by_name_in_last_file_per_active_user(data, run):
    users = ["ann", "bob", "cyd", "dee"]
    data.add(
        user_registry=map(account, users),
        storage_objects=[
            *(
                storage_object_row("stocks/active/active.txt", "", f"bucket-{user}")
                for user in users[:3]
            ),
            upload_row("ann", HEADER + DATA_LINE, "a.csv"),
            upload_row(
                "ann",
                "pred,extra,OBS_DATE,Ticker\n0.5,,2024-03-08,B\nNA,,2024-03-08\n0.1,,soon,C\n",
                "b.csv",
            ),
            upload_row("bob", "OBS_DATE,Ticker,pred,pred\n" + DATA_LINE),
            upload_row("cyd", HEADER.lower() + DATA_LINE),
            upload_row("dee", HEADER + DATA_LINE),
        ],
    )
    assert collect_sorted_tuples(
        run(uploads.prediction_folder_scan), "user_id", "ticker", "pred"
    ) == [("ann", None, None), ("ann", "B", 0.5)]


def test_key_guard_quarantines_entire_files(data, run, warehouse):
    submissions = {
        "clean": [("A", 0.0), ("a", 1.0)],
        "gap": [("A", 0.5), ("B", math.nan), (None, 0.5), (None, 0.5)],
        "range": [("A", 0.5), ("B", math.inf)],
        "repeat": [("A", 0.5), ("A", 0.5), ("A", 0.6)],
    }
    data.add(
        predictions=[
            holdout_prediction(user, *record)
            for user, records in submissions.items()
            for record in records
        ]
    )
    data.add(predictions=[holdout_prediction("counts", "A", 40.0, challenge="demand")])
    assert collect_sorted_tuples(
        run(uploads.prediction_key_guard),
        "user_id",
        "n_incomplete",
        "n_repeated_keys",
        "n_out_of_range",
    ) == [
        ("clean", 0, 0, 0),
        ("counts", 0, 0, 0),
        ("gap", 3, 0, 0),
        ("range", 0, 0, 1),
        ("repeat", 0, 1, 0),
    ]
    assert collect_sorted_tuples(
        warehouse.table(uploads.ACCEPTED_PREDICTIONS_TABLE), "user_id"
    ) == [("clean",), ("clean",), ("counts",)]
    assert warehouse.table(uploads.PREDICTION_QUARANTINE_TABLE).count() == 9


def test_each_challenge_is_scored_with_its_own_metric(data, run, warehouse):
    data.add(
        targets=[
            target_row("A", 1),
            target_row("A", 1),
            target_row("A", 2),
            target_row("A", 5, challenge="demand"),
            target_row("A", 0, challenge="trial"),
        ],
        storage_objects=[
            *(
                upload_row("ann", HEADER + DATA_LINE, bucket=challenge)
                for challenge in ("stocks", "demand", "trial")
            ),
            upload_row("bob", HEADER + DATA_LINE + "oops"),
        ],
    )
    brier = mean_metric("brier", lambda actual, pred: F.pow(actual - pred, 2))
    assert collect_sorted_tuples(
        run(uploads.submission_evaluation, metrics={"trial": brier})
    ) == [
        ("demand", "ann", True, "MAPE", 1, pytest.approx(0.95)),
        ("stocks", "ann", True, "log_loss", 2, pytest.approx(math.log(4))),
        ("stocks", "bob", False, "log_loss", 0, None),
        ("trial", "ann", True, "brier", 1, 0.0625),
    ]
    published = read_json_documents(
        f"{warehouse.published('evaluations')}/challenge=trial"
    )
    assert published == [{"user_id": "ann", "metrics": {"brier": 0.0625}}]


def test_quality_checks_publish_certificate_or_issue_report_per_user(
    data, run, warehouse
):
    data.add(
        storage_objects=[
            *map(model, ["fine", "gap", "short", "two files", "no file", "blank"]),
            upload_row("fine", HEADER + DATA_LINE),
            upload_row("fine", "ignored for its second dot", "old.final.csv"),
            upload_row("gap", HEADER + DATA_LINE * 3000 + "2024-03-08,NA,0.5"),
            upload_row("short", "OBS_DATE,Ticker\n"),
            upload_row("two files", HEADER + DATA_LINE),
            upload_row("two files", "Ticker,OBS_DATE,pred\n" + DATA_LINE, "draft.csv"),
            upload_row("blank", "\n\n"),
            model("no model", "model.tar.gz"),
            upload_row("no model", HEADER),
        ]
    )
    assert dict(
        collect_sorted_tuples(
            run(uploads.artifact_quality_assurance), "user_id", "issues"
        )
    ) == {
        "fine": "",
        "gap": "transform.column_not_null",
        "short": "transform.column_names,transform.number_of_columns",
        "two files": "transform.artifact_count,transform.column_names",
        "no file": "transform.artifact_count",
        "blank": "transform.column_names,transform.column_not_null,transform.number_of_columns",
        "no model": "process.artifact_count",
    }
    quality_dir = warehouse.published("quality")
    assert read_json_documents(f"{quality_dir}/certificates") == [
        {"user_id": "fine", "certified": True}
    ]
    reports = read_json_documents(f"{quality_dir}/issues")
    assert len(reports) == 6
    assert {
        "user_id": "no model",
        "process": {"artifact_count": False},
        "transform": {},
    } in reports


def test_supports_custom_rules_and_checks(data, run):
    data.add(
        storage_objects=[
            upload_row("ann", HEADER + DATA_LINE),
            upload_row("bob", HEADER + DATA_LINE.lower()),
            model("bob"),
        ]
    )
    upper_case_check = Check(
        "line", lambda fields, index: fields[index] == upper(fields[index])
    )
    rules = {
        "common": {"artifact_count": "<1"},
        "transform": {"artifact_count": 1, "upper_case": 1},
    }
    result_df = run(
        uploads.artifact_quality_assurance,
        rules=rules,
        extra_checks={"upper_case": upper_case_check},
    )
    assert collect_sorted_tuples(result_df, "user_id", "issues") == [
        ("ann", ""),
        ("bob", "process.artifact_count,transform.upper_case"),
    ]


@pytest.mark.parametrize(
    "rules",
    [
        {"common": {"unheard_of": 1}},
        {"modle": {}},
        {"common": {"artifact_count": "1 or 2"}},
    ],
)
def test_invalid_rules_raise_value_error(run, rules):
    with pytest.raises(ValueError):
        run(uploads.artifact_quality_assurance, rules=rules)

from pathlib import Path

import pytest

from blendbook.__main__ import build_parser, discover_jobs, main
from blendbook.plans import billing
from tests.support import (
    account,
    day,
    machine_usage_row,
    price_row,
    collect_sorted_tuples,
)


def test_job_runs_from_command_line(data, output, warehouse, capsys):
    data.add(
        user_registry=[account("ann")],
        dim_cloud_resource=[price_row(1, 2.0)],
        cloud_usage=[machine_usage_row("run", 1)],
    )
    main(
        [
            "billing_cycle",
            data.path,
            "--output-dir",
            output,
            "--scheduled-at",
            "2024-07-01T00:00",
        ]
    )
    assert "-2.00" in capsys.readouterr().out
    assert collect_sorted_tuples(warehouse.table(billing.BALANCES_TABLE)) == [
        ("ann", -2, 0)
    ]


def test_options_are_parsed_using_job_parameter_types():
    parse_args = build_parser().parse_args
    export_args = parse_args(
        [
            "sample_data_export",
            "tables",
            "--tables",
            "d_train",
            "t_target",
            "--no-sharded",
        ]
    )
    assert (export_args.tables, export_args.sharded) == (["d_train", "t_target"], False)
    assert parse_args(
        ["sandbox_metering", "tables", "--first-day", "2024-06-01"]
    ).first_day == day("2024-06-01")
    with pytest.raises(SystemExit):
        parse_args(["sandbox_metering", "tables", "--first-day", "yesterday"])


def test_quality_rules_are_loaded_from_file(tmp_path):
    path = Path(tmp_path, "rules.toml")
    path.write_text('[common]\nartifact_count = ">=2"\n')
    args = build_parser().parse_args(
        ["artifact_quality_assurance", "tables", "--rules", str(path)]
    )
    assert args.rules == {"common": {"artifact_count": ">=2"}}


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []

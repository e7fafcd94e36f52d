"""Tests for column expressions. The malformed inputs are synthetic."""

import base64
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from blendbook.functions import losses, money, parsing, times
from blendbook.functions.fingerprints import fingerprint
from blendbook.session import create_literal_df
from tests.support import at, day


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, data_type: str, cases: dict) -> None:
        input_df = create_literal_df(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (
                        row[0]
                        for row in input_df.select(column_fn(col("value"))).collect()
                    ),
                )
            )
            == cases
        )

    return assert_cases


def test_charge_rounds_up_ignoring_floating_point_error(check):
    cases = {
        0.1 + 0.2: "0.30",
        1.1: "1.10",
        1.100000001: "1.11",
        0.0001: "0.01",
        0.0: "0",
        -0.019: "-0.01",
    }
    check(
        money.charge,
        "double",
        {value: Decimal(amount) for value, amount in cases.items()}
        | {None: None, math.inf: None},
    )


def test_prize_is_rounded_once_half_away_from_zero(check):
    cases = {"0.0001": "0.01", "0.0000999999": "0", "-0.0001": "-0.01", "1": "50"}
    expected = {Decimal(share): Decimal(amount) for share, amount in cases.items()}
    check(lambda share: money.prize(share, lit(50)), "decimal(28,10)", expected)


def test_seconds_round_up_and_days_truncate_toward_zero(check):
    start = times.timestamp_literal(at("2024-03-10"))
    expected_seconds = {
        at("2024-03-10 00:00:01.000001"): 2,
        at("2024-03-09 23:59:58.5"): -1,
        at("2024-03-11"): 86400,
        None: None,
    }
    check(
        lambda end: times.seconds_between(start, end), "timestamp_ntz", expected_seconds
    )
    expected_days = {
        at("2024-03-11 23:59"): 1,
        at("2024-03-08 00:01"): -1,
        at("2024-03-09 12:00"): 0,
    }
    check(
        lambda end: times.whole_days_between(start, end), "timestamp_ntz", expected_days
    )


def test_run_id_preserves_timestamp_in_session_timezone_dst_gap(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    check(
        lambda timestamp: times.run_id(lit("ann"), timestamp),
        "timestamp_ntz",
        {at("2024-03-10 02:30:05.9"): "ann-20240310023005"},
    )


def test_parse_date_requires_valid_full_iso_date(check):
    invalid_inputs = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00",
        "0000-01-01",
        "2024",
        "",
        None,
    ]
    check(
        parsing.parse_date,
        "string",
        {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid_inputs),
    )


def test_parse_timestamp_accepts_up_to_microsecond_precision(check):
    invalid_inputs = [
        "2024-02-09 10:00:00.1234567",
        "2024-02-09T10:00:00",
        "2024-02-09 24:00:00",
        "2024-02-09 10:00:00Z",
    ]
    check(
        parsing.parse_timestamp,
        "string",
        {"2024-02-09 10:00:00.5": at("2024-02-09 10:00:00.5")}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_number_requires_decimal_or_scientific_notation(check):
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1f",
        "0x10",
        " 1",
        "1 ",
        "1e",
        ".",
        "1,5",
        "١",
    ]
    check(
        parsing.parse_number,
        "string",
        {"-1.5e-1": -0.15, "+.5": 0.5, "2.": 2.0, "7": 7.0}
        | dict.fromkeys(invalid_inputs),
    )


def test_decode_base64_requires_padding_and_valid_utf8(check):
    invalid_inputs = [
        "YQ",
        "YQ=",
        "Y===",
        "YQ==\n",
        "Y Q==",
        "YQ==YQ==",
        "-_-_",
        base64.b64encode(b"\xff\xfe").decode(),
    ]
    check(
        parsing.decode_base64,
        "string",
        {base64.b64encode("é".encode()).decode(): "é", "": ""}
        | dict.fromkeys(invalid_inputs),
    )


def test_json_parsing_requires_single_complete_object_with_matching_field_types(check):
    def extract_name(json_col):
        return parsing.json_string(
            parsing.parse_json_object(json_col, "name: variant")["name"]
        )

    valid_cases = {
        ' {"name": "a", "more": [1]}\n': "a",
        '{"name": "a", "name": "b"}': "b",
    }
    invalid_inputs = [
        '{"name": "a"',
        '{"name": "a"} x',
        '{"name": "a"}]',
        '[{"name": "a"}]',
        '{"name": "a"},{}',
        "{'name': 'a'}",
    ]
    check(
        extract_name,
        "string",
        valid_cases
        | dict.fromkeys(
            [
                *invalid_inputs,
                '{"name": 1}',
                '{"name": null}',
                '{"Name": "a"}',
                "null",
                "",
                None,
            ]
        ),
    )


def test_log_loss_is_clipped_and_defined_for_binary_targets_only(check):
    max_loss = pytest.approx(-math.log(1e-15))
    cases = {
        0.25: pytest.approx(math.log(4)),
        0.0: max_loss,
        -3.0: max_loss,
        1.0: 0.0,
        7.0: 0.0,
        None: None,
    }
    check(lambda pred: losses.log_loss(lit(1), pred), "double", cases)
    check(
        lambda target: losses.log_loss(target, lit(0.75)),
        "bigint",
        {0: pytest.approx(math.log(4)), 2: None},
    )


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    groups = {
        "plain": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "null moved": [(None, "a"), ("b", "c")],
        "first doubled": [("a", None), ("a", None), ("b", "c")],
        "second doubled": [("a", None), ("b", "c"), ("b", "c")],
    }
    df = create_literal_df(
        spark,
        [(name, *row) for name in groups for row in groups[name]],
        "g string, x string, y string",
    )
    fingerprints = dict(df.groupBy("g").agg(fingerprint("x", "y")).collect())
    assert fingerprints["plain"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == len(groups) - 1

"""Test that jobs reject JSON with trailing content. The payments and crafted payloads are synthetic test data."""

import base64
import json

import pytest

from blendbook.plans import billing, ensembles
from blendbook.streaming import competition
from tests.support import (
    day,
    live_prediction,
    storage_object_row,
    collect_sorted_tuples,
)

JSON_SUFFIXES = [
    "",
    '],"x":[0',
    ',"x":1',
    "}",
    '],"closed":true}',
    ',"closed":true}',
    ',"x"],"body":[{}',
]


@pytest.fixture
def add_texts(data):
    def add_payloads(
        name_template: str,
        document: dict,
        encode=lambda text: text,
        bucket: str = "platform",
    ) -> None:
        payloads = (encode(json.dumps(document) + suffix) for suffix in JSON_SUFFIXES)
        data.add(
            storage_objects=[
                storage_object_row(name_template.format(n), payload, bucket)
                for n, payload in enumerate(payloads, 1)
            ]
        )

    return add_payloads


def expect_only_first_valid(valid_result, invalid_result) -> list:
    return [valid_result] + [invalid_result] * (len(JSON_SUFFIXES) - 1)


def test_rejects_payments_with_trailing_content(add_texts, run):
    payment = {"transaction_id": "t", "user_id": "ann", "amount": 10, "currency": "USD"}
    add_texts("topups/{}", payment | {"t_timestamp": "2024-06-01 10:00:00"})
    actual = collect_sorted_tuples(run(billing.topup_booking), "object_name", "status")
    assert [status for _, status in actual] == expect_only_first_valid(
        "booked", "invalid"
    )


def test_rejects_requests_with_trailing_content(add_texts, run):
    add_texts("user_requests/stocks_user_job/{}", {"user_id": "ann"})
    actual = collect_sorted_tuples(
        run(competition.request_queue_drain), "run_id", "status"
    )
    assert [status for _, status in actual] == expect_only_first_valid(
        "triggered", "malformed"
    )


def test_rejects_messages_with_trailing_content(add_texts, run):
    add_texts(
        "messages/new_submission/{}",
        {"user": "ann"},
        lambda text: base64.b64encode(text.encode()).decode(),
    )
    actual = collect_sorted_tuples(
        run(competition.notification_stream), "message_id", "notify"
    )
    assert [notify for _, notify in actual] == expect_only_first_valid(True, False)


def test_rejects_metamodel_weights_with_trailing_content(add_texts, data, run):
    dates = [day(f"2024-06-0{n}") for n in range(1, len(JSON_SUFFIXES) + 1)]
    add_texts(
        "metamodel/2024-06-0{}/metamodel.json", {"weights": {"ann": 1}}, bucket="stocks"
    )
    data.add(predictions=[live_prediction("ann", "A", 0.5, date) for date in dates])
    assert collect_sorted_tuples(run(ensembles.metamodel_weights_load), "ref_date") == [
        (dates[0],)
    ]
    assert collect_sorted_tuples(run(ensembles.metamodel_score), "round_date") == [
        (dates[0],)
    ]

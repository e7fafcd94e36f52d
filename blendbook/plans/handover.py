"""Shared writers that make users' results available to downstream jobs, whichever job produced them.

The eligibility and completeness checks read the object listing; fitting and blending read the predictions table.
Each function overwrites the given users' previous results, so a failed rerun leaves no stale data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit

from blendbook.functions.times import timestamp_literal
from blendbook.operators.participants import ENTRY_KEY
from blendbook.sources.objects import listed
from blendbook.sources.schemas import OBJECTS, PREDICTIONS
from blendbook.sources.warehouse import Warehouse


def _replace_object_listing(
    warehouse: Warehouse,
    users: DataFrame,
    owners: DataFrame,
    object_name: Column,
    now: datetime,
) -> None:
    scope, entries = (
        listed(df, col("challenge"), object_name, now) for df in (users, owners)
    )
    warehouse.replace(OBJECTS, entries, scope.select(*OBJECTS.key))


def list_models(
    warehouse: Warehouse, users: DataFrame, owners: DataFrame, now: datetime
) -> None:
    """Upsert model listing entries for `owners` and delete those of other (challenge, user_id) keys in `users`."""
    _replace_object_listing(
        warehouse,
        users,
        owners,
        format_string("artifacts/%s/model.json", "user_id"),
        now,
    )


def store_holdout(
    warehouse: Warehouse, users: DataFrame, predictions: DataFrame, now: datetime
) -> None:
    """Overwrite the holdout predictions for the (challenge, user_id) keys in `users`."""
    stage = {"stage": lit("evaluation")}
    records = predictions.withColumns(
        stage | {"round_date": lit(None), "uploaded_at": timestamp_literal(now)}
    )
    warehouse.replace(PREDICTIONS, records, users.select(*ENTRY_KEY).withColumns(stage))


def deliver_predictions(
    warehouse: Warehouse, users: DataFrame, predictions: DataFrame, now: datetime
) -> None:
    """Overwrite the inference predictions for the (challenge, user_id, round_date) keys in `users`.

    The object listing is updated last, so the completeness check never passes before blending can read them.
    """
    stage = {"stage": lit("inference")}
    key_columns = [*ENTRY_KEY, "round_date"]
    records = predictions.withColumns(stage | {"uploaded_at": timestamp_literal(now)})
    warehouse.replace(
        PREDICTIONS, records, users.select(*key_columns).withColumns(stage)
    )
    object_name = format_string(
        "inference/%s/predictions/%s/predictions.csv",
        col("round_date").cast("string"),
        "user_id",
    )
    _replace_object_listing(
        warehouse, users, predictions.select(*key_columns).distinct(), object_name, now
    )

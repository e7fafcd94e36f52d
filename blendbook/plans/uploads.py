"""Jobs that load, validate and evaluate user-uploaded files."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, create_map, when, zeroifnull

from blendbook import settings
from blendbook.functions.logic import all_not_null
from blendbook.operators import participants, quality, scoring, uploads
from blendbook.operators.joins import lookup_join
from blendbook.operators.participants import ENTRY_KEY
from blendbook.plans import handover
from blendbook.plans.selections import ACCEPTED_PREDICTIONS_TABLE
from blendbook.session import run_concurrently, materialize
from blendbook.sources.documents import write_user_documents
from blendbook.sources.schemas import OBJECTS, PREDICTIONS, TARGETS, USERS
from blendbook.sources.warehouse import Warehouse

LOADED_PREDICTIONS_TABLE = "eval_predictions"
REJECTED_UPLOADS_TABLE = "rejected_uploads"
PREDICTION_QUARANTINE_TABLE = "predictions_quarantine"


def get_configured_metrics(warehouse: Warehouse) -> dict[str, scoring.Metric]:
    """Return the configured metric for each challenge."""
    return {
        name: scoring.METRICS[warehouse.challenges[name].metric]
        for name in warehouse.challenges.names
    }


def publish_quality_reports(check_results: DataFrame, folder: str) -> None:
    """Write certificates and issue reports together, so that a new report invalidates an old certificate."""
    run_concurrently(
        check_results.sparkSession,
        lambda: write_user_documents(
            quality.build_certificates(check_results), f"{folder}/certificates"
        ),
        lambda: write_user_documents(
            quality.build_issue_reports(check_results), f"{folder}/issues"
        ),
    )


def typed_prediction_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Load the uploaded holdout files into a typed table, all-or-nothing per file.

    A file with any invalid line is recorded in `rejected_uploads` and does not block other files. Loaded
    files are stored as their users' holdout predictions, which the fitting jobs read.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    lines = materialize(uploads.parse_upload_lines(warehouse.table(OBJECTS)))
    rejected_files = warehouse.replace(
        REJECTED_UPLOADS_TABLE,
        uploads.build_load_report(lines.filter(~col("valid"))).drop("loaded"),
    )
    accepted_lines = lookup_join(
        lines.filter(all_not_null("line_no")), rejected_files, ENTRY_KEY, "anti"
    )
    predictions = warehouse.replace(
        LOADED_PREDICTIONS_TABLE, accepted_lines.drop("valid")
    )
    handover.store_holdout(
        warehouse, predictions.select(*ENTRY_KEY).distinct(), predictions, now
    )
    return predictions


def prediction_folder_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the holdout files of users who joined the open round into one long-format DataFrame."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    objects = warehouse.table(OBJECTS)
    return uploads.read_folder_predictions(
        objects, participants.get_joined_users(warehouse.table(USERS), objects)
    )


def prediction_key_guard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept loaded files that satisfy the unique key, not-null and range constraints; quarantine the rest in full.

    Returns the violation counts for each file.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    predictions = warehouse.table(PREDICTIONS)
    validation_results = materialize(
        uploads.validate_prediction_files(predictions, warehouse.challenges.counting)
    )
    valid_files = validation_results.filter("accepted")
    run_concurrently(
        spark,
        lambda: warehouse.replace(
            ACCEPTED_PREDICTIONS_TABLE,
            lookup_join(predictions, valid_files, uploads.FILE_KEY, "semi"),
        ),
        lambda: warehouse.replace(
            PREDICTION_QUARANTINE_TABLE,
            lookup_join(predictions, valid_files, uploads.FILE_KEY, "anti"),
        ),
    )
    return validation_results


def submission_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metrics: Mapping[str, scoring.Metric] | None = None,
) -> DataFrame:
    """Score every uploaded holdout file with its challenge's metric, and publish the scores as JSON.

    `metrics` overrides the configured metric per challenge. Files that fail to load get a null score.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    metrics = {**get_configured_metrics(warehouse), **(metrics or {})}
    lines = materialize(uploads.parse_upload_lines(warehouse.table(OBJECTS)))
    scores = scoring.evaluate(
        lines, warehouse.table(TARGETS), metrics, scoring.LOG_LOSS
    )
    results = materialize(
        uploads.build_load_report(lines)
        .join(scores, list(ENTRY_KEY), "left")
        .select(
            *ENTRY_KEY,
            "loaded",
            scoring.metric_name(metrics, scoring.LOG_LOSS).alias("metric"),
            zeroifnull(when(col("loaded"), col("n_matched"))).alias("n_matched"),
            when(col("loaded"), col("score")).alias("score"),
        )
    )
    with warehouse.publish("evaluations") as folder:
        write_user_documents(
            results.select(*ENTRY_KEY, create_map("metric", "score").alias("metrics")),
            folder,
        )
    return results


def artifact_quality_assurance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: quality.Rules = settings.QUALITY_RULES,
    extra_checks: Mapping[str, quality.Check] | None = None,
) -> DataFrame:
    """Validate every user's model and prediction files, and publish a certificate or an issue report.

    `rules` may reference the built-in checks and any of `extra_checks`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    check_results = materialize(
        quality.run_quality_checks(
            quality.read_artifact_lines(warehouse.table(OBJECTS)), rules, extra_checks
        )
    )
    with warehouse.publish("quality") as folder:
        publish_quality_reports(check_results, folder)
    issues = array_join("failed", ",").alias("issues")
    return check_results.select(
        *ENTRY_KEY,
        "n_models",
        "n_files",
        issues,
        quality.is_certified().alias("certified"),
    )

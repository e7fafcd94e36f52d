"""Challenge participants, derived from the objects in the challenge and user buckets."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    lit,
    min_by,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from blendbook import settings
from blendbook.functions.logic import all_not_null
from blendbook.functions.parsing import parse_date
from blendbook.functions.times import month_start, run_id, timestamp_literal
from blendbook.operators.joins import lookup_join, union_all
from blendbook.operators.runs import workflow_suffix
from blendbook.sources.csv_text import select_csv_columns
from blendbook.sources.objects import (
    PLATFORM_BUCKET,
    named,
    parent_folder,
    filter_by_prefix,
)

ENTRY_KEY = ("challenge", "user_id")


def _find_buckets_with_folder(objects: DataFrame, folder: str) -> DataFrame:
    """Return the distinct (challenge, bucket_id) pairs with an object under `<challenge>/<folder>/`."""
    matched = objects.filter(col("object_name").rlike(f"^[^/]+/{folder}/"))
    challenge = substring_index("object_name", "/", 1)
    return matched.select(
        challenge.alias("challenge"), col("bucket").alias("bucket_id")
    ).distinct()


def _find_folder_owners(
    objects: DataFrame, prefix: str, challenges: Sequence[str]
) -> DataFrame:
    """Return the distinct (challenge, user_id) pairs with an object in the user's folder under `prefix`."""
    matched = filter_by_prefix(objects, prefix).filter(col("bucket").isin(*challenges))
    return matched.select(
        col("bucket").alias("challenge"), parent_folder().alias("user_id")
    ).distinct()


def _explode_challenges(users: DataFrame, challenges: Sequence[str]) -> DataFrame:
    return users.withColumn("challenge", explode(lit(list(challenges))))


def _exclude_deleted_users(users: DataFrame) -> DataFrame:
    return users.filter(col("deleted_on").isNull())


def _find_users_with_folder(
    users: DataFrame, objects: DataFrame, folder: str
) -> DataFrame:
    return lookup_join(
        users, _find_buckets_with_folder(objects, folder), ["bucket_id"], "inner"
    ).select(*ENTRY_KEY)


def get_joined_users(users: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the (challenge, user_id) pairs that have an opt-in marker for the open round."""
    return _find_users_with_folder(users, objects, "active")


def get_model_owners(
    users: DataFrame, objects: DataFrame, challenges: Sequence[str]
) -> DataFrame:
    """Return the users with a trained model per challenge, and whether each is `active` in the open round."""
    owners = _find_folder_owners(objects, "artifacts/", challenges).join(
        users, "user_id"
    )
    markers = _find_buckets_with_folder(objects, "active").withColumn(
        "marker", lit(True)
    )
    return lookup_join(owners, markers, ["challenge", "bucket_id"]).select(
        *ENTRY_KEY, col("marker").isNotNull().alias("active"), "dataset_id"
    )


def active_users(
    users: DataFrame, objects: DataFrame, challenges: Sequence[str]
) -> DataFrame:
    """Return the (challenge, user_id) pairs whose model should run in the open round."""
    return (
        get_model_owners(users, objects, challenges).filter("active").select(*ENTRY_KEY)
    )


def find_pending_users(
    users: DataFrame, objects: DataFrame, challenges: Sequence[str], round_date: date
) -> DataFrame:
    """Return active users with no prediction file for the round yet, with the expected user count per challenge."""
    expected = active_users(users, objects, challenges)
    delivered = _find_folder_owners(
        objects, f"inference/{round_date}/predictions/", challenges
    )
    # Safe to broadcast: at most one row per challenge.
    counts = broadcast(
        expected.groupBy("challenge").agg(count("*").alias("n_expected"))
    )
    return expected.join(delivered, list(ENTRY_KEY), "anti").join(counts, "challenge")


def get_reminder_recipients(
    users: DataFrame, objects: DataFrame, challenges: Sequence[str]
) -> DataFrame:
    """Return non-deleted users who have not joined the open round, deduplicated by challenge and email."""
    markers = _find_buckets_with_folder(objects, "active")
    return (
        lookup_join(
            _explode_challenges(_exclude_deleted_users(users), challenges),
            markers,
            ["challenge", "bucket_id"],
            "anti",
        )
        .groupBy("challenge", "user_email")
        .agg(
            min_by("username", "user_id").alias("username"),
            min_by("bucket_id", "user_id").alias("bucket_id"),
        )
    )


def get_active_bots(users: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the enabled platform bots per challenge, each joined to its non-deleted account."""
    config = named(objects, "config/bots.csv", PLATFORM_BUCKET).select("content")
    bot_settings = select_csv_columns(config, ("bot", "email", "challenge", "active"))
    account = F.min(struct("user_id", "dataset_id", "bucket_id")).alias("account")
    accounts = (
        _exclude_deleted_users(users)
        .groupBy(col("user_email").alias("email"))
        .agg(account)
    )
    return (
        bot_settings.filter(
            (col("active") == "True") & all_not_null("bot", "challenge")
        )
        .join(accounts, "email")
        .groupBy("bot", "challenge")
        .agg(F.min("account").alias("account"))
        .select("bot", "challenge", "account.*")
    )


def compute_marker_changes(
    users: DataFrame, objects: DataFrame, challenges: Sequence[str]
) -> DataFrame:
    """Return the marker actions: 'clear' for non-bot participants and 'set' for active bots without a marker."""
    user_flags = union_all(
        [
            active_users(users, objects, challenges).withColumn("took_part", lit(True)),
            get_active_bots(users, objects).select(
                *ENTRY_KEY, lit(True).alias("is_bot")
            ),
            get_joined_users(users, objects).withColumn("has_marker", lit(True)),
        ]
    )
    is_bot = count("is_bot") > 0
    action = when(is_bot & (count("has_marker") == 0), "set").when(
        ~is_bot & (count("took_part") > 0), "clear"
    )
    changes = (
        user_flags.groupBy(*ENTRY_KEY)
        .agg(action.alias("action"))
        .filter(all_not_null("action"))
    )
    return changes.join(users, "user_id").select(*ENTRY_KEY, "bucket_id", "action")


def build_submission_requests(entries: DataFrame, requested_at: datetime) -> DataFrame:
    """Add the columns the scheduler needs to start an initial submission run for each (challenge, user_id)."""
    return entries.withColumns(
        {
            "dag_id": concat("challenge", lit(workflow_suffix("user"))),
            "run_id": run_id(col("user_id"), timestamp_literal(requested_at)),
            "dag_retries": lit(0),
        }
    )


def compute_funnel(
    users: DataFrame,
    objects: DataFrame,
    predictions: DataFrame,
    shares: DataFrame,
    challenges: Sequence[str],
) -> DataFrame:
    """Count the users who completed each funnel step and all prior steps, per challenge and sign-up month."""
    models = filter_by_prefix(objects, "artifacts/").select(
        col("bucket").alias("challenge"),
        regexp_extract("object_name", "^artifacts/([^/]+)/", 1).alias("user_id"),
    )
    steps = {
        "n_code": _find_users_with_folder(users, objects, "code"),
        "n_model": models.filter(col("user_id") != ""),
        "n_live": predictions.filter(col("stage") == "inference"),
        "n_rewarded": shares.filter(col("prize_percentage") > 0).withColumnRenamed(
            "problem_id", "challenge"
        ),
    }
    # Encode the steps as a bitmask so that a single shuffle aggregates all of a user's completed steps.
    completed_steps = (
        union_all(
            df.select(*ENTRY_KEY, lit(1 << step).alias("bit"))
            for step, df in enumerate(steps.values())
        )
        .groupBy(*ENTRY_KEY)
        .agg(bit_or("bit").alias("bits"))
    )
    masks = {name: (2 << step) - 1 for step, name in enumerate(steps)}
    return (
        _explode_challenges(users, challenges)
        .join(completed_steps, list(ENTRY_KEY), "left")
        .groupBy("challenge", month_start("created_on").alias("signup_month"))
        .agg(
            count("*").alias("n_users"),
            *(
                count_if(col("bits").bitwiseAND(mask) == mask).alias(name)
                for name, mask in masks.items()
            ),
        )
    )


def get_first_delivery_times(objects: DataFrame) -> DataFrame:
    """Return each user's earliest prediction delivery time per round. Also supports streaming DataFrames."""
    return (
        named(objects, "inference/<round>/predictions/<user_id>/<file>")
        .withColumn("round_date", parse_date(col("round")))
        .filter(all_not_null("round_date"))
        .groupBy(col("bucket").alias("challenge"), "round_date", "user_id")
        .agg(F.min("updated").alias("arrived_at"))
    )


def round_progress(delivery_times: DataFrame) -> DataFrame:
    """Count the users who have delivered per round, both in total and by the deadline."""
    due_date = date_add("round_date", settings.DELIVERY_DAYS_AFTER_ROUND).cast("string")
    deadline = concat(due_date, lit(f" {settings.DELIVERY_DEADLINE}")).try_cast(
        "timestamp_ntz"
    )
    return delivery_times.groupBy("challenge", "round_date").agg(
        count("*").alias("n_delivered"),
        count_if(col("arrived_at") <= deadline).alias("n_on_time"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )

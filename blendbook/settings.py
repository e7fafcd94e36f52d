"""Static platform configuration and default values for job keyword arguments."""

import calendar
from datetime import date, datetime, time, timedelta
from decimal import Decimal

# Defaults for single-challenge jobs. The challenges themselves are defined in challenges.toml.
PANEL_CHALLENGE = "stocks"
COUNT_CHALLENGE = "demand"

# Validation rules for submission files. A rule for an artifact kind overrides the common rule of the same name.
QUALITY_RULES = {
    "common": {"artifact_count": ">=1"},
    "transform": {
        "artifact_count": 1,
        "number_of_columns": 3,
        "column_not_null": (0, 1, 2),
        "column_names": ("OBS_DATE", "Ticker", "pred"),
    },
}

# Workflow names follow the pattern "<challenge>_<mode>_job".
JOB_MODES = ("user", "inference")
MAX_RETRIES = 3
TRAINING_TIME_LIMIT = timedelta(hours=6)
INFERENCE_TIME_LIMIT = timedelta(minutes=10)
# A billing run that starts more than this long after its scheduled time defers posting to the next run.
BILLING_GRACE = timedelta(hours=1)
# A round is dated on a Friday and its predictions are due on Sunday evening.
DELIVERY_DAYS_AFTER_ROUND = 2
DELIVERY_DEADLINE = time(19)

CURRENCY = "USD"
# Default prize pool for past rounds that have none recorded.
PRIZE_POOL = Decimal(50)
# The platform's warehouse service accounts, which are never billed.
BACKEND_EMAILS = ("scheduler@backend.example", "operator@backend.example")
HOUSE_USER = "house"


def latest_round(day: date) -> date:
    """Return the date of the round that is open on `day`: the latest Friday on or before it."""
    return day - timedelta(days=(day.weekday() - calendar.FRIDAY) % 7)


# Defaults for the current cycle. Jobs never read the system clock, so reruns are deterministic; a scheduler
# overrides these with its own values.
NOW = datetime(2024, 7, 1)
OPEN_ROUND = latest_round(NOW.date())
FINISHED_ROUND = OPEN_ROUND - timedelta(weeks=1)
BOT_SUBMISSION_TIME = datetime.combine(OPEN_ROUND + timedelta(days=1), time(12))
INFERENCE_TIME = datetime.combine(
    OPEN_ROUND + timedelta(days=DELIVERY_DAYS_AFTER_ROUND), time(18)
)
PERIOD_START = date(2024, 4, 1)
PERIOD_END = date(2024, 6, 30)

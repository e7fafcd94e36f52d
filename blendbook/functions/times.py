"""Date and time helpers. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    extract,
    lit,
    substring,
    translate,
    trunc,
)


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start`, rounded up to whole seconds."""
    return ceil((end - start).cast("decimal(18,6)")).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return `end - start` in days, truncated toward zero."""
    return extract(lit("DAY"), end - start)


def week_start(column: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(col(column).cast("date"), "week")


def month_start(column: str) -> Column:
    return trunc(col(column).cast("date"), "month")


def run_id(user_id: Column, requested_at: Column) -> Column:
    """Build the id of a user's run: `<user_id>-<yyyyMMddHHmmss>`."""
    digits = translate(requested_at.cast("string"), "-: ", "")
    return concat(user_id, lit("-"), substring(digits, 1, 14))

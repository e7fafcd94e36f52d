"""Tariff rules that convert usage rows to billable units."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from blendbook.functions.times import whole_days_between

# Resource ids in the price list.
MACHINE_RESOURCE_RANGE = (1, 100)
DISK_RESOURCE_RANGE = (101, 200)
TRANSFER_RESOURCE_ID = 201
QUERY_RESOURCE_ID = 301
TABLE_STORAGE_RESOURCE_ID = 302

# Billing unit sizes. A month of metered uptime is 28 hours; a month of sandbox storage is 30 days.
HOUR_SECONDS = 3600
MONTH_SECONDS = 100_800
MONTH_DAYS = 30
GB_BYTES = 1e9
TB_BYTES = 1e12
TB_GB = 1000


def usage_units() -> Column:
    """Compute billable units for a run's usage row joined to its price, or null if no tariff rule applies."""
    resource = col("resource_id")
    unit = col("unit")
    uptime = col("uptime_seconds").cast("double")
    volume = col("volume_gb")
    return (
        when(resource.between(*MACHINE_RESOURCE_RANGE), uptime / HOUR_SECONDS)
        .when(
            resource.between(*DISK_RESOURCE_RANGE) & (unit == "hour"),
            uptime / HOUR_SECONDS,
        )
        .when(
            resource.between(*DISK_RESOURCE_RANGE) & (unit == "month"),
            uptime / MONTH_SECONDS,
        )
        .when(resource == TRANSFER_RESOURCE_ID, volume)
        .when(resource == QUERY_RESOURCE_ID, volume / TB_GB)
        .when(
            resource == TABLE_STORAGE_RESOURCE_ID,
            try_divide(volume, uptime * MONTH_SECONDS),
        )
    )


def sandbox_units() -> Column:
    """Compute billable units for a sandbox usage row: terabytes queried, or gigabyte-months stored."""
    resource = col("resource_id")
    total_bytes = col("total_bytes")
    days = whole_days_between(col("start_timestamp"), col("end_timestamp"))
    return when(resource == QUERY_RESOURCE_ID, total_bytes / TB_BYTES).when(
        resource == TABLE_STORAGE_RESOURCE_ID,
        total_bytes / GB_BYTES * days / MONTH_DAYS,
    )
